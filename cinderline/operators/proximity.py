"""Exact great-circle proximity searches that avoid brute-force comparisons in dense areas.

Points are indexed into cubes twice as wide as the search radius, so a query overlaps at most eight. Queries are
compared directly with points only in leaf cubes, which hold few points. Denser cubes are subdivided, and each subcube
is summarised by its bounding box. A query resolves or prunes most boxes outright and descends only into the rest.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.functions.geo import (
    SITE_COLUMNS,
    to_cartesian,
    great_circle_metres,
    is_within_radius,
)
from cinderline.operators.joins import lookup, with_join_hint
from cinderline.sources.scratch import materialize

AXES = ("x", "y", "z")
CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in AXES)
_SUBCUBE_COLUMNS = tuple(f"part_{axis}" for axis in AXES)

# Maximum number of points per cube to compare with a query by brute force.
MAX_LEAF_POINTS = 256
_SUBDIVISIONS_PER_SIDE = 6
_MIN_SIDE_M = 1e-6
# Enough bits for any great-circle distance on Earth, in metres.
_DISTANCE_BITS = 25


def add_cartesian_coordinates(df: DataFrame, prefix: str) -> DataFrame:
    """Add `<prefix>_x`, `<prefix>_y` and `<prefix>_z` from `latitude` and `longitude`."""
    return df.withColumns(
        {f"{prefix}_{axis}": value for axis, value in zip(AXES, to_cartesian())}
    )


def assign_cube(
    df: DataFrame, prefix: str, side_m: float, output_cols: Sequence[str] = CUBE_COLUMNS
) -> DataFrame:
    """Add the indexes of the cube that contains each row's position."""
    return df.withColumns(
        {
            name: F.floor(F.col(f"{prefix}_{axis}") / side_m)
            for name, axis in zip(output_cols, AXES)
        }
    )


def cube_side(radius_m: int) -> float:
    """Return the cube side length for a search radius, padded to allow for distance rounding."""
    return 2.0 * (radius_m + 1)


def explode_neighbour_cubes(df: DataFrame, prefix: str, side_m: float) -> DataFrame:
    """Replicate each row to the eight cubes within half a side length of its position."""
    for name, axis in zip(CUBE_COLUMNS, AXES):
        lower = F.floor(F.col(f"{prefix}_{axis}") / side_m - 0.5)
        df = df.withColumn(name, F.explode(F.array(lower, lower + 1)))
    return df


def chord_length(delta_sql: str) -> Column:
    """Return the Euclidean length of a vector, given a SQL template for its component along axis `{0}`."""
    return F.sqrt(
        F.expr(
            " + ".join(f"({delta_sql}) * ({delta_sql})".format(axis) for axis in AXES)
        )
    )


def chord_to_point() -> Column:
    """Return the chord length from the query to the point, a lower bound on their great-circle distance."""
    return chord_length("query_{0} - point_{0}")


def _min_chord_to_box() -> Column:
    return chord_length("greatest(low_{0} - query_{0}, query_{0} - high_{0}, 0)")


def _max_chord_to_box() -> Column:
    return chord_length("greatest(high_{0} - query_{0}, query_{0} - low_{0})")


def bounding_box(prefix: str) -> list[Column]:
    """Return aggregate expressions for the bounding box corners, `low_<axis>` and `high_<axis>`."""
    corners = {"low": F.min, "high": F.max}
    return [
        agg_func(f"{prefix}_{axis}").alias(f"{corner}_{axis}")
        for corner, agg_func in corners.items()
        for axis in AXES
    ]


def _iter_index_levels(
    points: DataFrame,
    cube_keys: Sequence[str],
    side_m: float,
    agg_exprs: Sequence[Column],
    few: int,
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield (leaf points, subcube bounding boxes) per index level, coarse to fine. The last level's boxes are None."""
    points = assign_cube(
        add_cartesian_coordinates(points, "point").drop(*SITE_COLUMNS), "point", side_m
    )
    while True:
        points = materialize(points)
        dense_cubes = (
            points.groupBy(*cube_keys)
            .count()
            .filter(F.col("count") > few)
            .drop("count")
        )
        if side_m < _MIN_SIDE_M or dense_cubes.isEmpty():
            yield points, None
            return
        dense_cubes = materialize(dense_cubes)
        side_m = side_m / _SUBDIVISIONS_PER_SIDE
        dense_points = assign_cube(
            lookup(points, dense_cubes, cube_keys, "left_semi"),
            "point",
            side_m,
            _SUBCUBE_COLUMNS,
        )
        boxes = materialize(
            dense_points.groupBy(*cube_keys, *_SUBCUBE_COLUMNS).agg(
                *bounding_box("point"), *agg_exprs
            )
        )
        yield lookup(points, dense_cubes, cube_keys, "left_anti"), boxes
        points = _descend_level(dense_points, points.columns)


def _descend_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.drop(*CUBE_COLUMNS)
        .withColumnsRenamed(dict(zip(_SUBCUBE_COLUMNS, CUBE_COLUMNS)))
        .select(*columns)
    )


class _CandidateEncoder:
    """Encode a (distance, point ID) pair as a single number with the same sort order, null IDs first.

    Spark can compute the minimum of a number with a hash aggregate, but needs a sort aggregate for a struct.
    """

    def __init__(self, points: DataFrame, id_col: str):
        self._id = F.col(id_col).cast("long")
        min_id, max_id = (
            bound or 0 for bound in points.agg(F.min(self._id), F.max(self._id)).first()
        )
        num_slots = max_id - min_id + 2
        self.kind = (
            "long" if num_slots.bit_length() + _DISTANCE_BITS < 64 else "decimal(38,0)"
        )
        self._low, self._slots = (
            F.lit(Decimal(number)).cast(self.kind) for number in (min_id, num_slots)
        )

    def of(self, chord: Column) -> Column:
        return great_circle_metres(chord) * self._slots + F.coalesce(
            self._id - self._low + 1, F.lit(0)
        )

    def distance(self, encoded_col: str) -> Column:
        return F.call_function("div", F.col(encoded_col), self._slots)

    def point(self, encoded_col: str) -> Column:
        slot = F.col(encoded_col) % self._slots
        return F.when(slot > 0, slot - 1 + self._low).cast("long")


def find_nearest_within_radius(
    queries: DataFrame,
    points: DataFrame,
    id_col: str,
    radius_m: int,
    groups: Sequence[str] = (),
    few: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Add the nearest point's ID and `distance_m` to distinct `queries`, dropping those with none within the radius.

    Both inputs need `latitude` and `longitude`, and only rows that match on `groups` are compared. Distances are in
    whole metres, with ties broken by lowest ID. The search uses branch and bound: each box contributes its lowest-ID
    point as a candidate, and a query descends into a box only if it could improve on the best candidate so far.
    """
    cube_keys = [*groups, *CUBE_COLUMNS]
    side_m = cube_side(radius_m)
    representative_aggs = [
        F.min_by(name, id_col).alias(name)
        for name in (id_col, *(f"point_{axis}" for axis in AXES))
    ]
    encoder = _CandidateEncoder(points, id_col)
    distance_bound = F.coalesce(encoder.distance("best"), F.lit(radius_m)) + 1

    def explode_query_cubes(df: DataFrame) -> DataFrame:
        return explode_neighbour_cubes(
            add_cartesian_coordinates(df, "query"), "query", side_m
        )

    def select_best_candidates(dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.union, dfs)
            .groupBy(*queries.columns)
            .agg(F.min("offer").alias("offer"))
        )

    frontier = explode_query_cubes(queries).withColumn(
        "best", F.lit(None).cast(encoder.kind)
    )
    candidate_dfs = []
    for leaf_points, boxes in _iter_index_levels(
        points.select(*groups, *SITE_COLUMNS, id_col),
        cube_keys,
        side_m,
        representative_aggs,
        few,
    ):
        candidate_points = (
            leaf_points
            if boxes is None
            else leaf_points.union(boxes.select(*leaf_points.columns))
        )
        nearby_pairs = lookup(frontier, candidate_points, cube_keys).filter(
            chord_to_point() < distance_bound
        )
        candidates = nearby_pairs.select(
            *queries.columns, encoder.of(chord_to_point()).alias("offer")
        )
        if boxes is None:
            candidate_dfs.append(candidates)
            break
        candidate_dfs.append(materialize(select_best_candidates([candidates])))
        level_best = with_join_hint(candidate_dfs[-1])
        if len(candidate_dfs) == 1:
            queries_with_best = explode_query_cubes(
                materialize(queries.join(level_best, queries.columns, "left"))
            )
            queries_with_best = queries_with_best.withColumnRenamed("offer", "best")
        else:
            queries_with_best = frontier.join(
                level_best, queries.columns, "left"
            ).withColumn("best", F.least("best", "offer"))
        can_prune = F.coalesce(
            F.col("best") <= encoder.of(_min_chord_to_box()), F.lit(False)
        )
        boxes_to_search = lookup(queries_with_best, boxes, cube_keys).filter(
            (_min_chord_to_box() < distance_bound) & ~can_prune
        )
        frontier = materialize(_descend_level(boxes_to_search, frontier.columns))
        if frontier.isEmpty():
            break
    nearest_cols = encoder.point("offer").alias(id_col), encoder.distance(
        "offer"
    ).alias("distance_m")
    return (
        select_best_candidates(candidate_dfs)
        .select(*queries.columns, *nearest_cols)
        .filter(F.col("distance_m") <= radius_m)
    )


def sum_within_radius(
    queries: DataFrame,
    points: DataFrame,
    measures: Sequence[str],
    radius_m: int,
    few: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Sum `measures` over the points within the radius of each distinct query, dropping queries with no match.

    Boxes fully inside the radius contribute their pre-aggregated sums; a query descends only into boxes that cross the
    boundary.
    """
    side_m = cube_side(radius_m)
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    is_contained = is_within_radius(_max_chord_to_box(), radius_m)
    frontier = explode_neighbour_cubes(
        add_cartesian_coordinates(queries, "query"), "query", side_m
    )
    match_dfs = []
    for leaf_points, boxes in _iter_index_levels(
        points.select(*SITE_COLUMNS, *measures), CUBE_COLUMNS, side_m, sum_exprs, few
    ):
        match_dfs.append(
            lookup(frontier, leaf_points, CUBE_COLUMNS).filter(
                is_within_radius(chord_to_point(), radius_m)
            )
        )
        if boxes is None:
            break
        intersecting_boxes = lookup(frontier, boxes, CUBE_COLUMNS).filter(
            is_within_radius(_min_chord_to_box(), radius_m)
        )
        match_dfs.append(intersecting_boxes.filter(is_contained))
        frontier = materialize(
            _descend_level(intersecting_boxes.filter(~is_contained), frontier.columns)
        )
        if frontier.isEmpty():
            break
    matches = reduce(
        DataFrame.union, (df.select(*queries.columns, *measures) for df in match_dfs)
    )
    return matches.groupBy(*queries.columns).agg(*sum_exprs)
