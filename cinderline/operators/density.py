"""Exact geospatial DBSCAN clustering, based on the grid algorithm of Gan and Tao (SIGMOD 2015).

Space is partitioned into cubes small enough that all points in a cube are neighbours. Every point in a dense cube is
therefore a core point, with no distance checks needed. Clusters are connected components of cubes rather than points,
which avoids all-pairs comparisons in dense areas.
"""

from collections.abc import Sequence
from functools import reduce
from math import sqrt
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.functions.geo import SITE_COLUMNS, is_within_radius
from cinderline.functions.numbers import floor_divide
from cinderline.operators.columns import compute_once
from cinderline.operators.components import with_component
from cinderline.operators.joins import selective_join, lookup, with_join_hint
from cinderline.operators.proximity import (
    AXES,
    MAX_LEAF_POINTS,
    bounding_box,
    chord_length,
    chord_to_point,
    assign_cube,
    find_nearest_within_radius,
    add_cartesian_coordinates,
)
from cinderline.sources.scratch import materialize

_HOME_CUBE_COLUMNS = tuple(f"home_{axis}" for axis in AXES)
_TILE_COLUMNS = tuple(f"tile_{axis}" for axis in AXES)
_POSITION_COLUMNS = tuple(f"point_{axis}" for axis in AXES)
_SEARCH_RADIUS_CUBES = 2
_CUBES_PER_TILE = 12
_CUBES_PER_BLOCK = 128


def _assign_tile(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            tile_col: F.floor(F.col(cube_col) / _CUBES_PER_TILE)
            for tile_col, cube_col in zip(_TILE_COLUMNS, _HOME_CUBE_COLUMNS)
        }
    )


def _explode_neighbour_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to every tile that may contain a neighbour. Only rows near a tile boundary are duplicated."""
    for tile_col, cube_col in zip(_TILE_COLUMNS, _HOME_CUBE_COLUMNS):
        bounds = (
            F.floor((F.col(cube_col) + offset) / _CUBES_PER_TILE)
            for offset in (-_SEARCH_RADIUS_CUBES, _SEARCH_RADIUS_CUBES)
        )
        df = df.withColumn(tile_col, F.explode(F.sequence(*bounds)))
    return df


def _find_non_core_points(
    points: DataFrame, groups: Sequence[str], radius_m: int, min_neighbours: int
) -> DataFrame:
    """Return the `point_id` and `neighbours` of each non-core point.

    Non-core points occur only in sparse cubes. The number of sparse points near any point is bounded, so the number of
    comparisons grows linearly. All points in a dense cube are core points of the same cluster, so the lowest ID
    represents the whole cube.
    """
    points = add_cartesian_coordinates(points, "point").withColumn(
        "sparse", F.col("cube_size") < min_neighbours
    )
    sparse_points = points.filter("sparse").selectExpr(
        *groups,
        *_HOME_CUBE_COLUMNS,
        "point_id",
        *(f"point_{a} AS query_{a}" for a in AXES),
    )
    candidates = points.selectExpr(
        *groups,
        *_HOME_CUBE_COLUMNS,
        "if(sparse, point_id, first_in_cube) AS neighbour",
        *_POSITION_COLUMNS,
    )
    return (
        lookup(
            _assign_tile(candidates),
            _explode_neighbour_tiles(sparse_points).drop(*_HOME_CUBE_COLUMNS),
            [*groups, *_TILE_COLUMNS],
        )
        .filter(is_within_radius(chord_to_point(), radius_m))
        .groupBy("point_id")
        .agg(
            (F.count("*") < min_neighbours).alias("lonely"),
            F.collect_set("neighbour").alias("neighbours"),
        )
        .filter("lonely")
    )


def _any_members_within_radius(radius_m: int) -> Column:
    """Check whether any point in `members` is within the radius of a point in `other_members`.

    Only members within the radius of the other cube's bounding box are compared pairwise.
    """

    def is_in_range(dx: Column, dy: Column, dz: Column) -> Column:
        return is_within_radius(F.sqrt(dx * dx + dy * dy + dz * dz), radius_m)

    def has_neighbour(member: Column) -> Column:
        box_gaps = (
            F.greatest(
                F.col(f"other_low_{a}") - member[a],
                member[a] - F.col(f"other_high_{a}"),
                F.lit(0),
            )
            for a in AXES
        )
        return is_in_range(*box_gaps) & F.exists(
            "other_members",
            lambda other: is_in_range(*(member[a] - other[a] for a in AXES)),
        )

    return F.exists("members", has_neighbour)


def _find_candidate_cube_pairs(
    cubes: DataFrame, groups: Sequence[str], radius_m: int
) -> DataFrame:
    """Return cube pairs (`node`, `other`) that may be connected; `evident` flags those confirmed by their `members`.

    The join key is the tile, which contains a bounded number of cubes. This avoids shuffling each cube once per
    neighbouring cube.
    """
    other_cubes = _explode_neighbour_tiles(cubes)
    other_cubes = other_cubes.toDF(*(f"other_{name}" for name in other_cubes.columns))
    same_tile = reduce(
        and_,
        (
            F.col(name).eqNullSafe(F.col(f"other_{name}"))
            for name in (*_TILE_COLUMNS, *groups)
        ),
    )
    box_distance = chord_length(
        "greatest(low_{0} - other_high_{0}, other_low_{0} - high_{0}, 0)"
    )
    pairs = (
        _assign_tile(cubes)
        .join(other_cubes.hint("merge"), same_tile)
        .filter("node < other_node")
    )
    nearby_pairs = compute_once(
        pairs.filter(is_within_radius(box_distance, radius_m)),
        evident=_any_members_within_radius(radius_m),
    )
    block = F.array(
        *(floor_divide(F.col(name), _CUBES_PER_BLOCK) for name in _HOME_CUBE_COLUMNS)
    )
    candidates = nearby_pairs.filter("evident OR crowded OR other_crowded")
    return candidates.select(
        "node", F.col("other_node").alias("other"), block.alias("block"), "evident"
    )


def _build_cube_edges(
    core_points: DataFrame, cubes: DataFrame, groups: Sequence[str], radius_m: int
) -> DataFrame:
    """Return edges (`node`, `other`) between cubes that have core points within the radius of each other."""
    candidates = materialize(_find_candidate_cube_pairs(cubes, groups, radius_m))
    edges = candidates.filter("evident").drop("evident")
    unconfirmed = candidates.filter("NOT evident").drop("evident")
    if unconfirmed.isEmpty():
        return edges
    # A cube flagged `crowded` lists only one member, so check unconfirmed pairs with a full nearest-neighbour search.
    endpoints = materialize(
        unconfirmed.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    )
    endpoint_cubes = materialize(
        selective_join(
            cubes.select(*groups, *_HOME_CUBE_COLUMNS, "node"),
            endpoints,
            ["node"],
            "left_semi",
        )
    )
    points = materialize(
        lookup(core_points, endpoint_cubes, [*groups, *_HOME_CUBE_COLUMNS]).select(
            "node", "point_id", *SITE_COLUMNS
        )
    )
    queries = lookup(points, unconfirmed.drop("block"), ["node"]).select(
        "node", "other", *SITE_COLUMNS
    )
    matches = find_nearest_within_radius(
        queries,
        points.withColumnRenamed("node", "other"),
        "point_id",
        radius_m,
        groups=["other"],
    )
    return edges.unionByName(
        unconfirmed.join(matches.select("node", "other").distinct(), ["node", "other"])
    )


def _cluster_core_points(
    core_points: DataFrame, groups: Sequence[str], radius_m: int, few: int
) -> DataFrame:
    """Add `cluster_id` to the core points.

    Cubes with at most `few` points list every core point in `members`; larger cubes list only `first_in_cube`.
    """
    cube_keys = [*groups, *_HOME_CUBE_COLUMNS]
    is_oversized = F.col("cube_size") > few
    position = F.struct(
        *(F.col(name).alias(axis) for name, axis in zip(_POSITION_COLUMNS, AXES))
    )
    members = F.collect_list(
        F.when(~is_oversized | (F.col("point_id") == F.col("first_in_cube")), position)
    )
    agg_exprs = [
        F.min("point_id").alias("node"),
        F.max(is_oversized).alias("crowded"),
        members.alias("members"),
    ]
    cubes = materialize(
        add_cartesian_coordinates(core_points, "point")
        .groupBy(*cube_keys)
        .agg(*agg_exprs, *bounding_box("point"))
    )
    clusters = with_component(
        cubes.select(*cube_keys, "node"),
        _build_cube_edges(core_points, cubes, groups, radius_m),
        "cluster_id",
    )
    return lookup(core_points, materialize(clusters.drop("node")), cube_keys)


def find_density_clusters(
    points: DataFrame,
    radius_m: int,
    min_neighbours: int,
    groups: Sequence[str] = (),
    few: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Add `role` and `cluster_id` to distinct points with a `point_id`, `latitude` and `longitude`.

    Two points are neighbours if they match on `groups` and are within the radius. A point with at least
    `min_neighbours` neighbours, including itself, is 'core'. Connected core points form a cluster, identified by their
    lowest ID. A non-core point is 'border' and takes the lowest cluster ID among its core neighbours, or is 'noise' if
    it has none.
    """
    cube_keys = [*groups, *_HOME_CUBE_COLUMNS]
    # The 0.99 margin allows for the great-circle distance being longer than the chord through a cube.
    indexed_points = assign_cube(
        add_cartesian_coordinates(points, "point"),
        "point",
        0.99 * radius_m / sqrt(3),
        _HOME_CUBE_COLUMNS,
    )
    indexed_points = materialize(indexed_points.drop(*_POSITION_COLUMNS))
    cube_stats = indexed_points.groupBy(*cube_keys).agg(
        F.count("*").alias("cube_size"), F.min("point_id").alias("first_in_cube")
    )
    points_with_stats = materialize(
        lookup(indexed_points, materialize(cube_stats), cube_keys)
    )
    non_core_points = materialize(
        _find_non_core_points(points_with_stats, groups, radius_m, min_neighbours)
    )
    flagged_points = materialize(
        points_with_stats.join(
            with_join_hint(non_core_points.drop("neighbours")), "point_id", "left"
        )
    )

    core_points = _cluster_core_points(
        flagged_points.filter("lonely IS NULL"), groups, radius_m, few
    )
    core_points = materialize(
        core_points.select(*points.columns, F.lit("core").alias("role"), "cluster_id")
    )
    border_points = (
        non_core_points.select("point_id", F.explode("neighbours").alias("neighbour"))
        .join(
            core_points.selectExpr("point_id AS neighbour", "cluster_id").hint("merge"),
            "neighbour",
        )
        .groupBy("point_id")
        .agg(F.min("cluster_id").alias("cluster_id"), F.lit("border").alias("role"))
    )
    border_and_noise = (
        flagged_points.filter("lonely")
        .join(border_points, "point_id", "left")
        .fillna({"role": "noise"})
    )
    return core_points.union(border_and_noise.select(*core_points.columns))
