"""Test proximity search, clustering and tiling against brute force in dense areas, at a pole and on the antimeridian."""

import numpy as np
import pytest

from cinderline.operators.density import find_density_clusters
from cinderline.operators.grid import flood_fill
from cinderline.operators.proximity import find_nearest_within_radius, sum_within_radius
from cinderline.plans.spatial.maps import label_burn_patches
from cinderline.sources.tables import create_local_df
from tests.builders import observation, collect_sorted_rows, table

POINT_SCHEMA = "point_id long, latitude double, longitude double"


def generate_random_points(seed, count, std_devs):
    rng = np.random.default_rng(seed)
    centres = np.array([(-11.3, -52.8), (-11.3, -52.8), (0, 180), (90, 0)])[
        rng.integers(4, size=count)
    ]
    coords = centres + rng.normal(size=(count, 2)) * rng.choice(std_devs, (count, 1))
    coords[:, 1] += np.where(centres[:, 0] == 90, rng.uniform(0, 360, count), 0)
    return np.column_stack(
        [90 - abs(90 - coords[:, 0]), (coords[:, 1] + 180) % 360 - 180]
    )


def haversine(origins, destinations):
    (lat1, lon1), (lat2, lon2) = (
        np.radians(origins).T[:, :, None],
        np.radians(destinations).T[:, None, :],
    )
    hav = (
        np.sin((lat1 - lat2) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
    )
    return np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(hav.clip(0, 1))) + 0.5)


def make_points_df(spark, coords, schema=POINT_SCHEMA):
    return create_local_df(
        spark, [(index, *coord) for index, coord in enumerate(coords.tolist())], schema
    )


@pytest.fixture(scope="module")
def crowd(spark):
    queries = generate_random_points(1, 200, [0.001, 0.03, 0.2])
    points = generate_random_points(2, 1500, [0.00001, 0.002, 0.04])
    queries_df = make_points_df(
        spark, queries, "query_id long, latitude double, longitude double"
    )
    return queries_df, make_points_df(spark, points), haversine(queries, points)


def test_finds_nearest_point_across_multiple_grid_levels(crowd):
    queries_df, points_df, distances_m = crowd
    nearest_df = find_nearest_within_radius(
        queries_df, points_df, "point_id", 5000, few=20
    ).select("query_id", "point_id", "distance_m")
    expected = [
        (index, row.argmin(), row.min())
        for index, row in enumerate(distances_m)
        if row.min() <= 5000
    ]
    assert collect_sorted_rows(nearest_df) == expected and len(expected) < len(
        distances_m
    )


def test_sum_within_radius_counts_aggregated_cells_and_individual_points_once(crowd):
    queries_df, points_df, distances_m = crowd
    totals_df = sum_within_radius(
        queries_df, points_df, ["point_id"], 5000, few=20
    ).select("query_id", "point_id")
    assert collect_sorted_rows(totals_df) == [
        (n, np.flatnonzero(in_radius).sum())
        for n, in_radius in enumerate(distances_m <= 5000)
        if in_radius.any()
    ]


def test_density_clusters(spark):
    coords = generate_random_points(3, 1500, [0.001, 0.15, 0.3])
    is_neighbour = haversine(coords, coords) <= 5000
    is_core = is_neighbour.sum(axis=1) >= 4
    labels, next_labels = None, np.arange(len(coords), dtype=float)
    while not np.array_equal(labels, next_labels):
        labels, next_labels = next_labels, np.where(
            is_neighbour & is_core, next_labels, np.inf
        ).min(axis=1)
    roles = np.select([is_core, np.isfinite(labels)], ["core", "border"], "noise")
    clusters_df = find_density_clusters(make_points_df(spark, coords), 5000, 4).select(
        "point_id", "role", "cluster_id"
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, role, None if role == "noise" else labels[n])
        for n, role in enumerate(roles)
    ]
    assert set(roles) == {"core", "border", "noise"}


def test_burn_patch_can_span_multiple_tiles(spark):
    offsets = np.random.default_rng(4).permutation(9000).tolist()
    fires = [
        observation(
            position,
            latitude=(offset % 2 - 0.5) / 64,
            longitude=(offset - 4500) / 64,
            ocorrencia_foco=1,
        )
        for position, offset in enumerate(offsets)
        if offset != 8000
    ]
    patches_df = (
        label_burn_patches(table(spark, "observations", fires))
        .select("patch_cells", "patch_id")
        .distinct()
    )
    east_positions = [
        position for position, offset in enumerate(offsets) if offset > 8000
    ]
    west_positions = [
        position for position, offset in enumerate(offsets) if offset < 8000
    ]
    assert collect_sorted_rows(patches_df) == [
        (999, min(east_positions)),
        (8000, min(west_positions)),
    ]


@pytest.mark.parametrize(
    ("merge", "open_ground"), [(np.nanmin, False), (np.nanmean, True)]
)
def test_flood_fill_is_independent_of_tile_size(spark, merge, open_ground):
    rng = np.random.default_rng(5)
    cell_coords = np.argwhere(rng.random((40, 40)) < 0.45).tolist()
    cells = [
        (y + 100, x + 100, rng.random() if rng.random() < 0.02 else None)
        for y, x in cell_coords
    ]
    df = create_local_df(spark, cells, "cell_y int, cell_x int, value double")
    single_tile_rows = collect_sorted_rows(flood_fill(df, 6, merge, open_ground))
    assert (
        collect_sorted_rows(flood_fill(df, 6, merge, open_ground, tile_side=4))
        == single_tile_rows
    )
    assert {row[2] for row in single_tile_rows} >= set(range(7))
