"""Tests that nearest-neighbour search aggregates candidates without sorting, for any ID values."""

import pytest

from cinderline.operators.proximity import find_nearest_within_radius
from cinderline.sources.tables import create_local_df
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("ids", [(-5, 3, 9), (-(2**63), 0, 2**63 - 1), (None, 1, 2)])
def test_nearest_neighbour_search_avoids_sort_aggregate(spark, ids):
    sites = zip(ids, (0.01, -0.01, 0.02), (0.0, 0.0, 0.0))
    points_df = create_local_df(
        spark, sites, "point_id long, latitude double, longitude double"
    )
    queries_df = create_local_df(
        spark,
        [(0.0, 0.0), (0.021, 0.0), (5.0, 0.0)],
        "latitude double, longitude double",
    )
    nearest_df = find_nearest_within_radius(queries_df, points_df, "point_id", 5000)
    assert collect_sorted_rows(nearest_df) == [
        (0.0, 0.0, ids[0], 1112),
        (0.021, 0.0, ids[2], 111),
    ]
    assert "SortAggregate" not in get_physical_plan(nearest_df)
