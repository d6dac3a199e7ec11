"""Tests for density clustering when grid cells are connected only through their later points."""

import re

import pytest

from cinderline.operators.density import find_density_clusters
from cinderline.sources.tables import create_local_df
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.watching import watching_plans

METRES_PER_DEGREE = 111_195


@pytest.mark.parametrize(("options", "searched"), [({}, False), ({"few": 2}, True)])
def test_per_point_search_runs_only_for_cells_above_size_threshold(
    spark, options, searched
):
    northings_m = [
        100,
        200,
        300,
        2700,
        8400,
        8300,
        8200,
        7600,
        13_600,
        13_700,
        13_800,
        13_900,
    ]
    sites = [
        (point_id, None, metres / METRES_PER_DEGREE, 0.001)
        for point_id, metres in enumerate(northings_m)
    ]
    points_df = create_local_df(
        spark, sites, "point_id long, mes int, latitude double, longitude double"
    )
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        clusters = collect_sorted_rows(
            find_density_clusters(points_df, 5000, 4, ["mes"], **options).select(
                "point_id", "cluster_id"
            )
        )
    assert clusters == list(enumerate([0] * 8 + [8] * 4))
    assert bool(re.search(r"\boffer#", "".join(plans))) == searched
