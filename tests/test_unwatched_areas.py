"""Test detection of fires that are far from densely clustered monitored locations."""

import re

from cinderline.operators import cleaning
from cinderline.plans.spatial.places import find_unwatched_areas
from tests.builders import make_location, observation, collect_sorted_rows, table
from tests.comparison import get_physical_plan
from tests.watching import watching_plans


def test_candidate_locations_are_aggregated_without_sorting(spark):
    locations_df = table(
        spark,
        "locations",
        [
            make_location(location_id, lat=-10 + location_id / 1e4)
            for location_id in range(300)
        ],
    )
    fires = [
        observation(1, ocorrencia_foco=1),
        observation(2, latitude=-9.25, ocorrencia_foco=1),
    ]
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        areas = collect_sorted_rows(
            find_unwatched_areas(table(spark, "observations", fires), locations_df)
        )
    assert areas == [(-10, -50, 2, 1, -9.25, -50.0)]
    assert not any(
        "offer#" in columns
        for columns in re.findall(r"\) SortAggregate\nInput (.*)", "".join(plans))
    )


def test_groups_full_rows_only_for_duplicates_and_ranks_only_unwatched_sites(
    spark, monkeypatch
):
    nearby_fires = [
        observation(position, ocorrencia_foco=1, altitude_m=float(position))
        for position in range(20)
    ]
    distant_fires = [(-9.25, 1.0), (-9.25, 1.0), (-9.25, 1.0), (-9.1, 1.0), (-9.1, 2.0)]
    distant_fires = [
        observation(20 + n, ocorrencia_foco=1, latitude=lat, altitude_m=altitude)
        for n, (lat, altitude) in enumerate(distant_fires)
    ]
    original_deduplicate = cleaning.deduplicate
    grouped_counts = []

    def deduplicate_spy(df, *args, **aggregates):
        grouped_counts.append(df.count())
        return original_deduplicate(df, *args, **aggregates)

    monkeypatch.setattr(cleaning, "deduplicate", deduplicate_spy)
    locations_df = table(spark, "locations", [make_location(1, lat=-10.0)])
    areas_df = find_unwatched_areas(
        table(spark, "observations", nearby_fires + distant_fires), locations_df
    )
    assert collect_sorted_rows(areas_df) == [(-10, -50, 23, 3, -9.1, -50.0)]
    assert grouped_counts == [3] and "LeftAnti" in get_physical_plan(areas_df)
