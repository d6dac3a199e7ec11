"""Tests for the physical plan properties that most affect performance on large tables."""

import re

import pytest

from cinderline.operators.joins import bloom_prefilter
from cinderline.plans.analytics.estimates import approx_measure_quantiles
from cinderline.plans.analytics.skill import measure_correlations
from cinderline.plans.refresh.extract import read_current_weather
from cinderline.plans.reports.standard import critical_observations
from cinderline.plans.spatial.maps import fire_spread_steps, peak_fire_season
from cinderline.plans.steps.cleaning import deduplicated_observations
from cinderline.plans.weather.lookups import parse_log
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table
from tests.comparison import get_physical_plan
from tests.watching import refuse_unscalable, watching_plans


def get_shuffle_inputs(plan):
    """Return the input column list of each shuffle in the plan, as text."""
    return re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)


def capture_executed_plans(job):
    """Run a job and return every physical plan it executes, including the plan for its result."""
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        job().toArrow()
    return plans


def test_cross_join_upstream_of_materialization_is_detected(spark):
    with watching_plans(refuse_unscalable), pytest.raises(
        AssertionError, match="NestedLoop|Cartesian"
    ):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_latest_response_is_selected_without_sorting_bodies(spark, small_dir):
    selection_plan, *downstream_plans = capture_executed_plans(
        lambda: read_current_weather(spark, small_dir)
    )
    assert (
        "body" not in selection_plan
        and "Sort" not in selection_plan
        and "SortAggregate" not in "".join(downstream_plans)
    )


def test_critical_observations_assigns_keys_without_global_sort(spark, small_dir):
    plans = "".join(
        capture_executed_plans(lambda: critical_observations(spark, small_dir))
    )
    assert "rangepartitioning" not in plans
    assert (
        sum("tipo_cobertura" in columns for columns in get_shuffle_inputs(plans)) == 1
    )


def test_rank_lookup_does_not_rematerialize_rows(strained, small_dir):
    plans = capture_executed_plans(lambda: measure_correlations(strained, small_dir))
    assert sum("src_pos" in plan for plan in plans) == 2


def test_bloom_prefilter_keeps_all_matches_without_shuffling_rows(strained):
    df = strained.range(100_000).selectExpr("id", "string(id) AS payload")
    keys_df = materialize(strained.range(0, 100_000, 50))
    filtered_df = bloom_prefilter(df, keys_df, ["id"])
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 and filtered_df.count() < 2020
    )
    assert not any(
        "payload" in columns
        for columns in get_shuffle_inputs(get_physical_plan(filtered_df))
    )


def test_bloom_prefilter_has_low_false_positive_rate_with_million_keys(spark):
    filtered_df = bloom_prefilter(
        spark.range(900_000, 1_100_000), spark.range(1_000_000), ["id"]
    )
    assert (
        filtered_df.filter("id < 1000000").count() == 100_000
        and filtered_df.count() < 101_000
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(deduplicated_observations(spark, small_dir))
    assert len(get_shuffle_inputs(plan)) == 1 and "partial_min(src_pos" in plan


def test_predicates_are_pushed_down_before_deduplication(spark, small_dir):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(peak_fire_season(spark, small_dir))
    )
    assert (
        "EqualTo(ocorrencia_foco,1.0)" in pushed_filters
        and "LessThanOrEqual(latitude,90.0)" in pushed_filters
    )


def test_job_without_deduplication_prunes_unused_columns(spark, small_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(fire_spread_steps(spark, small_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "indice_fwi",
        "latitude",
        "longitude",
        "ocorrencia_foco",
    ]


def test_quantile_sketches_are_built_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(approx_measure_quantiles(spark, small_dir))
    assert len(get_shuffle_inputs(plan)) == 1 and "partial_percentile_approx" in plan


def test_response_body_is_parsed_once_and_never_shuffled(spark, small_dir):
    log_df = parse_log(read_table(spark, small_dir, "weather_responses"))
    plan = get_physical_plan(log_df.filter("outcome = 'ok' AND temperatura_c > 30"))
    assert plan.count("parseJson") == 1
    assert not any("body" in columns for columns in get_shuffle_inputs(plan))
