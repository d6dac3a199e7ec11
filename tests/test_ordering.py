"""Tests comparing sequential IDs, running totals, quantiles and joins with Python references on skewed data."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from cinderline.operators.joins import fits_broadcast, lookup
from cinderline.operators.ordering import (
    assign_sequential_ids,
    add_running_totals,
    sort_rows,
    top_per_group,
)
from cinderline.operators.quantiles import exact_medians, group_quantiles
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import create_local_df
from tests.builders import INF, NAN, collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.watching import watching_plans

SCHEMA = "id long, grp string, value double"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [
        (row_id, rng.choice(groups), float(rng.randrange(200)))
        for row_id in rng.sample(range(-9999, 9999), 900)
    ]


def test_sequential_ids_are_contiguous_regardless_of_partitioning(
    spark, strained, skewed
):
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted(skewed), start=5)
    ]
    for session in (spark, strained):
        assert (
            collect_sorted_rows(
                assign_sequential_ids(
                    create_local_df(session, skewed, SCHEMA).repartition(7),
                    "n",
                    ["id"],
                    5,
                )
            )
            == expected
        )


def test_sequential_ids_are_stable_across_task_retries(strained):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = strained.range(0, 3000, 3, numPartitions=3).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert collect_sorted_rows(assign_sequential_ids(df, "n", ["id"])) == [
        (index + 1, 3 * index) for index in range(1000)
    ]


def test_running_totals_accumulate_across_range_partitions(strained, skewed):
    group_totals, expected = Counter(), []
    for row_id, group, value in sorted(skewed):
        group_totals[group] += value
        expected.append((row_id, group, value, group_totals[group]))
    totals_df = add_running_totals(
        create_local_df(strained, skewed, SCHEMA), ["grp"], ["id"], ["value"]
    )
    assert collect_sorted_rows(totals_df) == [
        (*row, group_totals[row[1]]) for row in expected
    ]


def test_group_quantiles_interpolate(strained, skewed):
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1}
    actual = collect_sorted_rows(
        group_quantiles(
            create_local_df(strained, skewed, SCHEMA), ["grp"], "value", probabilities
        )
    )
    assert len(actual) == 4
    for group, *quantiles in actual:
        values = [value for _, key, value in skewed if key == group]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.floats(-1e300, 1e300, allow_subnormal=False), max_size=30)
)
def test_exact_medians_match_reference_for_arbitrary_floats(spark, values):
    non_null_values = [value for value in values if value is not None]
    median = exact_medians(
        create_local_df(spark, [(value,) for value in [*values, NAN]], "x double"),
        ["x"],
    )["x"]
    assert median == (statistics.median(non_null_values) if non_null_values else None)


def test_exact_medians_distinguish_adjacent_floats(spark):
    values = [1 + step * 2**-52 for step in range(500)] + [1.0001, 1 + 1e-9, -INF, INF]
    df = create_local_df(
        spark, [(value, -value) for value in values], "x double, y double"
    )
    assert exact_medians(df, ["x", "y"]) == {
        "x": statistics.median(values),
        "y": -statistics.median(values),
    }


def test_top_per_group(strained, skewed):
    top_df = top_per_group(
        create_local_df(strained, skewed, SCHEMA), ["grp"], [F.desc("value"), "id"], 3
    )
    ranks, expected = Counter(), []
    for row in sorted(skewed, key=lambda row: (-row[2], row[0])):
        ranks[row[1]] += 1
        expected.append((*row, ranks[row[1]]))
    assert collect_sorted_rows(top_df) == sorted(row for row in expected if row[3] <= 3)


def test_null_sorts_as_the_largest_value(spark):
    df = create_local_df(
        spark, [(1, 1.0), (2, None), (3, 2.0), (0, 2.0)], "id long, value double"
    )
    assert [row.id for row in sort_rows(df, ["-value"], ["id"]).collect()] == [
        2,
        0,
        3,
        1,
    ]
    assert [row.id for row in sort_rows(df, ["value"], ["-id"]).collect()] == [
        1,
        3,
        0,
        2,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_broadcast_lookup(spark, strained, skewed, how):
    labels = [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)]
    matches = {
        row: [label for group, label in labels if group == row[1]] for row in skewed
    }
    expected = {
        "inner": [(*row, label) for row in skewed for label in matches[row]],
        "left": [(*row, label) for row in skewed for label in matches[row] or [None]],
        "left_semi": [row for row in skewed if matches[row]],
        "left_anti": [row for row in skewed if not matches[row]],
    }
    for session, expect_shuffle in ((spark, False), (strained, True)):
        skewed_df = create_local_df(session, skewed, SCHEMA)
        labels_df = create_local_df(session, labels, "grp string, label int")
        joined_df = lookup(skewed_df, labels_df, ["grp"], how)
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == expect_shuffle
        assert collect_sorted_rows(joined_df) == sorted(expected[how])


def test_lookup_distributes_hot_key_across_partitions(strained, skewed):
    joined_df = lookup(
        create_local_df(strained, skewed, SCHEMA),
        create_local_df(strained, [("hot",)], "grp string"),
        ["grp"],
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_fits_broadcast_uses_uncompressed_size(spark):
    def make_nested_strings_df(repeats):
        return spark.range(1000).select(
            F.struct(F.array(F.repeat(F.col("id").cast("string"), repeats))).alias(
                "nested"
            )
        )

    assert fits_broadcast(make_nested_strings_df(10))
    assert not fits_broadcast(make_nested_strings_df(20_000))


def test_fits_broadcast_avoids_shuffle_and_scans_only_tables_with_small_files(spark):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    expressions = ("id", "repeat('x', 100)", "md5(string(id))")
    tables = [
        materialize(session.range(2000, numPartitions=2).selectExpr(f"{expr} AS value"))
        for expr in expressions
    ]
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        assert [fits_broadcast(table) for table in tables] == [True, False, False]
    assert len(plans) == 2 and "Exchange" not in "".join(plans)
