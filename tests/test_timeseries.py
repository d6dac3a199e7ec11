"""Test bucketed time series operators against naive implementations, with key skew within and across time buckets."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cinderline.operators.timeseries import as_of_join, collapse_runs, trailing_window
from cinderline.sources.tables import create_local_df
from tests.builders import at, collect_sorted_rows

SCHEMA = "id long, key long, at timestamp, value double"


@pytest.fixture(scope="module")
def series():
    rng = random.Random(2)
    keys = [1] * 100 + list(range(40))
    values = [1.0, 1.0, 1.0, 2.0, None]
    return [
        (row_id, rng.choice(keys), at(rng.randrange(240) / 6), rng.choice(values))
        for row_id in range(500)
    ]


def test_as_of_join(strained, series):
    left_rows, right_rows = series[:400], series[400:]
    dfs = (create_local_df(strained, rows, SCHEMA) for rows in (left_rows, right_rows))
    joined_df = as_of_join(*dfs, ["key"], "at", ["at", "id"], "match").select(
        "id", F.col("match.id").alias("match")
    )
    assert collect_sorted_rows(joined_df) == [
        (
            row_id,
            max(
                ((t, i) for i, k, t, _ in right_rows if k == key and t <= timestamp),
                default=(None, None),
            )[1],
        )
        for row_id, key, timestamp, _ in left_rows
    ]


@pytest.mark.parametrize("hours", [1, 2, 7])
def test_trailing_window(strained, series, hours):
    aggregates = {
        "ids": ("sum", F.col("id")),
        "first": ("min", F.col("id")),
        "top": ("max", F.col("value")),
    }
    actual_df = trailing_window(
        create_local_df(strained, series, SCHEMA), ["key"], "at", hours, aggregates
    )
    expected = []
    for row_id, key, timestamp, _ in series:
        window = {
            i: v
            for i, k, t, v in series
            if k == key and timestamp - timedelta(hours=hours) < t <= timestamp
        }
        expected.append(
            (
                row_id,
                sum(window),
                min(window),
                max(filter(None, window.values()), default=None),
            )
        )
    assert collect_sorted_rows(actual_df.select("id", *aggregates)) == expected


def test_collapse_runs(strained, series):
    rows = sorted({row[1:3]: row for row in series}.values(), key=lambda row: row[1:3])
    expected = []
    for key, history in groupby(rows, key=lambda row: row[1]):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[3])]
        end_times = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][2], end_times[n], len(run), run[0][3])
            for n, run in enumerate(runs)
        ]
    assert (
        collect_sorted_rows(
            collapse_runs(
                create_local_df(strained, rows, SCHEMA), ["key"], "at", ["value"]
            )
        )
        == expected
    )
