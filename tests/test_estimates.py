"""Tests that approximate results match exact values within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from cinderline.plans.analytics.estimates import (
    SKETCHED_MEASURES,
    approx_distinct_fire_sites,
    approx_measure_quantiles,
    frequent_fire_sites,
    sample_months,
    sampled_fire_rates,
    sketch_frequent_sites,
)
from cinderline.sources.tables import read_table
from tests.builders import collect_sorted_rows

COORDINATE_COLUMNS = ["latitude", "longitude"]


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return pd.read_parquet(f"{data_dir}/observations.parquet")


@pytest.fixture(scope="module")
def fires(rows):
    return rows[
        (rows.ocorrencia_foco == 1)
        & rows.latitude.between(-90, 90)
        & rows.longitude.between(-180, 180)
    ]


def test_approx_quantiles_are_within_rank_error(spark, data_dir, rows):
    melted_pdf = rows.assign(
        cover=rows.tipo_cobertura.fillna("").str.strip().str.lower()
    ).melt("cover", SKETCHED_MEASURES)
    groups = {
        key: np.sort(group.value)
        for key, group in melted_pdf[np.isfinite(melted_pdf.value)].groupby(
            ["cover", "variable"]
        )
    }
    estimates = collect_sorted_rows(approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(groups)
    for land_cover, measure, percentile, count, estimate in estimates:
        values = groups[land_cover or "", measure]
        assert count == len(values)
        assert (
            abs(np.flatnonzero(values == estimate) + 1 - count * percentile / 100).min()
            <= 0.001 * count + 1
        )


def test_approx_distinct_site_counts_are_within_tolerance(spark, data_dir, fires):
    days = fires.received_at.dt.date
    estimates = collect_sorted_rows(approx_distinct_fire_sites(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(days.value_counts().items())
    for day, _, *site_counts in estimates:
        window_masks = [
            days == day,
            days.between(day - pd.Timedelta(days=6), day),
            days <= day,
        ]
        assert site_counts == pytest.approx(
            [
                len(fires[mask].drop_duplicates(COORDINATE_COLUMNS))
                for mask in window_masks
            ],
            rel=0.05,
            abs=2,
        )


def test_frequent_site_counts_are_within_tolerance(strained, data_dir, fires):
    counts = fires.groupby(COORDINATE_COLUMNS).size()
    tolerance = 0.0005 * len(fires)
    estimates = {
        (lat, lon): (count, total)
        for lat, lon, count, total in collect_sorted_rows(
            frequent_fire_sites(strained, data_dir)
        )
    }
    assert (
        set(counts.index[counts >= 2 * tolerance])
        <= set(estimates)
        <= set(counts.index[counts >= tolerance])
    )
    assert all(
        abs(count - counts[site]) <= tolerance and total == len(fires)
        for site, (count, total) in estimates.items()
    )


def test_frequent_sites_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    latitude_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id / 1e4 END AS latitude"
    fires_df = spark.range(400_000, numPartitions=2).selectExpr(
        latitude_expr, "0D AS longitude", "1D AS ocorrencia_foco"
    )
    assert collect_sorted_rows(sketch_frequent_sites(fires_df)) == [
        (-1, 0, pytest.approx(400, abs=100), 400_000)
    ]


def test_sampled_fire_rates_are_within_tolerance(spark, data_dir, rows):
    labels_by_month = (
        rows[rows.mes.isin(range(1, 13)) & rows.ocorrencia_foco.isin([0, 1])]
        .groupby("mes")
        .ocorrencia_foco
    )
    estimates = collect_sorted_rows(sampled_fire_rates(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (month, n, min(n, 1000)) for month, n in labels_by_month.size().items()
    ]
    for month, count, sample_size, rate, margin in estimates:
        assert rate == pytest.approx(
            labels_by_month.mean()[month], abs=0.08 if sample_size < count else 1e-12
        )
        assert margin == pytest.approx(
            1.96 * np.sqrt(rate * (1 - rate) / sample_size * (1 - sample_size / count))
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    def collect_sample(num_partitions, seed):
        observations_df = read_table(spark, small_dir, "observations").repartition(
            num_partitions
        )
        return collect_sorted_rows(
            sample_months(observations_df, 20, seed).select("src_pos")
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(1, seed=2)
    )
