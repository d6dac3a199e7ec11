"""Tests for cleaning steps, type conformance and exact rounding."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinderline.functions.fire import has_fire_label, has_valid_fwi
from cinderline.functions.numbers import percent, format_plain_decimal, rounded_ratio
from cinderline.functions.text import WHITE_SPACE
from cinderline.operators.cleaning import (
    cast_integers,
    classify_risk,
    deduplicate,
    impute_median,
    normalize_text,
)
from cinderline.operators.columns import MissingColumnsError, select_columns
from cinderline.operators.conform import conform_types, find_nonconforming_rows
from cinderline.plans.refresh.load import read_facts
from cinderline.schemas import FACT_TABLE
from cinderline.sources.tables import read_table, create_local_df
from tests.builders import (
    INF,
    NAN,
    observation,
    collect_sorted_rows,
    table,
    write_tables,
)


def make_observations_df(spark, column, values):
    return table(
        spark,
        "observations",
        [observation(index, **{column: value}) for index, value in enumerate(values)],
    )


def collect_column_values(df, column):
    return [row[1] for row in collect_sorted_rows(df.select("src_pos", column))]


def test_deduplicate_compares_numeric_values_and_raw_text(spark):
    assert collect_column_values(
        deduplicate(make_observations_df(spark, "ndvi", [NAN, None, -0.0, 0.0])), "ndvi"
    ) == [None, 0]
    assert (
        deduplicate(
            make_observations_df(spark, "tipo_cobertura", ["a", "A", " a", "", None])
        ).count()
        == 5
    )


def test_predicate_pushdown_does_not_skip_file_with_only_negative_zeros(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, observations=[observation(1, ocorrencia_foco=-0.0, indice_fwi=-0.0)]
    )
    observations_df = read_table(spark, data_dir, "observations")
    assert [
        observations_df.filter(predicate).count()
        for predicate in (has_fire_label(), has_valid_fwi())
    ] == [1, 1]


def test_integers_are_truncated_toward_zero(spark):
    assert collect_column_values(
        cast_integers(make_observations_df(spark, "mes", [3.7, -3.7, 13])), "mes"
    ) == [3, -3, 13]


@pytest.mark.parametrize(
    ("name", "value"), [("mes", None), ("dias_sem_chuva", NAN), ("mes", 1e12)]
)
def test_cast_integers_raises_on_missing_value_or_overflow(spark, name, value):
    with pytest.raises(PySparkException, match=name):
        cast_integers(make_observations_df(spark, name, [value])).collect()


def test_normalize_text_only_trims_and_lowercases(spark):
    land_covers = [f"{space}Várzea  Alta{space}" for space in WHITE_SPACE] + [
        WHITE_SPACE,
        "ÚMIDO",
        None,
    ]
    normalized_df = normalize_text(
        make_observations_df(spark, "tipo_cobertura", land_covers)
    )
    assert collect_column_values(normalized_df, "tipo_cobertura") == [
        "várzea  alta"
    ] * len(WHITE_SPACE) + [None, "úmido", None]


def test_impute_median_averages_two_middle_values(spark):
    imputed_df = impute_median(
        make_observations_df(spark, "ndvi", [1, 2, 4, 10, None, NAN])
    )
    assert collect_column_values(imputed_df, "ndvi") == [1, 2, 4, 10, 3, 3]


def test_all_missing_fwi_stays_null_and_is_classified_as_critical(spark):
    classified_df = classify_risk(
        impute_median(make_observations_df(spark, "indice_fwi", [None, NAN]))
    )
    assert (
        collect_sorted_rows(classified_df.select("indice_fwi", "risco_classe"))
        == [(None, "critico")] * 2
    )


def test_classify_risk_accepts_custom_thresholds(spark):
    df = make_observations_df(spark, "indice_fwi", [4.9, 5])
    assert collect_column_values(
        classify_risk(df, cuts=[5], labels=["calm", "alert"]), "risco_classe"
    ) == ["calm", "alert"]
    with pytest.raises(ValueError, match="labels"):
        classify_risk(df, cuts=[5])


def test_conform_types_rounds_half_up_using_decimal_representation(spark):
    midpoints = [(step + Decimal("0.5")) / 1000 for step in range(-99_999, 99_999, 37)]
    conformed_df = conform_types(
        classify_risk(make_observations_df(spark, "ndvi", map(float, midpoints))),
        FACT_TABLE,
    )
    assert collect_column_values(conformed_df, "ndvi") == [
        midpoint.quantize(Decimal("0.001"), ROUND_HALF_UP) for midpoint in midpoints
    ]


@pytest.mark.parametrize(
    ("name", "fitting", "misfit", "reason"),
    [
        ("temperatura_c", 9999.949, 9999.95, "overflow"),
        ("latitude", -9999.999949, -9999.99995, "overflow"),
        ("altitude_m", NAN, INF, "overflow"),
        ("tipo_cobertura", "é" * 10, "é" * 10 + "e", "text_too_long"),
    ],
)
def test_nonconforming_value_is_rejected_or_raises_in_strict_mode(
    spark, name, fitting, misfit, reason
):
    df = classify_risk(make_observations_df(spark, name, [fitting, misfit]))
    assert collect_sorted_rows(conform_types(df, FACT_TABLE).select("src_pos")) == [
        (0,)
    ]
    assert collect_sorted_rows(
        find_nonconforming_rows(df, FACT_TABLE).select("src_pos", "reason")
    ) == [(1, reason)]
    with pytest.raises(PySparkException, match=reason):
        conform_types(df, FACT_TABLE, strict=True).collect()


@pytest.mark.parametrize(
    ("values", "stored"), [([10, 150, None], [0, 2]), ([90, 150, None], [0])]
)
def test_imputed_median_must_conform_even_in_unselected_column(
    spark, tmp_path, values, stored
):
    data_dir = write_tables(
        tmp_path,
        observations=[observation(n, ndvi=value) for n, value in enumerate(values)],
    )
    assert (
        sorted(row.src_pos for row in read_facts(spark, data_dir).collect()) == stored
    )


def test_ratios_avoid_double_rounding(spark):
    df = create_local_df(
        spark,
        [(23, 80), (-23, 80), (1, 0), (5 * 10**13 - 1, 10**15)],
        "part long, whole long",
    )
    numerator = F.col("part")
    denominator = F.col("whole")
    ratios_df = df.select(
        numerator,
        percent(numerator, denominator).alias("percent"),
        rounded_ratio(numerator, denominator).alias("ratio"),
    )
    assert [row[1:] for row in collect_sorted_rows(ratios_df)] == [
        (-28.8, -0.3),
        (None, None),
        (28.8, 0.3),
        (5.0, 0.0),
    ]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    expected = ["-3.1", "-0.00025", "0.0", "0.0000001", "0.001", "5.0", "179.123456789"]
    df = create_local_df(spark, [(float(text),) for text in expected], "x double")
    assert [
        text
        for _, text in collect_sorted_rows(
            df.withColumn("text", format_plain_decimal("x"))
        )
    ] == expected


def test_select_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="Mes, nota"):
        select_columns(table(spark, "observations", []), ["src_pos", "Mes", "nota"])
