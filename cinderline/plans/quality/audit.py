"""Refresh audits: row count reconciliation, rejection reasons and range checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.numbers import INFINITY
from cinderline.operators.cleaning import nan_to_null
from cinderline.operators.conform import rejection_reason, find_nonconforming_rows
from cinderline.operators.joins import selective_join, lookup
from cinderline.operators.quantiles import exact_medians
from cinderline.plans.refresh.curate import Curation, curate
from cinderline.plans.refresh.extract import read_current_weather
from cinderline.plans.refresh.load import read_facts
from cinderline.schemas import (
    FACT_TABLE,
    FALLBACK_SOURCE,
    FILE_COLUMNS,
    IMPUTABLE_COLUMNS,
    NUMERIC_COLUMNS,
    WEATHER_TABLE,
)
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.workspace import Workspace

# Inclusive (min, max) bounds on the physically possible values of each stored column.
VALID_RANGES = {
    "mes": (1, 12),
    "temperatura_c": (-273.1, INFINITY),
    "umidade_relativa": (0, 100),
    "velocidade_vento_kmh": (0, INFINITY),
    "precipitacao_mm": (0, INFINITY),
    "dias_sem_chuva": (0, INFINITY),
    "ndvi": (-1, 1),
    "indice_fwi": (0, INFINITY),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "ocorrencia_foco": (0, 1),
}


def count_refresh_rows(observations: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the rows a refresh reads, drops at each step, retains per risk class and loads."""

    def count_facts() -> dict[str, int]:
        curation = curate(observations, first_id=None)
        counts = curation.counts()
        rejected_count = find_nonconforming_rows(curation.rows, FACT_TABLE).count()
        return {
            **counts,
            "rejected": rejected_count,
            "loaded": counts["curated"] - rejected_count,
        }

    weather_counts_df = weather.agg(
        F.count("*").alias("weather_read"),
        F.count_if(F.col("fonte") == FALLBACK_SOURCE).alias("weather_fallback"),
        F.count_if(rejection_reason(WEATHER_TABLE).isNull()).alias("weather_loaded"),
    )
    spark = observations.sparkSession
    fact_counts, weather_counts = run_concurrently(
        spark, count_facts, weather_counts_df.first
    )
    return create_local_df(
        spark,
        (fact_counts | weather_counts.asDict()).items(),
        "metric string, row_count bigint",
    )


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count reconciliation for a refresh."""
    return count_refresh_rows(
        read_table(spark, data_dir, "observations"),
        read_current_weather(spark, data_dir),
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's exact median and non-null and null counts over the rows that pass curation."""
    valid_df = curate(
        read_table(spark, data_dir, "observations"), first_id=None, medians={}
    ).kept
    medians, (row_count, *non_null_counts) = run_concurrently(
        spark,
        lambda: exact_medians(valid_df, NUMERIC_COLUMNS),
        valid_df.agg(*map(F.count, ("*", *NUMERIC_COLUMNS))).first,
    )
    return create_local_df(
        spark,
        [
            (name, count, row_count - count, medians[name])
            for name, count in zip(NUMERIC_COLUMNS, non_null_counts)
        ],
        "column_name string, present bigint, missing bigint, median_value double",
    )


def explain_rejections(observations: DataFrame, curation: Curation) -> DataFrame:
    """Return the observations excluded from the fact table, with their raw values and first applicable `reason`.

    For duplicates ('repeated'), `kept_src_pos` identifies the first occurrence. Only source positions are shuffled
    for the full table; the other columns are shuffled only for rejected rows.
    """
    invalid_df = curation.screened.filter(F.isnotnull("reason")).select(
        "src_pos", "reason"
    )
    duplicate_positions_df = observations.select("src_pos").join(
        curation.screened.select("src_pos"), "src_pos", "left_anti"
    )
    reasons_df = invalid_df.union(
        find_nonconforming_rows(curation.rows, FACT_TABLE).select("src_pos", "reason")
    )
    reasons_df = materialize(
        reasons_df.union(duplicate_positions_df.withColumn("reason", F.lit("repeated")))
    )
    rejected_df = materialize(selective_join(observations, reasons_df, ["src_pos"]))

    is_duplicate = F.col("reason") == "repeated"
    originals_df = curation.screened.filter("copies > 1").select(
        *FILE_COLUMNS, F.col("src_pos").alias("kept_src_pos")
    )
    duplicates_df = nan_to_null(
        rejected_df.filter(is_duplicate).select(
            F.struct("*").alias("raw"), *FILE_COLUMNS
        )
    )
    matched_df = lookup(duplicates_df, originals_df, FILE_COLUMNS).select(
        "raw.*", "kept_src_pos"
    )
    return matched_df.unionByName(
        rejected_df.filter(~is_duplicate), allowMissingColumns=True
    )


def rejected_observations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the observations that a refresh rejects, along with their rejection reasons."""
    observations = read_table(spark, data_dir, "observations")
    rejected_df = explain_rejections(observations, curate(observations, first_id=None))
    quarantined_df = Workspace(spark, "audit", target).quarantine(
        "observations", rejected_df
    )
    return quarantined_df.select("src_pos", "delivery_id", "reason", "kept_src_pos")


def find_range_violations(facts: DataFrame) -> DataFrame:
    """Return one row per fact and column whose value fits the column's type but is outside `VALID_RANGES`."""
    stack_args = ", ".join(
        f"'{name}', double({name}), double('{low}'), double('{high}')"
        for name, (low, high) in VALID_RANGES.items()
    )
    stack_expr = f"stack({len(VALID_RANGES)}, {stack_args}) AS (column_name, bad_value, low, high)"
    unpivoted_df = facts.selectExpr("foco_id", stack_expr)
    return unpivoted_df.filter("bad_value NOT BETWEEN low AND high").drop("low", "high")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range values in the fact table, such as month 13 or a fire flag of 2."""
    return find_range_violations(
        read_facts(spark, data_dir, filled=IMPUTABLE_COLUMNS, keyed=True)
    )
