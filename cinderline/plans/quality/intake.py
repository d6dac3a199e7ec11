"""Data quality checks on raw deliveries, before any cleaning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.numbers import INFINITY, is_finite
from cinderline.functions.text import normalize_label
from cinderline.operators.aggregates import group_count, group_sum
from cinderline.operators.cleaning import deduplicate
from cinderline.operators.columns import unpivot_measures
from cinderline.operators.conform import find_key_violations
from cinderline.operators.joins import lookup
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    FACT_TABLE,
    FILE_COLUMNS,
    NUMERIC_COLUMNS,
)
from cinderline.sources.deliveries import file_headers, parse_lines, rejected_lines
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df

CANDIDATE_KEYS = (
    ("observations", "src_pos"),
    ("observation_fixes", "fix_id"),
    ("observation_fixes", "src_pos"),
    ("weather_responses", "response_id"),
)


def check_primary_key(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[tuple[str, str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Find null and duplicate values in each (table, column) candidate key for a load or merge."""
    violation_dfs = [
        find_key_violations(read_table(spark, data_dir, table), key).select(
            F.lit(f"{table}.{key}").alias("candidate"), "*"
        )
        for table, key in candidates
    ]
    return reduce(DataFrame.union, violation_dfs)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each delivered file's header: the missing columns and the number of extra columns."""
    expected_cols = F.lit(sorted(FILE_COLUMNS))
    return file_headers(read_table(spark, data_dir, "observation_lines")).select(
        "file_id",
        "accepted",
        F.array_join(F.array_except(expected_cols, "names"), ",").alias(
            "missing_columns"
        ),
        F.size(
            F.filter("names", lambda name: ~F.array_contains(expected_cols, name))
        ).alias("extra_columns"),
        "data_lines",
    )


def unreadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected during extraction by file and reason, with the first as an example."""
    rejected_df = rejected_lines(
        parse_lines(read_table(spark, data_dir, "observation_lines"))
    )
    return rejected_df.groupBy("file_id", "reason").agg(
        F.count("*").alias("lines"),
        F.min("src_pos").alias("first_pos"),
        F.min_by("line", "src_pos").alias("example"),
    )


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each observation, with its occurrence count and distinct delivery count."""
    observations = read_table(spark, data_dir, "observations")
    deduped_df = deduplicate(
        observations, copies=F.count("*"), deliveries=F.count_distinct("delivery_id")
    )
    return deduped_df.select("src_pos", "copies", "deliveries", *FILE_COLUMNS)


def trace_duplicate_sources(observations: DataFrame) -> DataFrame:
    """Return the count and share of each delivery's rows that first appeared in each earlier delivery.

    Duplicates are joined only to their first occurrence, which avoids a join explosion for rows in many deliveries.
    """
    deduped_df = materialize(
        deduplicate(observations, [*FILE_COLUMNS, "delivery_id"], copies=F.count("*"))
    )
    first_deliveries_df = (
        deduped_df.groupBy(*FILE_COLUMNS)
        .agg(
            F.min_by("delivery_id", "src_pos").alias("first_delivery_id"),
            F.count("*").alias("deliveries"),
        )
        .filter("deliveries > 1")
    )
    duplicates_df = lookup(
        deduped_df, materialize(first_deliveries_df), FILE_COLUMNS
    ).filter("delivery_id <> first_delivery_id")
    duplicate_counts_df = group_sum(
        duplicates_df, ["delivery_id", "first_delivery_id"], "copies", "repeated_rows"
    )
    delivery_counts_df = materialize(
        group_sum(deduped_df, ["delivery_id"], "copies", "delivery_rows")
    )
    joined_df = lookup(
        duplicate_counts_df, delivery_counts_df, ["delivery_id"], costly=True
    )
    return joined_df.withColumn(
        "share", F.col("repeated_rows") / F.col("delivery_rows")
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlap between deliveries. A share near 1 indicates a batch that the supplier sent twice."""
    return trace_duplicate_sources(read_table(spark, data_dir, "observations"))


def profile_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Count the null, NaN, infinite and finite values in each numeric column.

    Also reports the distinct count, minimum, maximum and mode of the finite values.
    """
    value = F.col("value")
    frequency = F.col("n")
    has_finite_value = is_finite("value")
    predicates = {
        "nulls": value.isNull(),
        "nans": F.isnan(value),
        "infinite": F.abs(value) == INFINITY,
        "finite": has_finite_value,
    }
    frequencies_df = group_count(
        unpivot_measures(df, [], columns), ["measure", "value"], name="n"
    )
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "measure string, value double, n long",
    )
    mode = F.min(
        F.when(has_finite_value, F.struct((-frequency).alias("rarity"), value))
    )
    return (
        frequencies_df.union(zero_counts_df)
        .groupBy(F.col("measure").alias("column_name"))
        .agg(
            *(
                F.sum(F.when(predicate, frequency).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            ),
            F.count_if(has_finite_value).alias("distinct_values"),
            F.min(F.when(has_finite_value, value)).alias("min_value"),
            F.max(F.when(has_finite_value, value)).alias("max_value"),
            mode["value"].alias("top_value"),
            F.coalesce(-mode["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw numeric columns."""
    return profile_columns(read_table(spark, data_dir, "observations"))


def summarise_cover_spellings(observations: DataFrame) -> DataFrame:
    """Return each raw land cover spelling with its normalized label and its share of that label's rows.

    `fits` indicates whether the label is within the fact table column's byte limit.
    """
    spellings_df = group_count(
        observations.selectExpr(f"{LAND_COVER_COLUMN} AS spelling").dropna(),
        ["spelling"],
    )
    spellings_df = materialize(
        spellings_df.withColumn("cover", normalize_label("spelling"))
    )
    exceeds_max_bytes = (
        F.octet_length("cover") > FACT_TABLE.column(LAND_COVER_COLUMN).max_bytes
    )
    return lookup(
        spellings_df, group_sum(spellings_df, ["cover"], "row_count"), ["cover"]
    ).select(
        "spelling",
        "cover",
        "row_count",
        (F.col("row_count") / F.col("total")).alias("share"),
        F.when(exceeds_max_bytes, False).otherwise(True).alias("fits"),
    )


def cover_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw land cover spellings map to normalized labels."""
    return summarise_cover_spellings(read_table(spark, data_dir, "observations"))
