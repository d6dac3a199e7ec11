"""Standalone cleaning and casting steps. Rows keep their `src_pos` or `response_id` for comparison with the input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.operators.cleaning import (
    cast_integers,
    classify_risk,
    deduplicate,
    drop_incomplete,
    impute_median,
    label_season,
    nan_to_null,
    normalize_text,
)
from cinderline.operators.columns import round_columns, select_columns
from cinderline.operators.conform import add_load_timestamp
from cinderline.operators.ordering import assign_sequential_ids
from cinderline.operators.weather import apply_fallback, parse_weather
from cinderline.plans.refresh.curate import screen_observations
from cinderline.plans.refresh.load import FIXED_LOAD_TIME, read_facts
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    FACT_TABLE,
    FILE_COLUMNS,
    IMPUTABLE_COLUMNS,
    FWI_COLUMN,
    INTEGER_COLUMNS,
    WEATHER_MEASURES,
)
from cinderline.sources.tables import read_for_parsing, read_table


def read_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations, dropping all ingestion metadata except `src_pos`."""
    return select_columns(
        read_table(spark, data_dir, "observations"), ["src_pos", *FILE_COLUMNS]
    )


def values_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with NaN replaced by null."""
    return nan_to_null(read_raw_values(spark, data_dir))


def deduplicated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the observations, keeping the first occurrence."""
    return deduplicate(read_raw_values(spark, data_dir)).select(
        "src_pos", *FILE_COLUMNS
    )


def complete_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a missing temperature, humidity or fire flag."""
    return drop_incomplete(read_raw_values(spark, data_dir))


def truncated_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast month, dry days and fire flag to integers for the observations that pass screening."""
    valid_observations = screen_observations(read_raw_values(spark, data_dir)).filter(
        F.isnull("reason")
    )
    return cast_integers(valid_observations).select("src_pos", *INTEGER_COLUMNS)


def standardised_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the spelling of each observation's land cover."""
    return normalize_text(read_raw_values(spark, data_dir)).select(
        "src_pos", LAND_COVER_COLUMN
    )


def median_imputed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing optional measures with the medians of the raw table."""
    return impute_median(read_raw_values(spark, data_dir)).select(
        "src_pos", *IMPUTABLE_COLUMNS
    )


def raw_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each observation's risk class from its raw fire weather index (FWI)."""
    return classify_risk(
        values_without_nan(spark, data_dir).select("src_pos", FWI_COLUMN)
    )


def raw_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each observation's season from its raw month."""
    return label_season(values_without_nan(spark, data_dir).select("src_pos", "mes"))


def rounded_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the weather measures and FWI to one decimal place."""
    measures = [*WEATHER_MEASURES, FWI_COLUMN]
    return round_columns(
        values_without_nan(spark, data_dir).select("src_pos", *measures),
        measures,
        digits=1,
    )


def numbered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the observations in source order, starting at 1."""
    return assign_sequential_ids(
        read_raw_values(spark, data_dir).select("src_pos"), "row_no", ["src_pos"]
    )


def typed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated observations that conform to the fact table schema, cast to its types."""
    return read_facts(spark, data_dir, filled=IMPUTABLE_COLUMNS)


def timestamped_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's arrival time and the load timestamp a refresh would assign."""
    arrivals = read_table(spark, data_dir, "observations").select(
        "src_pos", "received_at"
    )
    return add_load_timestamp(arrivals, FACT_TABLE.load_time, FIXED_LOAD_TIME)


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outcome and measures of every logged response, including duplicates."""
    parsed = parse_weather(read_for_parsing(spark, data_dir, "weather_responses"))
    return parsed.select("response_id", "outcome", *WEATHER_MEASURES)


def responses_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every logged response to a live or fallback weather row."""
    return apply_fallback(parsed_responses(spark, data_dir)).drop("outcome")
