"""Standalone reporting steps, each applied to the fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import season
from cinderline.functions.geo import latitude_band
from cinderline.functions.numbers import rounded_mean
from cinderline.operators.aggregates import (
    event_rate,
    group_by_expressions,
    group_count,
    group_min_max,
    group_mean,
    group_sum,
    share_of_total,
)
from cinderline.operators.cleaning import filter_critical
from cinderline.operators.columns import decimals_to_double
from cinderline.operators.joins import join_latitude_band
from cinderline.operators.ordering import sort_rows, top_groups, top_rows
from cinderline.plans.refresh.load import read_facts, read_facts_and_weather
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    IMPUTABLE_COLUMNS,
    FIRE_FLAG_COLUMN,
    FWI_COLUMN,
)


def critical_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts in the highest risk class with low humidity and a long drought."""
    return decimals_to_double(
        filter_critical(read_facts(spark, data_dir, filled=IMPUTABLE_COLUMNS))
    )


def facts_by_month_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by month and risk class."""
    return group_count(
        read_facts(spark, data_dir, filled=[FWI_COLUMN]), ["mes", "risco_classe"]
    )


def fires_by_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fires by land cover."""
    return group_sum(
        read_facts(spark, data_dir), [LAND_COVER_COLUMN], FIRE_FLAG_COLUMN, name="fires"
    )


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature, dry days and fire weather index (FWI) by month."""
    return group_mean(
        read_facts(spark, data_dir, filled=[FWI_COLUMN]),
        ["mes"],
        ["temperatura_c", "dias_sem_chuva", FWI_COLUMN],
    )


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum humidity and maximum FWI by month."""
    facts = read_facts(spark, data_dir, filled=[FWI_COLUMN])
    return decimals_to_double(
        group_min_max(facts, ["mes"], lowest=["umidade_relativa"], highest=[FWI_COLUMN])
    )


def fire_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire occurrence rate by risk class."""
    return event_rate(
        read_facts(spark, data_dir, filled=[FWI_COLUMN]),
        ["risco_classe"],
        FIRE_FLAG_COLUMN,
    )


def fires_by_band_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts and fires by latitude band and season."""
    keys = [latitude_band().alias("band"), season().alias("estacao")]
    facts = read_facts(spark, data_dir, filled=["latitude"])
    return group_by_expressions(
        facts, keys, {"facts": F.count("*"), "fires": F.sum(FIRE_FLAG_COLUMN)}
    )


def cover_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each land cover's share of all facts."""
    return share_of_total(read_facts(spark, data_dir), [LAND_COVER_COLUMN])


def band_history_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored location with history, return the fact count, fire count and mean FWI of its latitude band."""
    aggregates = {
        "facts": F.count("*"),
        "fires": F.sum(FIRE_FLAG_COLUMN),
        "mean_fwi": rounded_mean(FWI_COLUMN),
    }
    location_stats = join_latitude_band(
        *read_facts_and_weather(spark, data_dir), aggregates
    )
    return location_stats.select(
        "location_id", "regiao", F.col("band").cast("int"), *aggregates
    )


def facts_sorted_by_fwi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts sorted by FWI in descending order."""
    facts = read_facts(spark, data_dir, filled=[FWI_COLUMN]).select(
        "src_pos", FWI_COLUMN, "risco_classe"
    )
    return sort_rows(decimals_to_double(facts), [f"-{FWI_COLUMN}"], ties=["src_pos"])


def top_fire_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five land covers with the most fires."""
    return top_groups(
        read_facts(spark, data_dir), [LAND_COVER_COLUMN], FIRE_FLAG_COLUMN, name="fires"
    )


def longest_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten facts with the most days without rain."""
    facts = read_facts(spark, data_dir).select(
        "src_pos", "dias_sem_chuva", LAND_COVER_COLUMN
    )
    return top_rows(facts, ["-dias_sem_chuva", "src_pos"])
