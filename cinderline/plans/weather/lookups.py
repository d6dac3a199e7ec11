"""Parse and archive the weather lookup log, monitor failures and build retry requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    elapsed_micros,
    utc_day,
    utc_hour,
)
from cinderline.functions.geo import has_valid_coordinates
from cinderline.functions.numbers import percent, truncated_divide
from cinderline.operators.joins import lookup
from cinderline.operators.quantiles import value_at_rank, value_ranks
from cinderline.operators.weather import is_valid_reading, parse_weather
from cinderline.schemas import WEATHER_MEASURES
from cinderline.sources.folders import Folder, resolve_target_folder
from cinderline.sources.scratch import materialize
from cinderline.sources.stages import read_json, write_json
from cinderline.sources.tables import read_for_parsing, read_table
from cinderline.sources.weather_service import PLACEHOLDER_SERVICE, request_url
from cinderline.sources.workspace import Workspace

LOOKUP_COLUMNS = (
    "response_id",
    "location_id",
    "requested_at",
    "logged_at",
    "outcome",
    *WEATHER_MEASURES,
)
FALLBACK_OUTCOMES = ("failed", "malformed", "incomplete")
LATE_ARRIVAL_THRESHOLD = MICROS_PER_HOUR

# Measures use the variant type to distinguish an explicit JSON null from a missing field.
_ARCHIVE_SCHEMA = (
    "response_id bigint, location_id bigint, requested_at timestamp, logged_at timestamp, outcome string, "
    + "".join(f"{name} variant, " for name in WEATHER_MEASURES)
    + "day date"
)


def parse_log(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per lookup. Deduplicating after parsing avoids shuffling response bodies."""
    return parse_weather(responses).select(*LOOKUP_COLUMNS).distinct()


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the lookup log in `data_dir`."""
    return parse_log(read_for_parsing(spark, data_dir, "weather_responses"))


def parse_weather_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten the full log into readings with their outcomes, and quarantine malformed responses with their bodies."""
    parsed = parse_weather(read_for_parsing(spark, data_dir, "weather_responses"))
    is_malformed = F.col("outcome") == "malformed"
    log = materialize(
        parsed.select(
            *LOOKUP_COLUMNS, F.when(is_malformed, F.col("body")).alias("body")
        ).distinct()
    )
    malformed_responses = (
        log.filter(is_malformed)
        .drop(*WEATHER_MEASURES)
        .withColumnRenamed("outcome", "reason")
    )
    Workspace(spark, "parse", target).quarantine("responses", malformed_responses)
    return log.drop("body")


def build_retry_requests(
    locations: DataFrame, log: DataFrame, service: str
) -> DataFrame:
    """Build a retry request, with its consecutive failure count, for each location that needs one.

    Includes locations with valid coordinates whose latest lookup was unsuccessful or that were never looked up.
    """
    sort_key = F.struct("requested_at", "response_id")
    log = materialize(
        log.select(
            "location_id", sort_key.alias("turn"), is_valid_reading().alias("ok")
        )
    )
    last_success = materialize(
        log.filter("ok").groupBy("location_id").agg(F.max("turn").alias("last_ok"))
    )
    failure_counts = (
        lookup(log.filter("NOT ok"), last_success, ["location_id"], "left")
        .filter("last_ok IS NULL OR turn > last_ok")
        .groupBy("location_id")
        .agg(F.count("*").alias("failures"))
    )
    return (
        locations.filter(has_valid_coordinates("lat", "lon"))
        .join(last_success, "location_id", "left")
        .join(failure_counts, "location_id", "left")
        .filter("last_ok IS NULL OR failures > 0")
        .select(
            "location_id",
            request_url(service).alias("url"),
            F.col("last_ok.requested_at").alias("last_ok_at"),
            F.coalesce("failures", F.lit(0)).alias("failures_since"),
        )
    )


def retry_weather_requests(
    spark: SparkSession, data_dir: str, service: str = PLACEHOLDER_SERVICE
) -> DataFrame:
    """Return retry requests for locations whose lookup resulted in a fallback, without sending them."""
    return build_retry_requests(
        read_table(spark, data_dir, "locations"), read_log(spark, data_dir), service
    )


def archive_lookups(log: DataFrame, archive: Folder) -> None:
    """Append parsed lookups to a JSON archive partitioned by UTC request date, skipping those already archived.

    Only the affected partitions are read, and existing files are never rewritten. `log` should be materialized.
    """
    records = log.withColumn("day", utc_day("requested_at"))
    if archive.names("day=*"):
        days = [day for (day,) in records.select("day").distinct().collect()]
        archived = read_json(archive.spark, archive.path, _ARCHIVE_SCHEMA).filter(
            F.col("day").isin(days)
        )
        records = records.join(
            archived.select("response_id"), "response_id", "left_anti"
        )
    write_json(
        records.hint("rebalance", "day"),
        archive.path,
        mode="append",
        partition_by=["day"],
    )


def archive_weather_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive on-time lookups, merge late arrivals twice to exercise idempotency, and summarise the archive by day."""
    archive = resolve_target_folder(spark, target).child("weather_archive")
    log = materialize(read_log(spark, data_dir))
    is_late = elapsed_micros("requested_at", "logged_at") > LATE_ARRIVAL_THRESHOLD
    for batch_filter in (~is_late, is_late, is_late):
        archive_lookups(log.filter(batch_filter), archive)
    return (
        read_json(spark, archive.path, _ARCHIVE_SCHEMA)
        .groupBy("day")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_late).alias("late_records"),
            F.count_if(is_valid_reading()).alias("ok_records"),
            sum(F.count_if(F.is_variant_null(name)) for name in WEATHER_MEASURES).alias(
                "null_fields"
            ),
            F.max(F.col("temperatura_c").cast("double")).alias("max_temperature"),
        )
    )


def summarise_service_health(log: DataFrame) -> DataFrame:
    """Compute fallback counts by outcome, the number of affected locations and the exact p95 delay per UTC hour."""
    delay = (elapsed_micros("requested_at", "logged_at") / MICROS_PER_SECOND).alias(
        "delay"
    )
    calls = materialize(
        log.select(
            utc_hour("requested_at").alias("hour_start"),
            "location_id",
            "outcome",
            delay,
        )
    )
    outcome_stats = calls.groupBy("hour_start").agg(
        F.count("*").alias("lookups"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in FALLBACK_OUTCOMES
        ),
        percent(F.count_if(~is_valid_reading()), F.count("*")).alias("fallback_pct"),
        F.count_distinct(F.when(~is_valid_reading(), F.col("location_id"))).alias(
            "places_hit"
        ),
    )
    p95_rank = truncated_divide(F.col("n_total") * 95 + 99, 100)
    ranks = value_ranks(calls, ["hour_start"], "delay")
    p95_delays = ranks.groupBy("hour_start").agg(
        value_at_rank(p95_rank, "delay").alias("p95_delay")
    )
    return outcome_stats.join(p95_delays, "hour_start")


def weather_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly fallback rate, failure reasons and request-to-log latency."""
    return summarise_service_health(read_log(spark, data_dir))
