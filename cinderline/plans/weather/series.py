"""Weather time series per location, derived from the parsed lookup log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    elapsed_micros,
    utc_day,
)
from cinderline.functions.fire import is_geolocated_fire
from cinderline.functions.geo import CELL_COLUMNS, grid_cell
from cinderline.functions.numbers import truncated_divide
from cinderline.operators.cleaning import deduplicate
from cinderline.operators.joins import lookup
from cinderline.operators.timeseries import as_of_join, collapse_runs, trailing_window
from cinderline.operators.weather import apply_fallback, is_valid_reading, parse_weather
from cinderline.plans.weather.lookups import read_log
from cinderline.schemas import LONG_DROUGHT_DAYS, WEATHER_MEASURES
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_for_parsing, read_table
from cinderline.sources.warehouse import Warehouse


def _is_raining() -> Column:
    return F.col("precipitacao_mm") > 0


def summarise_daily_weather(log: DataFrame) -> DataFrame:
    """Aggregate lookups by location and UTC request date."""
    sort_key = F.when(
        F.isnotnull("temperatura_c"), F.struct("requested_at", "response_id")
    )
    return log.groupBy("location_id", utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("lookups"),
        F.count_if(is_valid_reading()).alias("readings"),
        F.max("temperatura_c").alias("max_temperature"),
        F.min("umidade_relativa").alias("min_humidity"),
        F.avg("velocidade_vento_kmh").alias("mean_wind"),
        F.count_if(_is_raining()).alias("rainy_readings"),
        F.max_by("temperatura_c", sort_key).alias("last_temperature"),
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup log and aggregate it by location and day."""
    return summarise_daily_weather(read_log(spark, data_dir))


def count_dry_days(log: DataFrame) -> DataFrame:
    """Count consecutive dry days per location for every day from its first reading to its last.

    Days without a reading count as dry. The window functions process one row per day, regardless of lookup frequency.
    """
    location_window = Window.partitionBy("location_id").orderBy("day")
    observed_days = (
        log.filter(F.isnotnull("precipitacao_mm"))
        .groupBy("location_id", utc_day("requested_at").alias("day"))
        .agg(F.bool_or(_is_raining()).alias("wet"))
    )
    last_wet_day = F.max(F.when(F.col("wet"), F.col("day"))).over(location_window)
    day_before_first = F.date_sub(F.min("day").over(location_window), 1)
    day_before_next = F.date_sub(F.lead("day").over(location_window), 1)
    date_ranges = observed_days.select(
        "location_id",
        "wet",
        F.coalesce(last_wet_day, day_before_first).alias("last_rain"),
        F.sequence("day", F.coalesce(day_before_next, "day")).alias("until_next"),
    )
    return date_ranges.select(
        "*", F.posexplode("until_next").alias("age", "day")
    ).selectExpr(
        "location_id",
        "day",
        "age = 0 AS observed",
        "age = 0 AND wet AS rained",
        "datediff(day, last_rain) AS dias_sem_chuva",
        f"datediff(day, last_rain) > {LONG_DROUGHT_DAYS} AS long_drought",
    )


def days_without_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the observations' `dias_sem_chuva` measure from weather lookups. Duplicates do not affect the result."""
    return count_dry_days(
        parse_weather(read_for_parsing(spark, data_dir, "weather_responses"))
    )


def summarise_trailing_weather(log: DataFrame, hours: int = 72) -> DataFrame:
    """For each valid reading, aggregate its location's temperature, humidity, wind and rain over the trailing `hours`."""
    readings = materialize(log.filter(is_valid_reading()).drop("logged_at", "outcome"))
    aggregates = {
        "readings": ("sum", F.lit(1)),
        "heat": ("sum", F.col("temperatura_c")),
        "temperatures": ("sum", F.isnotnull("temperatura_c").cast("int")),
        "min_humidity": ("min", F.col("umidade_relativa")),
        "max_wind": ("max", F.col("velocidade_vento_kmh")),
        "rainy_readings": ("sum", F.when(_is_raining(), 1).otherwise(0)),
    }
    return trailing_window(
        readings, ["location_id"], "requested_at", hours, aggregates
    ).select(
        "response_id",
        "location_id",
        "requested_at",
        "readings",
        F.try_divide("heat", "temperatures").alias("mean_temperature"),
        "min_humidity",
        "max_wind",
        "rainy_readings",
    )


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 72-hour rolling weather aggregates per location for each valid reading."""
    return summarise_trailing_weather(read_log(spark, data_dir))


def forward_fill_failed_lookups(log: DataFrame) -> DataFrame:
    """For each failed lookup, return all four measures and the age of its location's last valid reading."""
    log = materialize(log.drop("logged_at"))
    failures = log.filter(~is_valid_reading()).select(
        "response_id", "location_id", "requested_at"
    )
    readings = log.filter(is_valid_reading()).drop("outcome")
    forward_filled = as_of_join(
        failures,
        readings,
        ["location_id"],
        "requested_at",
        ["requested_at", "response_id"],
        "donor",
    )
    return forward_filled.select(
        *failures.columns,
        F.col("donor.response_id").alias("donor_id"),
        truncated_divide(
            elapsed_micros("donor.requested_at", "requested_at"), MICROS_PER_SECOND
        ).alias("age_seconds"),
        *(f"donor.{name}" for name in WEATHER_MEASURES),
    )


def last_good_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill failed lookups with the last valid reading instead of using an empty fallback row."""
    return forward_fill_failed_lookups(read_log(spark, data_dir))


def build_weather_versions(log: DataFrame) -> DataFrame:
    """Build SCD Type 2 weather history per location, starting a new version when the source or a measure changes."""
    tracked_columns = ["fonte", *WEATHER_MEASURES]
    snapshots = apply_fallback(log).groupBy("location_id", "requested_at")
    snapshots = snapshots.agg(
        F.max_by(F.struct(*tracked_columns), "response_id").alias("last")
    ).select("*", "last.*")
    runs = collapse_runs(snapshots, ["location_id"], "requested_at", tracked_columns)
    return runs.withColumnsRenamed({"run_no": "version_no", "run_rows": "lookups"})


def weather_history_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a history table of the row versions that each refresh of the weather table overwrites."""
    versions = build_weather_versions(
        parse_weather(read_for_parsing(spark, data_dir, "weather_responses"))
    )
    return Warehouse(spark, target).replace_table("weather_history", versions)


def attach_weather_as_of_arrival(
    observations: DataFrame,
    locations: DataFrame,
    log: DataFrame,
    max_age: int = MICROS_PER_DAY,
) -> DataFrame:
    """Join each distinct fire to the latest reading logged in its one-degree cell as of arrival, within `max_age`."""
    distinct_fires = deduplicate(
        observations.filter(is_geolocated_fire()),
        received_at=F.min_by("received_at", "src_pos"),
    )
    location_cells = (
        locations.dropna(subset=["lat", "lon"])
        .select("location_id", *grid_cell(1, "lat", "lon"))
        .dropna()
    )
    valid_readings = log.filter(is_valid_reading()).select(
        "location_id",
        "logged_at",
        "response_id",
        "umidade_relativa",
        "velocidade_vento_kmh",
    )
    fires, readings = run_concurrently(
        observations.sparkSession,
        lambda: materialize(
            distinct_fires.select("src_pos", "received_at", *grid_cell(1))
        ),
        lambda: materialize(
            lookup(valid_readings, location_cells, ["location_id"], costly=True).drop(
                "location_id"
            )
        ),
    )
    return (
        as_of_join(
            fires,
            readings,
            CELL_COLUMNS,
            "received_at",
            ["logged_at", "response_id"],
            "reading",
        )
        .withColumn(
            "reading",
            F.when(
                elapsed_micros("reading.logged_at", "received_at") <= max_age,
                F.col("reading"),
            ),
        )
        .selectExpr(
            "src_pos",
            "received_at",
            "reading.response_id",
            "reading.logged_at",
            "reading.umidade_relativa AS current_humidity",
            "reading.velocidade_vento_kmh AS current_wind",
        )
    )


def fire_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fire report with the weather known for its grid cell as of the report's arrival."""
    observations, locations = (
        read_table(spark, data_dir, name) for name in ("observations", "locations")
    )
    return attach_weather_as_of_arrival(
        observations, locations, read_log(spark, data_dir)
    )
