"""Weather history per location, built from the lookup log and backfilled from historical staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.clock import MICROS_PER_WEEK, epoch_period_index
from cinderline.operators.cleaning import nan_to_null
from cinderline.operators.joins import lookup, with_join_hint
from cinderline.operators.weather import is_valid_reading
from cinderline.plans.refresh.extract import parse_weather_files
from cinderline.plans.weather.lookups import read_log
from cinderline.schemas import WEATHER_MEASURES
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_for_parsing, read_table
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.workspace import Workspace

HISTORY_TABLE = "weather_history"

_LOCATION_KEY = ["regiao", "latitude", "longitude"]


def extract_log_readings(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract the valid readings for known locations from a parsed log."""
    matched = lookup(
        log.filter(is_valid_reading()),
        locations.select("location_id"),
        ["location_id"],
        "left_semi",
        costly=True,
    )
    renamed = matched.withColumnsRenamed(
        {"requested_at": "read_at", "response_id": "source_id"}
    )
    return renamed.selectExpr("*", "'log' AS origin", "0L AS place_in_file")


def extract_file_readings(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract staged file records with the lowest `location_id` matching their name and coordinates (null if none).

    Files are deduplicated by content, keeping the earliest. Grouping by hash avoids shuffling the content.
    """
    earliest_file_id = F.min_by("file_id", F.struct("written_at", "file_id")).alias(
        "file_id"
    )
    unique_files = materialize(
        files.groupBy(F.sha2("content", 256)).agg(earliest_file_id).select("file_id")
    )
    parsed = parse_weather_files(files).dropna(subset="clima_id").drop("content")
    records = parsed.join(with_join_hint(unique_files), "file_id", "left_semi")

    location_groups = (
        nan_to_null(locations)
        .dropna(subset=["lat", "lon"])
        .groupBy("regiao", "lat", "lon")
    )
    location_lookup = materialize(
        location_groups.agg(F.min("location_id")).toDF(*_LOCATION_KEY, "location_id")
    )
    column_mapping = {
        "written_at": "read_at",
        "file_id": "source_id",
        "clima_id": "place_in_file",
    }
    joined = lookup(records, location_lookup, _LOCATION_KEY, "left", costly=True)
    return materialize(
        joined.withColumnsRenamed(column_mapping).withColumn("origin", F.lit("file"))
    )


def merge_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Upsert readings that have a location and at least one measure, rewriting only the affected week partitions.

    Conflicts on location and timestamp prefer log readings, then the highest `source_id`, then the last position in
    the file, which makes the merge idempotent.
    """
    value_columns = ["origin", "source_id", "place_in_file", *WEATHER_MEASURES]
    valid_readings = readings.dropna(subset="location_id").dropna(
        "all", subset=list(WEATHER_MEASURES)
    )
    rows = materialize(
        valid_readings.select(
            epoch_period_index("read_at", MICROS_PER_WEEK).alias("week"),
            "location_id",
            "read_at",
            *value_columns
        )
    )
    snapshot = warehouse.snapshot()
    unaffected_partitions = None
    if HISTORY_TABLE in snapshot.tables:
        weeks = {week for (week,) in rows.select("week").distinct().collect()}
        affected_partitions, unaffected_partitions = snapshot.tables[
            HISTORY_TABLE
        ].divide(weeks.__contains__)
        rows = rows.unionByName(affected_partitions.read(warehouse.spark))
    preferred_reading = F.max_by(
        F.struct(*value_columns),
        F.struct(F.col("origin") == "log", "source_id", "place_in_file"),
    )
    merged = (
        rows.groupBy("week", "location_id", "read_at")
        .agg(preferred_reading.alias("winner"))
        .select("*", "winner.*")
    )
    warehouse.publish(
        {
            HISTORY_TABLE: warehouse.stage(
                HISTORY_TABLE, merged.drop("winner"), "week"
            ).after(unaffected_partitions)
        },
        snapshot,
    )


def backfill_weather_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the log readings, backfill from historical staged files, and return the history table.

    Records that match no known location are quarantined.
    """
    workspace = Workspace(spark, "backfill", target)
    locations = read_table(spark, data_dir, "locations")
    merge_readings(
        workspace.warehouse, extract_log_readings(read_log(spark, data_dir), locations)
    )
    file_readings = extract_file_readings(
        read_for_parsing(spark, data_dir, "weather_files"), locations
    )
    merge_readings(workspace.warehouse, file_readings)
    workspace.quarantine(
        "weather_records",
        file_readings.filter(F.isnull("location_id")).withColumn(
            "reason", F.lit("unlisted")
        ),
    )
    return workspace.warehouse.read(HISTORY_TABLE).drop("week", "place_in_file")
