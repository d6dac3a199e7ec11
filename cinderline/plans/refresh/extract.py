"""Extract delivered CSV files, weather API responses and staged weather files into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cinderline.functions.json_values import json_number, json_string
from cinderline.operators.arrivals import is_recent_arrival
from cinderline.operators.cleaning import nan_to_null
from cinderline.operators.columns import compute_once
from cinderline.operators.joins import selective_join
from cinderline.operators.weather import (
    DOCUMENT_PATH,
    apply_fallback,
    parse_json_document,
    parse_weather,
)
from cinderline.schemas import (
    FALLBACK_SOURCE,
    FILE_COLUMNS,
    RAW_SCHEMA,
    WEATHER_MEASURES,
    WEATHER_SCHEMA,
)
from cinderline.session import run_concurrently
from cinderline.sources.deliveries import (
    file_headers,
    parse_lines,
    readable_rows,
    rejected_files,
    rejected_lines,
)
from cinderline.sources.scratch import materialize
from cinderline.sources.stages import read_csv
from cinderline.sources.staging import RAW_OBSERVATIONS, RAW_WEATHER
from cinderline.sources.tables import read_for_parsing, read_table
from cinderline.sources.weather_service import PLACEHOLDER_SERVICE, fetch_weather
from cinderline.sources.workspace import Workspace

WEATHER_SERVICE_SETTING = "spark.cinderline.weatherService"


def stage_observations(observations: DataFrame, workspace: Workspace) -> str:
    """Overwrite the raw CSV stage with `src_pos` and the file columns, and return its path."""
    return workspace.stage_csv(
        RAW_OBSERVATIONS, nan_to_null(observations.select("src_pos", *FILE_COLUMNS))
    )


def extract_files(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse and stage the lines of delivered files, quarantining malformed files and lines."""
    headers = materialize(file_headers(lines))
    parsed = materialize(parse_lines(lines, headers))
    valid_rows = readable_rows(parsed)
    counts = parsed.agg(
        F.count_if(F.isnull("reason")).alias("read"),
        F.count("reason").alias("quarantined_lines"),
    )
    run_concurrently(
        workspace.spark,
        lambda: stage_observations(valid_rows, workspace),
        lambda: workspace.quarantine("files", rejected_files(headers)),
        lambda: workspace.quarantine("lines", rejected_lines(parsed)),
        lambda: workspace.record("extract_counts", counts.first().asDict()),
    )
    return valid_rows


def extract_observation_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the parseable rows of the delivered CSV files, with columns mapped by name and no further cleaning."""
    return extract_files(
        read_for_parsing(spark, data_dir, "observation_lines"),
        Workspace(spark, "extract", target),
    )


def csv_stage_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage a week-old snapshot of the observations, overwrite it with the full set, and read the CSV back."""
    workspace = Workspace(spark, "stage", target)
    observations = read_table(spark, data_dir, "observations")
    stage_observations(observations.filter(~is_recent_arrival(observations)), workspace)
    return read_csv(spark, stage_observations(observations, workspace), RAW_SCHEMA)


def current_weather(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one weather row per location from its latest response, with its `outcome` ('unanswered' if none exists).

    An older successful response is never used. The latest is selected on key columns only, so response bodies are
    never sorted, and only one per location is shuffled and parsed.
    """
    recency_key = F.expr(
        "unix_micros(requested_at) * 18446744073709551616BD + response_id"
    )
    latest_ids = materialize(
        responses.groupBy("location_id").agg(
            F.max_by("response_id", recency_key).alias("response_id")
        )
    )
    latest_responses = selective_join(
        responses, latest_ids.select("response_id"), ["response_id"], "left_semi"
    )
    payloads = latest_responses.select(
        "location_id", F.struct("http_status", "error", "body").alias("answer")
    ).distinct()
    location_responses = locations.join(
        payloads.hint("merge"), "location_id", "left"
    ).select("*", "answer.*")
    weather = apply_fallback(parse_weather(location_responses)).select(
        "location_id",
        "regiao",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        *WEATHER_MEASURES,
        "fonte",
        F.when(F.isnull("answer"), "unanswered")
        .otherwise(F.col("outcome"))
        .alias("outcome"),
    )
    return nan_to_null(weather)


def read_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `current_weather` for all locations, using the recorded API responses."""
    return current_weather(
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, "weather_responses"),
    )


def stage_weather(weather: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the raw JSON stage, and record which locations used the fallback and why."""
    weather = materialize(weather)
    fallbacks = weather.filter(F.col("fonte") == FALLBACK_SOURCE).selectExpr(
        "location_id", "outcome AS reason"
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.stage_json(RAW_WEATHER, weather),
        lambda: workspace.save("weather_fallbacks", fallbacks),
    )
    return weather


def extract_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage and return the current weather per location. A failed request yields a fallback row with null measures."""
    return stage_weather(
        read_current_weather(spark, data_dir), Workspace(spark, "extract", target)
    ).drop("outcome")


def fetch_live_weather(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    service: str | None = None,
    **fetch_options: object
) -> DataFrame:
    """Call the weather service once per location, and save each response body or error.

    The endpoint is `service`, defaulting to the `spark.cinderline.weatherService` setting. If neither is set, no
    coordinates are sent to a third party: requests go to a placeholder endpoint and are logged as connection errors.
    `fetch_options` is passed through to `fetch_weather`.
    """
    service = service or spark.conf.get(WEATHER_SERVICE_SETTING, PLACEHOLDER_SERVICE)
    responses = fetch_weather(
        read_table(spark, data_dir, "locations"), service, **fetch_options
    )
    return Workspace(spark, "fetch", target).save("weather_responses", responses)


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into one typed row per object, with its 1-based position as `clima_id`.

    Values of the wrong JSON type become null. A file that is not a well-formed array of objects yields a single row
    instead, with a null `clima_id` and the raw text in `content`.
    """
    objects = F.try_variant_get("document", DOCUMENT_PATH, "array<map<string,variant>>")
    is_valid = F.coalesce(
        F.forall("objects", lambda item: item.isNotNull()), F.lit(False)
    )
    records = (
        parse_json_document(files, F.col("content"), "document")
        .transform(compute_once, objects=objects)
        .withColumns(
            {
                "content": F.when(~is_valid, F.col("content")),
                "objects": F.when(is_valid, F.col("objects")),
            }
        )
        .select(
            "file_id",
            "written_at",
            "content",
            F.posexplode_outer("objects").alias("place", "record"),
        )
    )
    typed_columns = [
        (json_number if field.dataType == DoubleType() else json_string)(
            F.col("record")[field.name]
        ).alias(field.name)
        for field in StructType.fromDDL(WEATHER_SCHEMA)
    ]
    return records.filter("place IS NOT NULL OR content IS NOT NULL").select(
        "file_id",
        (F.col("place") + 1).cast("long").alias("clima_id"),
        "written_at",
        *typed_columns,
        "content",
    )


def curate_weather_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the staged weather files into typed, keyed records, quarantining malformed files."""
    workspace = Workspace(spark, "weather-files", target)
    parsed = materialize(
        parse_weather_files(read_for_parsing(spark, data_dir, "weather_files"))
    )
    records = parsed.filter(F.isnotnull("clima_id")).drop("content")
    malformed_files = parsed.filter(F.isnull("clima_id")).select(
        "file_id",
        "written_at",
        "content",
        F.lit("not_an_array_of_objects").alias("reason"),
    )
    run_concurrently(
        spark,
        lambda: workspace.stage_json("curated_clima_files.json", records),
        lambda: workspace.quarantine("weather_files", malformed_files),
    )
    return records
