"""Standalone source, staging and table operations. Each uses a new directory unless `target` is given."""

from pyspark.sql import DataFrame, SparkSession

from cinderline.operators.arrivals import is_recent_arrival
from cinderline.plans.refresh.curate import curate, curate_weather
from cinderline.plans.refresh.extract import (
    current_weather,
    fetch_live_weather,
    stage_observations,
)
from cinderline.plans.refresh.load import curate_sources, load_tables, get_table_stats
from cinderline.plans.weather.lookups import read_log
from cinderline.schemas import (
    CURATED_SCHEMA,
    FACT_TABLE,
    RAW_SCHEMA,
    WAREHOUSE_TABLES,
    WEATHER_TABLE,
)
from cinderline.sources.stages import read_csv, read_json
from cinderline.sources.staging import CURATED_OBSERVATIONS, CURATED_WEATHER
from cinderline.sources.tables import read_table
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.workspace import Workspace

FIRES_BY_MONTH_AND_COVER_SQL = """
SELECT mes, tipo_cobertura, count(*) AS facts, sum(ocorrencia_foco) AS fires
FROM foco_queimada
GROUP BY mes, tipo_cobertura
"""


def raw_csv_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the raw observations as CSV and read them back as the transform task does, keeping `NA` as a string."""
    stage = stage_observations(
        read_table(spark, data_dir, "observations"), Workspace(spark, "stage", target)
    )
    return read_csv(spark, stage, RAW_SCHEMA, missing_tokens=False)


def curated_csv_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the curated observations as CSV and read them back."""
    curation = curate(read_table(spark, data_dir, "observations"))
    stage = Workspace(spark, "stage", target).stage_csv(
        CURATED_OBSERVATIONS, curation.rows
    )
    return read_csv(spark, stage, CURATED_SCHEMA, missing_tokens=False)


def weather_json_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the curated weather as JSON and read it back."""
    weather = curate_weather(spark, data_dir)
    return read_json(
        spark,
        Workspace(spark, "stage", target).stage_json(CURATED_WEATHER, weather),
        weather.schema,
    )


def lookup_json_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the parsed lookup log as JSON and read it back, preserving timestamps and nulls."""
    log = read_log(spark, data_dir)
    return read_json(
        spark,
        Workspace(spark, "stage", target).stage_json("lookups.json", log),
        log.schema,
    )


def live_weather_rows(
    spark: SparkSession, data_dir: str, **request_options: object
) -> DataFrame:
    """Fetch each known location's current weather from the live API instead of the lookup log."""
    return current_weather(
        read_table(spark, data_dir, "locations"),
        fetch_live_weather(spark, data_dir, **request_options),
    )


def table_sizes_before_and_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of both tables after loading ('loaded') and after resetting ('reset')."""
    workspace = Workspace(spark, "load")
    curation, weather = curate_sources(spark, data_dir)
    load_tables(workspace, {FACT_TABLE: curation.rows, WEATHER_TABLE: weather})
    loaded_stats = get_table_stats(workspace.warehouse, "loaded")
    workspace.warehouse.reset_table(*WAREHOUSE_TABLES)
    return loaded_stats.union(get_table_stats(workspace.warehouse, "reset"))


def fully_refreshed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, then run a full refresh with all batches. The overwrite introduces no duplicates."""
    warehouse = Warehouse(spark)
    observations = read_table(spark, data_dir, "observations")
    warehouse.replace_table(
        "raw_observations", observations.filter(~is_recent_arrival(observations))
    )
    return warehouse.replace_table("raw_observations", observations)


def fires_by_month_and_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and count facts and fires by month and land cover using SQL."""
    workspace = Workspace(spark, "load")
    load_tables(
        workspace,
        {FACT_TABLE: curate(read_table(spark, data_dir, "observations")).rows},
    )
    return workspace.warehouse.query_tables(FIRES_BY_MONTH_AND_COVER_SQL)
