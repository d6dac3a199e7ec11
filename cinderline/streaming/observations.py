"""Streaming jobs that ingest, curate and aggregate observations and generate alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.clock import utc_day
from cinderline.functions.fire import is_valid_for_monthly_totals, is_fire, risk_class
from cinderline.functions.geo import CELL_COLUMNS, grid_cell, has_valid_coordinates
from cinderline.functions.numbers import is_finite, percent
from cinderline.operators.cleaning import drop_incomplete, nan_to_null, normalize_text
from cinderline.operators.joins import lookup
from cinderline.plans.spatial.places import filter_valid_locations
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    DRY_AIR_HUMIDITY,
    FILE_COLUMNS,
    FIRE_FLAG_COLUMN,
    FWI_COLUMN,
    LONG_DROUGHT_DAYS,
    RISK_THRESHOLDS,
)
from cinderline.sources.deliveries import (
    number_lines,
    original_positions,
    parse_lines,
    readable_rows,
    rejected_lines,
    with_origin,
)
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.warehouse import Warehouse
from cinderline.streaming.live import (
    MicroBatch,
    Changes,
    StreamingJob,
    deduplicate_stream,
)
from cinderline.streaming.replay import Replay

_LINE_COUNTER_KEY = "ingest.lines"


def build_ingest_job(
    spark: SparkSession,
    landing_path: str,
    line_ending: str | None = None,
    batch_bytes: int | None = 1 << 38,
    restored: Callable[[], DataFrame] | None = None,
) -> StreamingJob:
    """Build a job that appends incoming CSV rows to `raw_observations` and malformed lines to `rejected_lines`.

    Lines are numbered consecutively in arrival order, and the running count is committed with each batch. A backlog is
    processed in batches of whole files totalling about `batch_bytes`; pass None for multipart files, whose parts must
    stay in one batch. For files rebuilt from a table of lines, `restored` supplies the batch's source positions so
    that each line keeps its original `src_pos`.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> Changes:
        line_offset = batch.base.progress.get(_LINE_COUNTER_KEY, 0)
        lines_df = number_lines(batch_df, line_offset + 1)
        batch.progress[_LINE_COUNTER_KEY] = line_offset + lines_df.count()
        parsed_df = parse_lines(lines_df)
        if restored:
            joined_df = parsed_df.join(
                original_positions(restored(), line_offset + 1), "src_pos", "left"
            )
            parsed_df = joined_df.withColumn("src_pos", F.col("original")).drop(
                "original"
            )
        parsed_df = materialize(parsed_df)
        return batch.append(
            raw_observations=readable_rows(parsed_df),
            rejected_lines=rejected_lines(parsed_df),
        )

    reader = spark.readStream.options(
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    )
    return StreamingJob(
        "ingest",
        with_origin(
            reader.text(landing_path, lineSep=line_ending, recursiveFileLookup=True)
        ),
        process_batch,
    )


def replay_ingest(spark: SparkSession, data_dir: str, waves: int = 3) -> Warehouse:
    """Rebuild the source files from `observation_lines` and ingest them, one replay wave per micro-batch."""
    replay = Replay(spark, data_dir, waves)
    landing_path, line_ending, get_positions = replay.files("observation_lines")
    return replay.run(
        build_ingest_job(
            spark, landing_path, line_ending, batch_bytes=None, restored=get_positions
        )
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Ingest the source files as a stream and return per-file counts of loaded rows, fires and quarantined lines."""
    warehouse = replay_ingest(spark, data_dir, waves)
    if not warehouse.snapshot().tables:
        return create_local_df(
            spark, [], "file_id bigint, loaded bigint, fires bigint, quarantined bigint"
        )
    lines_df = warehouse.read("raw_observations").unionByName(
        warehouse.read("rejected_lines"), allowMissingColumns=True
    )
    return lines_df.groupBy("file_id").agg(
        F.count_if(F.isnull("reason")).alias("loaded"),
        F.count_if(is_fire()).alias("fires"),
        F.count("reason").alias("quarantined"),
    )


def build_curation_job(observations_df: DataFrame) -> StreamingJob:
    """Build a job that appends complete, deduplicated observations to `live_observations`.

    Remaining nulls are not imputed because an unbounded stream has no final median.
    """
    deduped_df = deduplicate_stream(
        nan_to_null(drop_incomplete(observations_df).select(*FILE_COLUMNS))
    )
    curated_df = normalize_text(deduped_df).withColumn(
        "risco_classe", F.when(F.isnotnull(FWI_COLUMN), risk_class(F.col(FWI_COLUMN)))
    )
    return StreamingJob(
        "curation", curated_df, lambda df, batch: batch.append(live_observations=df)
    )


def stream_curate_observations(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Clean and classify streaming observations, dropping duplicates regardless of how late they arrive."""
    replay = Replay(spark, data_dir, waves)
    return replay.run(
        build_curation_job(replay.stream("observations", "received_at"))
    ).read("live_observations")


def build_monthly_fires_job(observations_df: DataFrame) -> StreamingJob:
    """Build a job that maintains `live_monthly_fires`.

    The table holds the distinct observation count, fire count and fire rate per month and land cover.
    """

    def sum_totals(totals_df: DataFrame) -> DataFrame:
        row_count = F.sum("total_observacoes")
        fire_count = F.sum("total_focos")
        return totals_df.groupBy("mes", LAND_COVER_COLUMN).agg(
            row_count.alias("total_observacoes"),
            fire_count.alias("total_focos"),
            percent(fire_count, row_count).alias("taxa_foco_pct"),
        )

    deduped_df = deduplicate_stream(
        nan_to_null(
            observations_df.filter(is_valid_for_monthly_totals()).select(*FILE_COLUMNS)
        )
    )
    increments_df = normalize_text(deduped_df).selectExpr(
        "int(mes) AS mes",
        LAND_COVER_COLUMN,
        "1L AS total_observacoes",
        f"bigint({FIRE_FLAG_COLUMN}) AS total_focos",
    )
    return StreamingJob(
        "monthly_fires",
        increments_df,
        lambda df, batch: batch.merge("live_monthly_fires", df, sum_totals),
    )


def stream_monthly_fires(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Incrementally aggregate observation count, fire count and fire rate by month and land cover."""
    replay = Replay(spark, data_dir, waves)
    return replay.run(
        build_monthly_fires_job(replay.stream("observations", "received_at"))
    ).read("live_monthly_fires")


def build_alerts_job(
    observations_df: DataFrame, locations_df: DataFrame, cells_per_degree: int = 4
) -> StreamingJob:
    """Build a job that appends one row to `alerts` per location and UTC day with a critical observation in its cell.

    State is keyed by grid cell and day, so locations are looked up once a day regardless of the observation count.
    """
    is_critical = (
        (F.col(FWI_COLUMN) >= RISK_THRESHOLDS[-1])
        & (F.col("umidade_relativa") < DRY_AIR_HUMIDITY)
        & (F.col("dias_sem_chuva") >= LONG_DROUGHT_DAYS + 1)
    )
    is_valid = (
        has_valid_coordinates()
        & is_finite(FWI_COLUMN)
        & is_finite("umidade_relativa")
        & is_finite("dias_sem_chuva")
    )
    cell_cols = grid_cell(cells_per_degree)
    day_col = utc_day("received_at").alias("day")
    critical_cells_df = deduplicate_stream(
        observations_df.filter(is_critical & is_valid).select(*cell_cols, day_col)
    )
    location_cells_df = filter_valid_locations(locations_df).select(
        "location_id", "regiao", *cell_cols
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> Changes:
        alerts_df = lookup(location_cells_df, materialize(batch_df), CELL_COLUMNS)
        return batch.append(
            alerts=alerts_df.select("location_id", "day", "regiao", *CELL_COLUMNS)
        )

    return StreamingJob("alerts", critical_cells_df, process_batch)


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Generate at most one alert per day for each monitored location whose grid cell has critical conditions."""
    replay = Replay(spark, data_dir, waves)
    job = build_alerts_job(
        replay.stream("observations", "received_at"),
        read_table(spark, data_dir, "locations"),
    )
    return replay.run(job).read("alerts")
