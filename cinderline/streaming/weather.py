"""Streaming jobs over weather responses: current weather, sliding windows, outages, and a combined fire/weather view."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderline.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_WEEK,
    elapsed_micros,
    epoch_period_index,
    utc_day,
)
from cinderline.functions.fire import is_geolocated_fire
from cinderline.functions.geo import CELL_COLUMNS, grid_cell, latitude_band
from cinderline.functions.numbers import floor_divide
from cinderline.operators.cleaning import nan_to_null
from cinderline.operators.joins import lookup
from cinderline.operators.weather import call_failed, is_valid_reading, parse_weather
from cinderline.plans.spatial.places import filter_valid_locations
from cinderline.schemas import (
    DRY_AIR_HUMIDITY,
    FALLBACK_SOURCE,
    FILE_COLUMNS,
    LIVE_SOURCE,
    WEATHER_MEASURES,
)
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table
from cinderline.streaming.live import (
    MicroBatch,
    Changes,
    StreamingJob,
    deduplicate_stream,
)
from cinderline.streaming.replay import Replay


def _extract_readings(responses: DataFrame) -> DataFrame:
    readings = parse_weather(responses).filter(is_valid_reading())
    return readings.select(
        "response_id", "location_id", "requested_at", *WEATHER_MEASURES
    )


def build_current_weather_job(
    responses: DataFrame, num_buckets: int = 16
) -> StreamingJob:
    """Build a job that upserts each location's latest (`last`) and latest valid (`good`) response into `live_weather`.

    Both are selected by request time, so a late, failed or duplicate response never overwrites a newer valid one.
    Locations are hashed into `num_buckets` partitions, and a batch rewrites only the partitions it touches. Do not
    change `num_buckets` for an existing table. See also `flatten_current_weather`.
    """
    order_columns = ("requested_at", "response_id")
    updates = parse_weather(responses).select(
        F.pmod(F.xxhash64("location_id"), F.lit(num_buckets)).alias("bucket"),
        "location_id",
        F.struct(*order_columns, "outcome").alias("last"),
        F.when(is_valid_reading(), F.struct(*order_columns, *WEATHER_MEASURES)).alias(
            "good"
        ),
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return df.groupBy("bucket", "location_id").agg(
            F.max("last").alias("last"), F.max("good").alias("good")
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> Changes:
        return batch.merge("live_weather", batch_df, keep_latest, partition_by="bucket")

    return StreamingJob("current_weather", updates, process_batch)


def flatten_current_weather(live_weather: DataFrame) -> DataFrame:
    """Return each location's latest valid reading, or a fallback row, with the outcome of its latest response."""
    return live_weather.select(
        "location_id",
        *(
            f"good.{name}"
            for name in ("response_id", "requested_at", *WEATHER_MEASURES)
        ),
        F.when(F.isnull("good"), FALLBACK_SOURCE).otherwise(LIVE_SOURCE).alias("fonte"),
        F.col("last.outcome").alias("last_outcome"),
    )


def stream_current_weather(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert each location's current weather from the response stream."""
    replay = Replay(spark, data_dir, num_batches)
    job = build_current_weather_job(replay.stream("weather_responses", "logged_at"))
    return flatten_current_weather(replay.run(job).read("live_weather"))


def build_band_windows_job(
    responses: DataFrame,
    locations: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingJob:
    """Build a job that aggregates temperature and humidity per latitude band and sliding window.

    Results are merged into `live_band_windows`, partitioned by week.
    """
    bands = locations.filter(F.col("lat").between(-90, 90)).select(
        "location_id", latitude_band("lat").alias("band")
    )

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy(
            epoch_period_index("window_start", MICROS_PER_WEEK).alias("week"),
            "band",
            "window_start",
        ).agg(
            F.sum("readings").alias("readings"),
            F.sum("dry_readings").alias("dry_readings"),
            F.max("max_temperature").alias("max_temperature"),
            F.min("min_humidity").alias("min_humidity"),
        )

    def process_batch(readings: DataFrame, batch: MicroBatch) -> Changes:
        windows = lookup(materialize(readings), bands, ["location_id"]).select(
            "band",
            F.window("requested_at", length, slide)["start"].alias("window_start"),
            F.lit(1).cast("long").alias("readings"),
            F.when(F.col("umidade_relativa") < DRY_AIR_HUMIDITY, 1)
            .otherwise(0)
            .cast("long")
            .alias("dry_readings"),
            F.col("temperatura_c").alias("max_temperature"),
            F.col("umidade_relativa").alias("min_humidity"),
        )
        return batch.merge(
            "live_band_windows",
            aggregate_windows(windows),
            aggregate_windows,
            partition_by="week",
        )

    return StreamingJob(
        "band_windows", deduplicate_stream(_extract_readings(responses)), process_batch
    )


def stream_band_weather_windows(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Aggregate temperature and humidity per latitude band over sliding 24-hour windows."""
    replay = Replay(spark, data_dir, num_batches)
    job = build_band_windows_job(
        replay.stream("weather_responses", "logged_at"),
        read_table(spark, data_dir, "locations"),
    )
    return replay.run(job).read("live_band_windows").drop("week")


def merge_outage_intervals(
    intervals: DataFrame, max_gap_micros: int = 25 * MICROS_PER_HOUR
) -> DataFrame:
    """Merge each location's failure intervals that overlap or are at most `max_gap_micros` apart.

    Intervals that start in the same period of that length always merge, so they are pre-aggregated. The window
    functions then process one row per period, regardless of how many calls failed.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
        F.sum("timeouts").alias("timeouts"),
    ]
    location_window = Window.partitionBy("location_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            "location_id", epoch_period_index("started_at", max_gap_micros)
        )
        .agg(*aggregations)
        .withColumn(
            "after_pause", elapsed_micros(previous_end, "started_at") > max_gap_micros
        )
        .withColumn("outage", F.count_if("after_pause").over(location_window))
        .groupBy("location_id", "outage")
        .agg(*aggregations)
        .drop("outage")
    )


def build_outages_job(responses: DataFrame) -> StreamingJob:
    """Build a job that maintains each location's outages in `live_outages`, partitioned by the week they ended.

    An arbitrarily late failure can still merge two outages, whereas `session_window` drops rows behind its watermark.
    """

    def with_week(intervals: DataFrame) -> DataFrame:
        return intervals.withColumn(
            "week", epoch_period_index("ended_at", MICROS_PER_WEEK)
        )

    def process_batch(failed_calls: DataFrame, batch: MicroBatch) -> Changes:
        intervals = failed_calls.selectExpr(
            "location_id",
            "requested_at AS started_at",
            "requested_at AS ended_at",
            "1L AS failures",
            "timeouts",
        )
        return batch.merge(
            "live_outages",
            with_week(intervals),
            lambda combined: with_week(merge_outage_intervals(combined)),
            partition_by="week",
            # A failure cannot merge with an outage that ended more than a week earlier.
            affects=lambda failure_week, stored_week: stored_week >= failure_week - 1,
        )

    timeouts = F.col("error").eqNullSafe("timeout").cast("long").alias("timeouts")
    failures = responses.filter(call_failed()).select(
        "response_id", "location_id", "requested_at", timeouts
    )
    return StreamingJob("outages", deduplicate_stream(failures), process_batch)


def stream_outage_sessions(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Sessionize the stream of failed weather calls into outages per location."""
    replay = Replay(spark, data_dir, num_batches)
    return (
        replay.run(build_outages_job(replay.stream("weather_responses", "logged_at")))
        .read("live_outages")
        .drop("week")
    )


def build_fires_with_weather_job(
    observations: DataFrame, responses: DataFrame, locations: DataFrame
) -> StreamingJob:
    """Build a job that aggregates fires and weather per one-degree cell and UTC day.

    Results are merged into `live_fire_weather`, partitioned by week. The streams are unioned and aggregated rather
    than joined, so neither waits for the other and there is no join fan-out.
    """
    fires = nan_to_null(observations.filter(is_geolocated_fire())).select(
        utc_day("received_at").alias("day"), F.struct(*FILE_COLUMNS).alias("fire")
    )
    readings = _extract_readings(responses).select(
        utc_day("requested_at").alias("day"), F.struct("*").alias("reading")
    )
    cells = filter_valid_locations(locations).select("location_id", *grid_cell(1))

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(
            floor_divide(F.unix_date("day"), 7).alias("week"), *CELL_COLUMNS, "day"
        ).agg(
            F.sum("fires").alias("fires"),
            F.sum("readings").alias("readings"),
            F.min("min_humidity").alias("min_humidity"),
            F.max("max_wind").alias("max_wind"),
        )

    def process_batch(events: DataFrame, batch: MicroBatch) -> Changes:
        events = materialize(events)
        fire_metrics = events.filter("fire IS NOT NULL").select(
            *grid_cell(1, "fire.latitude", "fire.longitude"),
            "day",
            F.expr("1L AS fires"),
            F.expr("0L AS readings"),
        )
        batch_readings = events.filter("reading IS NOT NULL").select("day", "reading.*")
        weather_metrics = lookup(batch_readings, cells, ["location_id"]).selectExpr(
            *CELL_COLUMNS,
            "day",
            "0L AS fires",
            "1L AS readings",
            "umidade_relativa AS min_humidity",
            "velocidade_vento_kmh AS max_wind",
        )
        updates = aggregate_daily(
            fire_metrics.unionByName(weather_metrics, allowMissingColumns=True)
        )
        return batch.merge(
            "live_fire_weather", updates, aggregate_daily, partition_by="week"
        )

    return StreamingJob(
        "fire_weather",
        deduplicate_stream(fires.unionByName(readings, allowMissingColumns=True)),
        process_batch,
    )


def stream_fires_with_weather(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Combine the fire report and weather reading streams into one live view per grid cell and day."""
    replay = Replay(spark, data_dir, num_batches)
    streams = replay.stream("observations", "received_at"), replay.stream(
        "weather_responses", "logged_at"
    )
    job = build_fires_with_weather_job(
        *streams, read_table(spark, data_dir, "locations")
    )
    return replay.run(job).read("live_fire_weather").drop("week")
