"""Low-cost estimates with known error bounds, using mergeable sketches and samples to avoid shuffling observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderline.functions.clock import utc_day
from cinderline.functions.fire import (
    has_valid_month,
    has_fire_label,
    is_geolocated_fire,
)
from cinderline.functions.geo import SITE_COLUMNS
from cinderline.functions.numbers import finite_or_null
from cinderline.operators.cleaning import normalize_text
from cinderline.operators.columns import unpivot_measures
from cinderline.schemas import LAND_COVER_COLUMN, FIRE_FLAG_COLUMN, WEATHER_MEASURES
from cinderline.session import get_parallelism
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.warehouse import Warehouse

SKETCHED_MEASURES = (*WEATHER_MEASURES, "ndvi", "indice_fwi")
PERCENTS = (5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 4000
# 2**16 registers estimate a distinct count with a standard error of 0.4%, in at most 64 KiB.
_SITE_SKETCH_BITS = 16
# Frequent-items sketches are first merged in this many groups, so no single task receives one from every scan task.
_NUM_MERGE_GROUPS = 512
_Z_95 = 1.96


def _site_coordinates() -> list[Column]:
    """Return the site coordinate columns, adding zero to normalize -0.0 to 0.0."""
    return [F.col(name) + 0.0 for name in SITE_COLUMNS]


def sketch_quantiles(
    observations: DataFrame,
    measures: Sequence[str] = SKETCHED_MEASURES,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate percentiles of each measure's finite values per land cover, with a rank error well below 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_measure(name: str) -> Column:
        value = finite_or_null(name)
        estimates = F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY)
        return F.struct(
            F.count(value).alias("value_count"), estimates.alias("estimates")
        ).alias(name)

    # One task merges all sketches for a land cover, so make their number scale with cluster size, not input splits.
    coalesced = observations.coalesce(get_parallelism(observations.sparkSession))
    summaries = (
        normalize_text(coalesced)
        .groupBy(LAND_COVER_COLUMN)
        .agg(*map(summarize_measure, measures))
    )
    percentile = F.get(F.lit(list(percentiles)), F.col("place"))
    return (
        unpivot_measures(summaries, [LAND_COVER_COLUMN], measures)
        .select("*", F.posexplode("value.estimates").alias("place", "estimate"))
        .select(
            LAND_COVER_COLUMN,
            "measure",
            percentile.alias("pct"),
            "value.value_count",
            "estimate",
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each measure per land cover."""
    return sketch_quantiles(read_table(spark, data_dir, "observations"))


def sketch_daily_sites(observations: DataFrame) -> DataFrame:
    """Return the fire count (`fires`) and a HyperLogLog `sketch` of the reporting sites for each UTC arrival day."""
    sketch = F.hll_sketch_agg(F.xxhash64(*_site_coordinates()), _SITE_SKETCH_BITS)
    return (
        observations.filter(is_geolocated_fire())
        .groupBy(utc_day("received_at").alias("day"))
        .agg(F.count("*").alias("fires"), sketch.alias("sketch"))
    )


def count_sites_over_time(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct site counts for each day, using only the sketches."""
    day_window = Window.orderBy(F.unix_date("day"))
    windows = {"sites_week": day_window.rangeBetween(-6, 0), "sites_so_far": day_window}
    return daily_sketches.select(
        "day",
        "fires",
        F.hll_sketch_estimate("sketch").alias("sites_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def approx_distinct_fire_sites(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Persist daily sketches of fire sites and use them to estimate distinct site counts."""
    daily_sketches = sketch_daily_sites(read_table(spark, data_dir, "observations"))
    return count_sites_over_time(
        Warehouse(spark, target).replace_table("daily_fire_sites", daily_sketches)
    )


def sketch_frequent_sites(
    observations: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find heavy-hitter sites in a single pass.

    The result includes every site with at least the fraction `min_support` of all fires, and none with less than half
    of that. A frequent-items sketch tracking 16 / `min_support` sites has a frequency error below `min_support` / 4, as
    does the sum of several sketches. A threshold of 0.75 * `min_support` therefore satisfies both guarantees.
    """
    max_items_tracked = round(16 / min_support)
    site_key = F.concat_ws(
        ",", *(coordinate.cast("string") for coordinate in _site_coordinates())
    )
    sketches = materialize(
        observations.filter(is_geolocated_fire())
        .select(
            site_key.alias("site"),
            (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("fires"),
            F.expr(
                f"approx_top_k(site, {max_items_tracked}, {max_items_tracked}) AS sites"
            ),
        )
    )
    total_fires = sketches.agg(F.sum("fires")).first()[0] or 0
    return (
        sketches.select(F.inline("sites"))
        .groupBy(
            *(
                F.split("item", ",")[index].cast("double").alias(name)
                for index, name in enumerate(SITE_COLUMNS)
            )
        )
        .agg(
            F.sum("count").alias("estimated_fires"),
            F.lit(total_fires).cast("long").alias("total_fires"),
        )
        .filter(F.col("estimated_fires") >= 0.75 * min_support * total_fires)
    )


def frequent_fire_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that frequently report fires, such as stationary heat sources."""
    return sketch_frequent_sites(read_table(spark, data_dir, "observations"))


def sample_months(
    observations: DataFrame, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of `sample_size` labelled rows per calendar month, with the month's `row_count`.

    Rows with the lowest hash of `src_pos` and the seed are selected, so the sample is independent of partitioning. A
    hash threshold filters out most rows during the scan. If any month ends up with too few rows, sampling is retried
    with a higher threshold.
    """
    labelled = observations.filter(has_valid_month() & has_fire_label())
    df = labelled.select("src_pos", F.col("mes").try_cast("int"), FIRE_FLAG_COLUMN)
    month_counts = df.groupBy("mes").count().collect()
    df = df.join(
        F.broadcast(
            create_local_df(df.sparkSession, month_counts, "mes int, row_count bigint")
        ),
        "mes",
    )

    sample_key = F.xxhash64(F.lit(seed), "src_pos") / 2.0**64 + 0.5
    row_number = F.row_number().over(
        Window.partitionBy("mes").orderBy(sample_key, "src_pos")
    )
    expected_candidates = 2 * sample_size + 100
    while True:
        candidates = df.filter(sample_key * F.col("row_count") <= expected_candidates)
        sample = materialize(
            candidates.withColumn("place", row_number)
            .filter(F.col("place") <= sample_size)
            .drop("place")
        )
        if sample.count() == sum(min(count, sample_size) for _, count in month_counts):
            return sample
        expected_candidates *= 4


def sampled_fire_rates(
    spark: SparkSession, data_dir: str, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each month's fire rate from a sample, with its 95% margin of error."""
    standard_error = F.expr(
        "sqrt(fire_rate * (1 - fire_rate) / sampled * (1 - sampled / row_count))"
    )
    return (
        sample_months(read_table(spark, data_dir, "observations"), sample_size, seed)
        .groupBy("mes", "row_count")
        .agg(F.count("*").alias("sampled"), F.avg(FIRE_FLAG_COLUMN).alias("fire_rate"))
        .withColumn("margin", standard_error * _Z_95)
    )
