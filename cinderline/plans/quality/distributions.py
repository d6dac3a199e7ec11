"""Distribution analysis: delivery drift, outlier detection and group median imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import has_valid_month
from cinderline.functions.numbers import finite_or_null, is_finite
from cinderline.operators.aggregates import group_count, group_sum
from cinderline.operators.cleaning import deduplicate, normalize_text
from cinderline.operators.columns import unpivot_measures
from cinderline.operators.joins import lookup
from cinderline.operators.ordering import add_running_totals
from cinderline.operators.quantiles import exact_medians, group_quantiles
from cinderline.schemas import LAND_COVER_COLUMN
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table

DRIFT_MEASURES = ("temperatura_c", "umidade_relativa", "ndvi", "indice_fwi")
OUTLIER_MEASURES = (
    "temperatura_c",
    "umidade_relativa",
    "velocidade_vento_kmh",
    "ndvi",
    "indice_fwi",
)
GROUP_FILLED_MEASURES = (
    "velocidade_vento_kmh",
    "precipitacao_mm",
    "ndvi",
    "indice_fwi",
)

# Allow for floating-point error when comparing a reading with the IQR fences.
_FENCE_TOLERANCE = 1e-9


def measure_drift(
    observations: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each delivery's finite values and the whole table's.

    A delivery's empirical CDF steps only at its own values, so the maximum difference occurs at or just below one
    of them. This avoids joining each delivery to the values of other deliveries.
    """
    group_cols = ["delivery_id", "measure"]
    unpivoted_df = unpivot_measures(observations, ["delivery_id"], measures).withColumn(
        "value", finite_or_null("value")
    )
    frequencies_df = materialize(
        group_count(unpivoted_df, [*group_cols, "value"], name="n")
    )
    finite_df = frequencies_df.dropna()
    pooled_df = group_sum(finite_df, ["measure", "value"], "n", name="pool")
    delivery_totals_df, pooled_totals_df = run_concurrently(
        observations.sparkSession,
        lambda: add_running_totals(finite_df, group_cols, ["value"], ["n"]),
        lambda: materialize(
            add_running_totals(pooled_df, ["measure"], ["value"], ["pool"])
        ),
    )
    cdf_diff_at = F.expr("abs(n_through / n_total - pool_through / pool_total)")
    cdf_diff_below = F.expr(
        "abs((n_through - n) / n_total - (pool_through - pool) / pool_total)"
    )
    joined_df = lookup(
        delivery_totals_df, pooled_totals_df, ["measure", "value"], costly=True
    )
    cdf_diffs_df = joined_df.select(
        *frequencies_df.columns, F.greatest(cdf_diff_at, cdf_diff_below).alias("gap")
    )
    has_value = F.isnotnull("value")
    return (
        cdf_diffs_df.unionByName(
            frequencies_df.filter(~has_value), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(has_value, F.col("n")).otherwise(0)).alias("present"),
            F.sum(F.when(has_value, 0).otherwise(F.col("n"))).alias("missing"),
            F.max("gap").alias("drift"),
        )
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per delivery to detect problems such as a unit change or a sensor fault."""
    return measure_drift(read_table(spark, data_dir, "observations"))


def find_outliers(
    observations: DataFrame,
    measures: Sequence[str] = OUTLIER_MEASURES,
    iqr_multiplier: float = 3,
) -> DataFrame:
    """Return readings more than `iqr_multiplier` interquartile ranges outside their month's exact quartiles."""
    deduped_df = deduplicate(observations.filter(has_valid_month()))
    measures_df = deduped_df.select("src_pos", F.col("mes").try_cast("int"), *measures)
    readings_df = unpivot_measures(
        materialize(measures_df), ["src_pos", "mes"], measures
    ).filter(is_finite("value"))
    quartiles_df = group_quantiles(
        readings_df, ["mes", "measure"], "value", {"q1": 0.25, "q3": 0.75}
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    # The quartiles are small enough to broadcast: one row per calendar month and measure.
    return (
        readings_df.join(F.broadcast(quartiles_df), ["mes", "measure"])
        .filter(
            (value < q1 - margin - _FENCE_TOLERANCE)
            | (value > q3 + margin + _FENCE_TOLERANCE)
        )
        .select("src_pos", "measure", "mes", value.alias("reading"), "q1", "q3")
    )


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are extreme outliers for their month, such as sensor fault codes."""
    return find_outliers(read_table(spark, data_dir, "observations"))


def impute_group_medians(
    observations: DataFrame, measures: Sequence[str] = GROUP_FILLED_MEASURES
) -> DataFrame:
    """Return an imputed value for each missing reading, using the exact median for its land cover and month.

    Falls back to the global median if the group has none. The `basis` column records which was used.
    """
    group_cols = ["mes", LAND_COVER_COLUMN, "measure"]
    cleaned_df = materialize(
        normalize_text(deduplicate(observations)).select(
            "src_pos", "mes", LAND_COVER_COLUMN, *measures
        )
    )
    unpivoted_df = unpivot_measures(
        cleaned_df, ["src_pos", "mes", LAND_COVER_COLUMN], measures
    )
    group_medians_df, global_medians = run_concurrently(
        observations.sparkSession,
        lambda: materialize(
            group_quantiles(
                unpivoted_df.filter(is_finite("value")),
                group_cols,
                "value",
                {"median": 0.5},
            )
        ),
        lambda: exact_medians(
            cleaned_df.withColumns({name: finite_or_null(name) for name in measures}),
            measures,
        ),
    )
    fallback = F.coalesce(
        *(
            F.when(F.col("measure") == name, median)
            for name, median in global_medians.items()
        )
    )
    return lookup(
        unpivoted_df.filter(F.isnull("value")), group_medians_df, group_cols, "left"
    ).select(
        "src_pos",
        "measure",
        F.coalesce("median", fallback).alias("filled"),
        F.when(F.isnotnull("median"), "group")
        .when(fallback.isNotNull(), "table")
        .otherwise("none")
        .alias("basis"),
    )


def impute_by_cover_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the median for the same land cover and month."""
    return impute_group_medians(read_table(spark, data_dir, "observations"))
