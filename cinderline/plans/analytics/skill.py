"""Exact metrics of how well the fire weather index (FWI) and other measures discriminate fires from non-fires."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import has_fire_label, has_valid_fwi, is_fire, risk_class
from cinderline.functions.geo import latitude_band
from cinderline.functions.numbers import is_finite
from cinderline.operators.cleaning import (
    deduplicate,
    deduplicate_stored,
    label_season,
    has_any_null,
)
from cinderline.operators.columns import unpivot_measures
from cinderline.operators.joins import lookup
from cinderline.operators.ordering import add_running_totals
from cinderline.operators.quantiles import group_quantiles, value_ranks
from cinderline.plans.refresh.load import read_facts
from cinderline.schemas import CONDITION_COLUMNS, FIRE_FLAG_COLUMN, FWI_COLUMN
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table

RANKED_MEASURES = (*CONDITION_COLUMNS, "altitude_m")
CORRELATED_MEASURES = (*CONDITION_COLUMNS, FIRE_FLAG_COLUMN)
QUARTILES = {"cut_1": 0.25, "cut_2": 0.5, "cut_3": 0.75}
UNUSUAL_ABOVE_PERCENT = 95

# A value is common if it occurs in at least 1 / _COMMON_VALUES of rows, which caps the common values per measure.
_COMMON_VALUES = 50_000


def _cumulative_label_counts(
    labelled: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Count `fires` and `non_fires` per group and distinct value, with running totals in ascending value order."""
    counts = labelled.groupBy(*keys, value).agg(
        F.count_if(is_fire()).alias("fires"), F.count_if(~is_fire()).alias("non_fires")
    )
    return add_running_totals(counts, keys, [value], ["fires", "non_fires"])


def reclassify_by_quartiles(facts: DataFrame) -> DataFrame:
    """Count facts and fires for each combination of stored risk class and FWI quartile-based risk class."""
    counts = materialize(
        facts.filter(F.isnotnull(FWI_COLUMN))
        .groupBy("risco_classe", F.col(FWI_COLUMN).cast("double").alias("index"))
        .agg(F.count("*").alias("facts"), F.sum(FIRE_FLAG_COLUMN).alias("fires"))
    )
    quartiles = group_quantiles(counts, [], "index", QUARTILES, weight="facts").first()
    thresholds = [F.lit(quartile).cast("double") for quartile in quartiles]
    return (
        counts.groupBy(
            "risco_classe", risk_class(F.col("index"), thresholds).alias("new_class")
        )
        .agg(F.sum("facts").alias("facts"), F.sum("fires").alias("fires"))
        .withColumns(dict(zip(QUARTILES, thresholds)))
    )


def quartile_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many facts would change risk class if the FWI quartiles were used as class thresholds."""
    return reclassify_by_quartiles(read_facts(spark, data_dir, filled=[FWI_COLUMN]))


def score_thresholds(observations: DataFrame, measure: str = FWI_COLUMN) -> DataFrame:
    """Compute the confusion matrix and derived rates using each distinct value of `measure` as the alert threshold.

    Observations are deduplicated first, and those at or above the threshold count as alerts.
    """
    labelled = deduplicate(observations.filter(has_fire_label() & is_finite(measure)))
    confusion_counts = _cumulative_label_counts(labelled, [], measure).selectExpr(
        f"{measure} AS threshold",
        "fires_total - fires_through + fires AS hits",
        "non_fires_total - non_fires_through + non_fires AS false_alarms",
        "fires_through - fires AS misses",
        "non_fires_through - non_fires AS quiet",
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(hits, hits + misses) AS hit_rate",
        "try_divide(false_alarms, false_alarms + quiet) AS false_alarm_rate",
        "hits / (hits + false_alarms) AS alert_precision",
    )


def fwi_threshold_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits and false alarms for every possible FWI alert threshold."""
    return score_thresholds(read_table(spark, data_dir, "observations"))


def compute_measure_auc(
    observations: DataFrame, measures: Sequence[str] = RANKED_MEASURES
) -> DataFrame:
    """Compute ROC AUC per measure and season, using running totals instead of pairwise comparisons."""
    labelled = label_season(deduplicate(observations.filter(has_fire_label())))
    unpivoted = unpivot_measures(
        labelled, ["estacao", FIRE_FLAG_COLUMN], measures
    ).filter(is_finite("value"))
    # Count pairs as doubles: the pair count overflows bigint long before the row count does.
    u_statistic = F.expr("sum(fires * (non_fires_through - non_fires / 2))")
    return (
        _cumulative_label_counts(unpivoted, ["estacao", "measure"], "value")
        .groupBy("estacao", "measure")
        .agg(
            F.sum("fires").alias("fires"),
            F.sum("non_fires").alias("non_fires"),
            F.try_divide(
                u_statistic, F.sum("fires").cast("double") * F.sum("non_fires")
            ).alias("auc"),
        )
    )


def measure_fire_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ROC AUC of each weather or vegetation measure as a standalone fire predictor."""
    return compute_measure_auc(read_table(spark, data_dir, "observations"))


def _centred_ranks(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure with its mean-centred rank, using average ranks for ties. `rows` should be materialized.

    Rows containing only common values are resolved with broadcast joins. The remaining rows are joined one measure at a
    time, with a shuffle for each measure that has too many distinct values to broadcast. The value counts computed for
    ranking also identify hot keys, so skew detection needs no extra scan.
    """
    value_counts = value_ranks(
        unpivot_measures(rows, [], measures), ["measure"], "value"
    )
    is_common = f"n * {_COMMON_VALUES} >= n_total AS common"
    ranks = materialize(
        value_counts.selectExpr(
            "measure", "value", "n", "n_through - (n + n_total) / 2 AS rank", is_common
        )
    )
    rank_tables = {
        name: ranks.filter(F.col("measure") == name).withColumnRenamed("value", name)
        for name in measures
    }
    ranked = rows
    rank_cols = [f"{name}_rank" for name in measures]
    for name, rank_col in zip(measures, rank_cols):
        common_ranks = (
            rank_tables[name]
            .filter("common")
            .select(name, F.col("rank").alias(rank_col))
        )
        ranked = ranked.join(F.broadcast(common_ranks), name, "left")
    remaining = ranked.filter(has_any_null(rank_cols)).select(*rows.columns)
    for name in measures:
        measure_ranks = rank_tables[name].select(name, "n", "rank")
        remaining = (
            lookup(remaining, measure_ranks, [name], counts="n")
            .drop(name, "n")
            .withColumnRenamed("rank", name)
        )
    return remaining.select(*measures).union(
        ranked.filter(~has_any_null(rank_cols)).select(*rank_cols)
    )


def compute_spearman_correlations(
    observations: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute pairwise Spearman correlations over the deduplicated observations where all measures are finite."""
    measures = sorted(measures)
    for name in measures:
        observations = observations.filter(is_finite(name))
    ranked = _centred_ranks(
        materialize(deduplicate_stored(observations).select("src_pos", *measures)),
        measures,
    )
    product_sums = (
        f"sum({a} * {b}) AS `{a}*{b}`"
        for a, b in combinations_with_replacement(measures, 2)
    )
    correlation_exprs = [
        f"('{a}', '{b}', row_count, try_divide(`{a}*{b}`, sqrt(`{a}*{a}` * `{b}*{b}`)))"
        for a, b in combinations(measures, 2)
    ]
    return ranked.selectExpr("count(*) AS row_count", *product_sums).selectExpr(
        f"inline(array({', '.join(correlation_exprs)})) AS (measure_a, measure_b, row_count, correlation)"
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the measures and the fire flag, using ranks for robustness to outliers such as fault codes."""
    return compute_spearman_correlations(read_table(spark, data_dir, "observations"))


def compute_peer_percentiles(observations: DataFrame) -> DataFrame:
    """Compute each deduplicated observation's FWI percentile (as in `cume_dist`) by latitude band and season."""
    peer_keys = ["band", "estacao"]
    deduplicated = label_season(
        deduplicate(
            observations.filter(F.col("latitude").between(-90, 90) & has_valid_fwi())
        )
    )
    rows = materialize(
        deduplicated.select(
            "src_pos", latitude_band().alias("band"), "estacao", FWI_COLUMN
        )
    )
    return lookup(
        rows,
        materialize(value_ranks(rows, peer_keys, FWI_COLUMN)),
        [*peer_keys, FWI_COLUMN],
    ).selectExpr(
        *rows.columns,
        "n_total AS peers",
        "n_through / n_total AS fwi_percentile",
        f"n_through * 100 > n_total * {UNUSUAL_ABOVE_PERCENT} AS unusual",
    )


def local_fwi_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each observation's FWI against observations from the same latitude band and season."""
    return compute_peer_percentiles(read_table(spark, data_dir, "observations"))
