"""Merge supplier corrections into the raw observations and propagate them to the monthly totals and fact table."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import is_valid_for_monthly_totals, is_fire
from cinderline.functions.numbers import truncated_divide
from cinderline.operators.aggregates import group_count, group_sum
from cinderline.operators.cleaning import deduplicate, has_any_null, nan_to_null
from cinderline.operators.conform import conform_types
from cinderline.operators.joins import (
    LARGE_BLOOM_FILTER_BLOCKS,
    selective_join,
    bloom_prefilter,
    with_join_hint,
)
from cinderline.plans.refresh.curate import Curation, curate
from cinderline.plans.refresh.load import load_tables
from cinderline.schemas import FACT_TABLE, FILE_COLUMNS
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.workspace import Workspace

OBSERVATIONS_TABLE = "corrected_observations"
MONTHLY_TOTALS_TABLE = "monthly_totals"
FACT_CHANGES_TABLE = "fact_changes"

_RANGE_WIDTH_KEY = f"{OBSERVATIONS_TABLE}.range_width"


def _invalid_fix_reason() -> Column:
    is_known_kind = F.coalesce(F.col("fix_kind").isin("upsert", "delete"), F.lit(False))
    return F.when(F.isnull("src_pos"), "no_position").when(
        ~is_known_kind, "unknown_kind"
    )


def _fix_version() -> Column:
    return F.struct("issued_at", "fix_id")


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the most recently issued valid fix for each `src_pos`, breaking ties by highest `fix_id`."""
    valid_fixes = nan_to_null(fixes.filter(_invalid_fix_reason().isNull()))
    return (
        valid_fixes.groupBy("src_pos")
        .agg(F.max_by(F.struct("*"), _fix_version()).alias("fix"))
        .select("fix.*")
    )


def _range(width: int) -> Column:
    return truncated_divide(F.col("src_pos"), width)


def store_observations(
    warehouse: Warehouse, observations: DataFrame, rows_per_range: int = 20_000_000
) -> None:
    """Overwrite the merge target table with the observations, discarding any previously applied fixes.

    The table is partitioned into equal-width `src_pos` ranges that hold `rows_per_range` rows on average.
    """
    row_count, min_pos, max_pos = observations.agg(
        F.count("*"), F.min("src_pos"), F.max("src_pos")
    ).first()
    width = (
        min(ceil((max_pos - min_pos + 1) / row_count * rows_per_range), 1 << 62)
        if row_count
        else rows_per_range
    )
    metadata_exprs = (
        "true AS existed",
        "string(NULL) AS fix_kind",
        "timestamp(NULL) AS issued_at",
        "bigint(NULL) AS fix_id",
    )
    originals = nan_to_null(observations).selectExpr(
        "src_pos", *metadata_exprs, *FILE_COLUMNS
    )
    staged = warehouse.stage(
        OBSERVATIONS_TABLE, originals.withColumn("range", _range(width)), "range"
    )
    warehouse.publish({OBSERVATIONS_TABLE: staged}, progress={_RANGE_WIDTH_KEY: width})


def merge_fixes(workspace: Workspace, fixes: DataFrame) -> None:
    """Apply upserts and deletes to the stored observations by `src_pos`, and quarantine invalid fixes.

    Only the affected range partitions are read, joined once and rewritten. Each row stores the version of its latest
    fix, and deleted rows are kept as tombstones. The merge is therefore idempotent, and the result does not depend on
    how fixes are ordered or batched.
    """
    spark = workspace.spark
    warehouse = workspace.warehouse
    snapshot = warehouse.snapshot()
    partition_expr = _range(snapshot.progress[_RANGE_WIDTH_KEY])
    latest_fixes = materialize(get_latest_fixes(fixes))
    affected_ranges = {
        range_id
        for (range_id,) in latest_fixes.select(partition_expr).distinct().collect()
    }
    affected_files, unaffected_files = snapshot.tables[OBSERVATIONS_TABLE].divide(
        affected_ranges.__contains__
    )

    payload = F.struct("fix_kind", "issued_at", "fix_id", *FILE_COLUMNS)
    existing = affected_files.read(spark).select(
        "src_pos", "existed", payload.alias("row"), _fix_version().alias("version")
    )
    incoming = latest_fixes.select(
        "src_pos", payload.alias("fix"), _fix_version().alias("fix_version")
    )
    is_newer = F.coalesce(F.col("fix_version") > F.col("version"), F.isnull("row"))
    joined = existing.join(incoming, "src_pos", "full").fillna({"existed": False})
    merged = joined.withColumn(
        "row", F.when(is_newer, F.col("fix")).otherwise(F.col("row"))
    )
    merged = merged.select("src_pos", "existed", "row.*", partition_expr.alias("range"))
    rewritten_files, _ = run_concurrently(
        spark,
        lambda: warehouse.stage(OBSERVATIONS_TABLE, merged, "range"),
        lambda: workspace.quarantine(
            "fixes",
            fixes.withColumn("reason", _invalid_fix_reason())
            .dropna(subset="reason")
            .distinct(),
        ),
    )
    warehouse.publish(
        {OBSERVATIONS_TABLE: rewritten_files.after(unaffected_files)}, snapshot
    )


def corrected_observations(warehouse: Warehouse) -> DataFrame:
    """Return the stored observations, excluding tombstones, with their `origin` and last applied `fix_id`."""
    origin = (
        F.when(F.isnull("fix_id"), "original")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    active_rows = warehouse.read(OBSERVATIONS_TABLE).filter(
        ~F.col("fix_kind").eqNullSafe("delete")
    )
    return active_rows.select(
        "src_pos", origin.alias("origin"), "fix_id", *FILE_COLUMNS
    )


def merge_observation_fixes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the raw observations, merge the supplier's corrections into them, and return the corrected table."""
    workspace = Workspace(spark, "merge", target)
    store_observations(workspace.warehouse, read_table(spark, data_dir, "observations"))
    merge_fixes(workspace, read_table(spark, data_dir, "observation_fixes"))
    return corrected_observations(workspace.warehouse)


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact tables on `src_pos`, returning 'added', 'removed' and 'changed' rows and the changed columns."""
    compare_cols = sorted([*FILE_COLUMNS, "risco_classe"])
    old, new = (
        facts.select("src_pos", F.struct("foco_id", *compare_cols))
        for facts in (before, after)
    )
    changed_cols = F.concat_ws(
        ",",
        *(
            F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
            for name in compare_cols
        ),
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(changed_cols != "", "changed")
    )
    changes = (
        old.toDF("src_pos", "old")
        .join(new.toDF("src_pos", "new"), "src_pos", "full")
        .select(
            "src_pos",
            change_kind.alias("change_kind"),
            F.when(change_kind == "changed", changed_cols).alias("changed_columns"),
            *(
                F.col(f"{side}.foco_id").alias(f"{side}_foco_id")
                for side in ("old", "new")
            ),
            *(
                F.col(f"{side}.risco_classe").alias(f"{side}_class")
                for side in ("old", "new")
            ),
        )
    )
    return changes.dropna(subset="change_kind")


def _filter_affected_rows(
    before: Curation, after: Curation, fix_positions: DataFrame
) -> list[Curation]:
    """Filter both curation results to the rows whose facts may differ.

    A fact can differ only if its `src_pos` is in `fix_positions` or does not appear exactly once on each side, or if it
    has a missing value imputed with a median that changed.
    """
    sides = before.kept.selectExpr("src_pos", "-1 AS side").union(
        after.kept.selectExpr("src_pos", "1 AS side")
    )
    unmatched = (
        sides.groupBy("src_pos")
        .agg(F.expr("count(*) <> 2 OR sum(side) <> 0 AS unpaired"))
        .filter("unpaired")
    )
    affected_positions = materialize(unmatched.select("src_pos").union(fix_positions))
    changed_median_cols = [
        name for name, median in before.medians.items() if median != after.medians[name]
    ]
    has_relevant_null = has_any_null(["src_pos", *changed_median_cols])

    def filter_curation(curation: Curation) -> Curation:
        matched = selective_join(
            curation.kept.filter(~has_relevant_null),
            affected_positions,
            ["src_pos"],
            "left_semi",
            LARGE_BLOOM_FILTER_BLOCKS,
        )
        return Curation(
            curation.kept.filter(has_relevant_null).unionByName(matched),
            curation.medians,
        )

    return [filter_curation(before), filter_curation(after)]


def refresh_after_fixes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the fact table from the corrected observations and return the added, removed and changed facts.

    Deduplication, medians and surrogate keys are recomputed. Changes with `corrected` set to false are side effects of
    fixes to other rows.
    """
    workspace = Workspace(spark, "load", target)
    observations = read_table(spark, data_dir, "observations").select(
        "src_pos", *FILE_COLUMNS
    )
    latest_fixes = materialize(
        get_latest_fixes(read_table(spark, data_dir, "observation_fixes"))
    )
    corrected_flags = with_join_hint(
        latest_fixes.selectExpr("src_pos", "true AS corrected")
    )
    upserts = latest_fixes.filter(F.col("fix_kind") == "upsert").select(
        *observations.columns
    )
    fix_positions = latest_fixes.select("src_pos")
    corrected = selective_join(
        observations, fix_positions, ["src_pos"], "left_anti", LARGE_BLOOM_FILTER_BLOCKS
    ).union(upserts)

    curations = run_concurrently(
        spark, lambda: curate(observations), lambda: curate(corrected)
    )
    for curation in curations:
        load_tables(workspace, {FACT_TABLE: curation.rows})
    changes = compare_facts(
        *(
            conform_types(side.rows, FACT_TABLE)
            for side in _filter_affected_rows(*curations, fix_positions)
        )
    )
    flagged_changes = changes.join(corrected_flags, "src_pos", "left").fillna(
        {"corrected": False}
    )
    return workspace.warehouse.replace_table(FACT_CHANGES_TABLE, flagged_changes)


def _aggregate_by_month(deduplicated: DataFrame, weight: Column) -> DataFrame:
    return deduplicated.groupBy(F.col("mes").try_cast("int")).agg(
        F.sum(weight).alias("observations"),
        F.sum(F.when(is_fire(), weight).otherwise(0)).alias("fires"),
    )


def monthly_totals(observations: DataFrame) -> DataFrame:
    """Count distinct `observations` and `fires` per calendar month."""
    return _aggregate_by_month(
        deduplicate(observations.filter(is_valid_for_monthly_totals())), F.lit(1)
    )


def apply_fixes_to_totals(
    totals: DataFrame, observations: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Incrementally apply fixes to the `monthly_totals` of the observations, avoiding a full recompute.

    Duplicates count once, so a total changes only when a distinct row gains its first copy or loses its last. Copies
    are counted only for rows that a fix adds or removes, and Bloom filters keep the other rows out of every shuffle.
    """
    latest_fixes = materialize(get_latest_fixes(fixes))
    valid_observations = nan_to_null(observations.filter(is_valid_for_monthly_totals()))
    removed = selective_join(
        valid_observations, latest_fixes.select("src_pos"), ["src_pos"], "left_semi"
    )
    added = latest_fixes.filter(
        (F.col("fix_kind") == "upsert") & is_valid_for_monthly_totals()
    )
    deltas = removed.selectExpr(*FILE_COLUMNS, "-1 AS change").union(
        added.selectExpr(*FILE_COLUMNS, "1 AS change")
    )
    net_deltas = materialize(
        group_sum(deltas, FILE_COLUMNS, "change", "change").filter("change <> 0")
    )

    copy_counts = group_count(
        bloom_prefilter(valid_observations, net_deltas, FILE_COLUMNS),
        FILE_COLUMNS,
        name="copies",
    )
    deltas_with_counts = (
        net_deltas.unionByName(copy_counts, allowMissingColumns=True)
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.sum("change").alias("change"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"),
        )
    )
    monthly_deltas = _aggregate_by_month(
        deltas_with_counts.dropna(subset="change"),
        F.expr("int(copies + change > 0) - int(copies > 0)"),
    )
    updated = (
        totals.union(monthly_deltas)
        .groupBy("mes")
        .agg(*(F.sum(name).alias(name) for name in ("observations", "fires")))
    )
    return updated.filter("observations > 0")


def monthly_totals_after_fixes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the monthly totals, apply the corrections, and return each month's totals before and after."""
    warehouse = Warehouse(spark, target)
    observations, fixes = (
        read_table(spark, data_dir, name)
        for name in ("observations", "observation_fixes")
    )
    before = warehouse.replace_table(MONTHLY_TOTALS_TABLE, monthly_totals(observations))
    after = warehouse.replace_table(
        MONTHLY_TOTALS_TABLE, apply_fixes_to_totals(before, observations, fixes)
    )
    comparison = before.toDF("mes", "observations_before", "fires_before").join(
        after.toDF("mes", "observations_after", "fires_after"), "mes", "full"
    )
    return comparison.select(
        "mes",
        "observations_before",
        "observations_after",
        "fires_before",
        "fires_after",
    ).fillna(0)
