"""Conform curated rows to the warehouse types, validate them, and replace the warehouse tables atomically."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.operators.columns import select_columns
from cinderline.operators.conform import (
    conform_types,
    find_nonconforming_rows,
    require_primary_key,
    add_load_timestamp,
)
from cinderline.plans.refresh.curate import (
    Curation,
    curate,
    curate_screened,
    curate_weather,
    screen_observations,
)
from cinderline.schemas import (
    FACT_TABLE,
    IMPUTABLE_COLUMNS,
    FWI_COLUMN,
    WAREHOUSE_TABLE_NAMES,
    WAREHOUSE_TABLES,
    WEATHER_TABLE,
    TableSpec,
)
from cinderline.session import run_concurrently
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.warehouse import TableFiles, Warehouse
from cinderline.sources.workspace import Workspace

# A fixed timestamp keeps the queries that demonstrate load behaviour reproducible. Real loads use the current time.
FIXED_LOAD_TIME = datetime(2025, 1, 1, tzinfo=UTC)

STRICT_RULES = (
    "missing_integer",
    "huge_number",
    "overflow",
    "text_too_long",
    "malformed_response",
    "weather_rejected",
)


def _build_curated_facts(
    observations: DataFrame, filled: Sequence[str], keyed: bool
) -> tuple[DataFrame, Curation]:
    screened = screen_observations(observations)
    first_id = 1 if keyed else None
    unused_column_limits = {
        name: FACT_TABLE.column(name).overflows_at
        for name in IMPUTABLE_COLUMNS
        if name not in filled
    }
    zeroed_columns = {
        name: F.expr(f"if(abs({name}) < {limit}D, 0, {name})")
        for name, limit in unused_column_limits.items()
    }
    curation = curate_screened(screened.withColumns(zeroed_columns), first_id)
    if any(curation.medians[name] for name in unused_column_limits):
        # At least half of a column overflows, so the true median is needed to tell whether imputed values do too.
        curation = curate_screened(screened, first_id)
    facts = conform_types(curation.rows, FACT_TABLE).drop(*unused_column_limits)
    return facts if FWI_COLUMN in filled else facts.drop("risco_classe"), curation


def read_facts(
    spark: SparkSession, data_dir: str, filled: Sequence[str] = (), keyed: bool = False
) -> DataFrame:
    """Return the rows that a load would write to the fact table, without loading them.

    Imputable columns are returned only if listed in `filled`. `risco_classe` is included with the FWI column, and
    `foco_id` if `keyed`. The other imputable columns only need an overflow check, so their in-range values are set
    to 0, which makes storage and median computation cheap.
    """
    return _build_curated_facts(
        read_table(spark, data_dir, "observations"), filled, keyed
    )[0]


def read_facts_by_position(
    spark: SparkSession, data_dir: str, filled: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return `read_facts` with `src_pos` as a provisional `foco_id`, and the `src_pos` of all rows assigned a key.

    Surrogate keys increase with `src_pos`, so a report can select its rows first and compute keys only for those.
    """
    facts, curation = _build_curated_facts(
        read_table(spark, data_dir, "observations"), filled, keyed=False
    )
    return facts.withColumnRenamed("src_pos", "foco_id"), curation.kept.select(
        "src_pos"
    )


def read_facts_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return `read_facts` with latitude and FWI, and the rows that a load would write to the weather table."""
    facts, weather = run_concurrently(
        spark,
        lambda: read_facts(spark, data_dir, ["latitude", FWI_COLUMN]),
        lambda: curate_weather(spark, data_dir),
    )
    return facts, conform_types(weather, WEATHER_TABLE)


def curate_sources(spark: SparkSession, data_dir: str) -> tuple[Curation, DataFrame]:
    """Curate the observations and weather in `data_dir` concurrently."""
    observations = read_table(spark, data_dir, "observations")
    curation, weather = run_concurrently(
        spark, partial(curate, observations), partial(curate_weather, spark, data_dir)
    )
    return curation, weather


def conform_to_table(
    curated: DataFrame, spec: TableSpec, loaded_at: datetime | None = None
) -> DataFrame:
    """Conform curated rows to the table schema, dropping nonconforming rows and adding the load timestamp."""
    return select_columns(
        add_load_timestamp(conform_types(curated, spec), spec.load_time, loaded_at),
        spec.column_names,
    )


def stage_table(
    workspace: Workspace,
    spec: TableSpec,
    curated: DataFrame,
    loaded_at: datetime | None,
) -> TableFiles:
    """Stage a table's new rows without publishing them, validate the primary key, and quarantine nonconforming rows."""
    staged, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.warehouse.stage(
            spec.name, conform_to_table(curated, spec, loaded_at)
        ),
        lambda: workspace.quarantine(spec.name, find_nonconforming_rows(curated, spec)),
    )
    require_primary_key(staged.read(workspace.spark), spec.key)
    return staged


def load_tables(
    workspace: Workspace,
    curated: Mapping[TableSpec, DataFrame],
    loaded_at: datetime | None = None,
    on_staged: Callable[[TableSpec], None] = lambda spec: None,
) -> None:
    """Stage and validate all tables, then replace them in one atomic commit. A failure leaves every table unchanged.

    `on_staged` is called after each table is staged, and may raise to abort the load.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    staged = {}
    for spec, df in curated.items():
        staged[spec.name] = stage_table(workspace, spec, df, loaded_at)
        on_staged(spec)
    workspace.warehouse.publish(staged)


def load_fact_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Replace `foco_queimada` with the curated observations that conform to its schema, and read it back."""
    workspace = Workspace(spark, "load", target)
    load_tables(
        workspace,
        {FACT_TABLE: curate(read_table(spark, data_dir, "observations")).rows},
        loaded_at,
    )
    return workspace.warehouse.read(FACT_TABLE.name)


def load_weather_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Replace `clima_atual` with the curated weather rows that conform to its schema, and read it back."""
    workspace = Workspace(spark, "load", target)
    load_tables(workspace, {WEATHER_TABLE: curate_weather(spark, data_dir)}, loaded_at)
    return workspace.warehouse.read(WEATHER_TABLE.name)


def get_table_stats(warehouse: Warehouse, phase: str) -> DataFrame:
    """Return the row count, distinct key count and maximum key of both published tables, labelled with `phase`."""
    tables = warehouse.read_together(WAREHOUSE_TABLE_NAMES)
    stats = [
        tables[spec.name].agg(
            F.lit(phase).alias("moment"),
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(spec.key).alias("distinct_keys"),
            F.max(spec.key).alias("max_key"),
        )
        for spec in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.union, stats)


def _simulate_load_failure(spec: TableSpec) -> None:
    raise InterruptedError(f"the load was broken off after {spec.name}")


def recreate_and_load_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recreate both tables, then demonstrate that loads are atomic and that reloading adds no rows."""
    workspace = Workspace(spark, "load", target)
    curation, weather = curate_sources(spark, data_dir)
    curated = {FACT_TABLE: curation.rows, WEATHER_TABLE: weather}

    workspace.warehouse.reset_table(*WAREHOUSE_TABLES)
    stats = [get_table_stats(workspace.warehouse, "created")]
    with suppress(InterruptedError):
        load_tables(workspace, curated, on_staged=_simulate_load_failure)
    stats.append(get_table_stats(workspace.warehouse, "failed"))
    for phase in ("loaded", "reloaded"):
        load_tables(workspace, curated)
        stats.append(get_table_stats(workspace.warehouse, phase))
    return reduce(DataFrame.union, stats)


def count_strict_violations(
    quarantined: DataFrame, curated: DataFrame, weather: DataFrame
) -> dict[str, tuple[int, int | None]]:
    """Return the violation count and lowest violating `src_pos` or `location_id` for each strict-load rule."""
    violations = [
        quarantined.select("reason", "src_pos"),
        find_nonconforming_rows(curated, FACT_TABLE).select("reason", "src_pos"),
        weather.filter(F.col("outcome") == "malformed").select(
            F.lit("malformed_response"), "location_id"
        ),
        find_nonconforming_rows(weather, WEATHER_TABLE).select(
            F.lit("weather_rejected"), "location_id"
        ),
    ]
    per_rule = (
        reduce(DataFrame.union, violations)
        .groupBy("reason")
        .agg(F.count("*"), F.min("src_pos"))
        .collect()
    )
    return dict.fromkeys(STRICT_RULES, (0, None)) | {
        rule: (count, first_id) for rule, count, first_id in per_rule
    }


def strict_load(
    workspace: Workspace,
    curation: Curation,
    weather: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Replace both tables only if no rule is violated. Return per-rule violation counts and fact table statistics."""
    violations = count_strict_violations(curation.quarantined, curation.rows, weather)
    should_publish = not any(count for count, _ in violations.values())
    workspace.warehouse.create_table(*WAREHOUSE_TABLES)
    if should_publish:
        load_tables(
            workspace, {FACT_TABLE: curation.rows, WEATHER_TABLE: weather}, loaded_at
        )
    fact_stats = workspace.warehouse.read(FACT_TABLE.name).agg(
        F.count("*"), F.max(F.unix_micros(FACT_TABLE.load_time))
    )
    fact_count, load_time = fact_stats.first()
    report = create_local_df(
        workspace.spark,
        [
            (rule, *rule_stats, should_publish, fact_count)
            for rule, rule_stats in violations.items()
        ],
        "rule string, violations bigint, first_id bigint, published boolean, fact_rows bigint",
    )
    return report.withColumn(
        "loaded_at", F.timestamp_micros(F.lit(load_time).cast("long"))
    )


def validate_before_replace(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both tables, then try a strict refresh a day later: any violation leaves the earlier load in place."""
    workspace = Workspace(spark, "load", target)
    curation, weather = curate_sources(spark, data_dir)
    load_tables(
        workspace, {FACT_TABLE: curation.rows, WEATHER_TABLE: weather}, FIXED_LOAD_TIME
    )
    return strict_load(
        workspace, curation, weather, FIXED_LOAD_TIME + timedelta(days=1)
    )
