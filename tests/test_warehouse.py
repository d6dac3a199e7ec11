"""Test that warehouse and database loads are atomic and idempotent."""

from functools import partial

import pytest

from cinderline.operators.conform import PrimaryKeyError
from cinderline.plans.refresh.curate import curate, assign_weather_ids
from cinderline.plans.refresh.extract import current_weather
from cinderline.plans.refresh.load import load_tables, strict_load
from cinderline.plans.reports.standard import rank_critical, summarise_months
from cinderline.schemas import FACT_TABLE, WEATHER_TABLE
from cinderline.session import run_concurrently
from cinderline.sources.warehouse import ConcurrentChangeError, Warehouse
from cinderline.sources.workspace import Workspace
from tests.builders import (
    START,
    at,
    make_location,
    observation,
    make_response,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def curation(spark):
    land_covers = ["várzea", None, "cerrado"]
    return curate(
        table(
            spark,
            "observations",
            [
                observation(n, tipo_cobertura=cover)
                for n, cover in enumerate(land_covers)
            ],
        )
    )


@pytest.fixture(scope="module")
def weather(spark):
    locations_df = table(
        spark,
        "locations",
        [make_location(1, regiao=""), make_location(2, None, regiao=None)],
    )
    return assign_weather_ids(
        current_weather(
            locations_df, table(spark, "weather_responses", [make_response(1)])
        )
    )


@pytest.fixture
def loaded(spark, curation, weather):
    workspace = Workspace(spark, "test")
    load_tables(workspace, {FACT_TABLE: curation.rows, WEATHER_TABLE: weather}, START)
    return workspace


def test_duplicate_key_in_one_table_leaves_both_tables_unchanged(
    loaded, curation, weather
):
    snapshot_before = loaded.warehouse.snapshot()
    with pytest.raises(PrimaryKeyError, match="clima_id"):
        load_tables(
            loaded,
            {
                FACT_TABLE: curation.rows.filter("foco_id = 1"),
                WEATHER_TABLE: weather.union(weather),
            },
        )
    assert loaded.warehouse.snapshot() == snapshot_before


def test_strict_load_publishes_valid_rows(loaded, curation, weather):
    assert {
        row[1:]
        for row in collect_sorted_rows(strict_load(loaded, curation, weather, at(24)))
    } == {(0, None, True, 3, at(24))}


def test_reports_use_column_pruning_predicate_pushdown_and_top_k(loaded):
    facts_df = loaded.warehouse.read(FACT_TABLE.name)
    assert "ReadSchema: struct<mes:int,ocorrencia_foco:int>" in get_physical_plan(
        summarise_months(facts_df)
    )
    critical_plan = get_physical_plan(rank_critical(facts_df))
    assert (
        "EqualTo(risco_classe,critico)" in critical_plan
        and "TakeOrderedAndProject" in critical_plan
    )


def test_reader_has_snapshot_isolation(spark):
    warehouse = Warehouse(spark)
    original_df = warehouse.replace_table("numbers", spark.range(3))
    assert warehouse.replace_table("numbers", spark.range(5)).count() == 5
    assert original_df.count() == 3


def test_new_reader_finds_latest_commit_and_unused_folders(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    old_files, new_files = (
        writer.stage("numbers", spark.range(size)) for size in (1, 2)
    )
    for files in [old_files] * 20 + [new_files]:
        writer.publish({"numbers": files})
    reader = Warehouse(spark, str(tmp_path))
    assert reader.snapshot().number == 21
    assert reader.unused_folders() == [f"{old_files.home}/{old_files.folders[0]}"]


def test_partitioned_table_supports_partition_pruning(spark):
    levels_df = Warehouse(spark).replace_table(
        "map", spark.range(9).selectExpr("id % 3 AS level", "id"), "level"
    )
    assert collect_sorted_rows(levels_df.filter("level = 1")) == [
        (1, 1),
        (1, 4),
        (1, 7),
    ]
    assert "PartitionFilters: [isnotnull(level" in get_physical_plan(
        levels_df.filter("level = 1")
    )


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("week", 2)])
def test_compaction_preserves_rows_and_partitions(spark, partition_by, folders):
    warehouse = Warehouse(spark)
    df = spark.range(4).selectExpr("id % 2 AS week", "id")
    first_files, second_files = (
        warehouse.stage("log", df, partition_by) for _ in range(2)
    )
    warehouse.publish({"log": second_files.after(first_files)})
    warehouse.compact("log")
    assert len(warehouse.snapshot().tables["log"].folders) == folders
    assert_same_rows(warehouse.read("log"), df.union(df))


def test_commit_conflicts_only_when_same_table_changed(spark):
    warehouse = Warehouse(spark)
    stale_snapshot = warehouse.snapshot()
    staged_files = warehouse.stage("numbers", spark.range(1))
    with pytest.raises(LookupError):
        warehouse.read("numbers")
    warehouse.create_table(FACT_TABLE)
    warehouse.publish({"numbers": staged_files}, stale_snapshot)
    with pytest.raises(ConcurrentChangeError):
        warehouse.publish({"numbers": None}, stale_snapshot)
    assert set(warehouse.snapshot().tables) == {FACT_TABLE.name, "numbers"}


def test_concurrent_commits_to_different_tables_are_not_lost(spark, tmp_path):
    table_names = [f"table_{index}" for index in range(8)]
    schema = spark.range(0).schema

    def create_table(name):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.publish(
            {name: warehouse.files(name, schema)}, warehouse.snapshot(), {name: 1}
        )

    run_concurrently(spark, *(partial(create_table, name) for name in table_names))
    latest_snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    assert (
        sorted(latest_snapshot.tables)
        == sorted(latest_snapshot.progress)
        == table_names
    )


def test_concurrent_queries_are_isolated_by_warehouse_and_preserve_temp_views(spark):
    session = spark.newSession()
    session.range(7).createTempView("numbers")
    warehouses = {size: Warehouse(session) for size in (1, 2)}
    for size, warehouse in warehouses.items():
        warehouse.replace_table("numbers", session.range(size))
    statement = "WITH some AS (SELECT * FROM numbers WHERE '{a}' <> '') SELECT count(*) FROM some; "
    sizes = [1, 2] * 8
    query_tasks = (
        lambda size=size: warehouses[size].query_tables(statement).first()[0]
        for size in sizes
    )
    assert run_concurrently(session, *query_tasks) == sizes
    assert [view.name for view in session.catalog.listTables()] == [
        "numbers"
    ] and session.table("numbers").count() == 7
    assert [
        row.id
        for row in warehouses[2]
        .query_tables("FROM numbers SELECT id ORDER BY -id")
        .collect()
    ] == [1, 0]
