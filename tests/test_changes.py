"""Tests for incremental appends and fix merges over more batches than the queries use."""

import pytest

from cinderline.plans.changes.deliveries import (
    CURATED_TABLE,
    REJECTED_TABLE,
    append_load,
)
from cinderline.plans.changes.fixes import (
    OBSERVATIONS_TABLE,
    corrected_observations,
    apply_fixes_to_totals,
    merge_fixes,
    monthly_totals,
    refresh_after_fixes,
    store_observations,
)
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.workspace import Workspace
from tests.builders import (
    NAN,
    fix,
    observation,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.comparison import run_reference_query, run_sql


def test_append_preserves_existing_files_keys_and_medians(spark):
    warehouse = Warehouse(spark)
    append_load(
        warehouse,
        table(
            spark,
            "observations",
            [observation(10, ndvi=0.2), observation(11, ndvi=None)],
        ),
    )
    initial_files = set(warehouse.read(CURATED_TABLE).inputFiles())
    second_batch_df = table(
        spark, "observations", [observation(1, ndvi=NAN), observation(2, ndvi=0.9)]
    )
    for batch_df in (
        second_batch_df,
        second_batch_df,
        table(spark, "observations", [observation(3, ndvi=None, mes=1)]),
    ):
        append_load(warehouse, batch_df)
    curated_df = warehouse.read(CURATED_TABLE)
    assert initial_files < set(curated_df.inputFiles())
    assert collect_sorted_rows(
        curated_df.select("foco_id", "src_pos", "load_no", "ndvi")
    ) == [
        (1, 10, 1, 0.2),
        (2, 11, 1, 0.2),
        (3, 2, 2, 0.9),
        (4, 3, 3, 0.2),
    ]


@pytest.mark.parametrize("arrival", [("early", "late", "late"), ("late", "early")])
def test_merge_fixes_is_order_independent_and_idempotent(spark, arrival):
    batches = {
        "early": [
            fix(1, 1, 1, "delete"),
            fix(2, 2, 1, mes=2),
            fix(3, 9, 1, mes=3),
            fix(4, None),
        ],
        "late": [fix(5, 1, 2, mes=5), fix(6, 2, 2, "delete"), fix(7, 9, 1, mes=7)],
    }
    workspace = Workspace(spark, "test")
    store_observations(
        workspace.warehouse,
        table(spark, "observations", [observation(n, mes=12) for n in (1, 2, 3)]),
    )
    for batch_name in arrival:
        merge_fixes(workspace, table(spark, "observation_fixes", batches[batch_name]))
    merged_df = corrected_observations(workspace.warehouse).select(
        "src_pos", "origin", "fix_id", "mes"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "updated", 5, 5),
        (3, "original", None, 12),
        (9, "inserted", 7, 7),
    ]


def test_totals_change_only_when_first_copy_is_added_or_last_is_removed(strained):
    months = {1: 1, 2: 1, 3: 2, 4: 3}
    df = table(
        strained,
        "observations",
        [observation(position, mes=month) for position, month in months.items()],
    )
    fixes = [
        fix(1, 1, kind="delete"),
        fix(2, 3, mes=3),
        fix(3, 9, mes=4, ocorrencia_foco=1),
    ]
    totals_df = apply_fixes_to_totals(
        monthly_totals(df), df, table(strained, "observation_fixes", fixes)
    )
    assert collect_sorted_rows(totals_df) == [(1, 1, 0), (3, 1, 0), (4, 1, 1)]


def test_append_records_rejected_rows_once_with_reason(spark):
    warehouse = Warehouse(spark)
    invalid_rows = [observation(2, mes=None), observation(3, temperatura_c=None)]
    for batch in (
        [observation(1)],
        invalid_rows,
        invalid_rows,
        [observation(4, mes=1)],
    ):
        append_load(warehouse, table(spark, "observations", batch))
    assert collect_sorted_rows(
        warehouse.read(REJECTED_TABLE).select("src_pos", "reason")
    ) == [(2, "missing_integer"), (3, "incomplete")]
    assert collect_sorted_rows(
        warehouse.read(CURATED_TABLE).select("foco_id", "load_no")
    ) == [(1, 1), (2, 2)]


def test_merge_fixes_rewrites_only_affected_range_partition(spark):
    workspace = Workspace(spark, "test")
    observations_df = table(spark, "observations", map(observation, range(40)))
    store_observations(workspace.warehouse, observations_df, rows_per_range=10)
    initial_folders = set(
        workspace.warehouse.snapshot().tables[OBSERVATIONS_TABLE].folders
    )
    merge_fixes(
        workspace, table(spark, "observation_fixes", [fix(1, 15, kind="delete")])
    )
    assert (
        len(initial_folders) == 4
        and len(
            initial_folders
            & set(workspace.warehouse.snapshot().tables[OBSERVATIONS_TABLE].folders)
        )
        == 3
    )
    assert corrected_observations(workspace.warehouse).count() == 39


def test_reported_changes_match_diff_of_two_full_loads(spark, small_dir, tmp_path):
    merged_rows = run_reference_query("merge_observation_fixes", small_dir).to_pylist()
    data_dirs = (small_dir, write_tables(tmp_path, observations=merged_rows))
    old_facts, new_facts = (
        {
            row["src_pos"]: row
            for row in run_reference_query("facts_by_position", path).to_pylist()
        }
        for path in data_dirs
    )
    fix_targets = run_sql(
        "SELECT src_pos FROM observation_fixes WHERE fix_kind IN ('upsert', 'delete')",
        small_dir,
    )
    fixed_positions = set(fix_targets["src_pos"].to_pylist())
    expected = []
    for position in sorted(old_facts.keys() | new_facts.keys()):
        old_row, new_row = old_facts.get(position, {}), new_facts.get(position, {})
        changed_columns = ",".join(
            sorted(
                name
                for name in old_row.keys() & new_row.keys() - {"foco_id"}
                if old_row[name] != new_row[name]
            )
        )
        if change_type := (
            "added"
            if not old_row
            else "removed" if not new_row else changed_columns and "changed"
        ):
            old_and_new_values = [
                row.get(name)
                for name in ("foco_id", "risco_classe")
                for row in (old_row, new_row)
            ]
            expected.append(
                (
                    position,
                    change_type,
                    changed_columns or None,
                    *old_and_new_values,
                    position in fixed_positions,
                )
            )
    assert {row[1] for row in expected} == {"added", "removed", "changed"}
    assert collect_sorted_rows(refresh_after_fixes(spark, small_dir)) == expected
