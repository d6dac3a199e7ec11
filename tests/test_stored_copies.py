"""Test that deduplication and corrections do not shuffle unaffected rows."""

from cinderline.operators import cleaning
from cinderline.plans.changes import fixes
from tests.builders import (
    NAN,
    fix,
    observation,
    collect_sorted_rows,
    table,
    write_tables,
)


def test_deduplicate_stored_groups_only_rows_with_matching_hashes(spark, monkeypatch):
    edge_cases = [
        {"ndvi": NAN},
        {"ndvi": None},
        {"ndvi": -0.0},
        {"ndvi": 0.0},
        {"mes": -0.0},
        {"tipo_cobertura": "Cerrado"},
    ]
    # Hashing skips nulls, so these two distinct rows have the same hash.
    hash_collisions = [
        {"ndvi": None, "indice_fwi": 1.0},
        {"ndvi": 1.0, "indice_fwi": None},
    ]
    overrides = [
        *edge_cases,
        *hash_collisions,
        *({"altitude_m": float(altitude)} for altitude in range(100)),
    ]
    observations_df = table(
        spark,
        "observations",
        [observation(position, **fields) for position, fields in enumerate(overrides)],
    )
    original_deduplicate = cleaning.deduplicate
    calls = []

    def deduplicate_spy(df, *args, **aggregates):
        calls.append((df.count(), original_deduplicate(observations_df, **aggregates)))
        return original_deduplicate(df, *args, **aggregates)

    monkeypatch.setattr(cleaning, "deduplicate", deduplicate_spy)
    actual_df = cleaning.deduplicate_stored(observations_df)
    ((grouped_count, expected_df),) = calls
    assert grouped_count == 6 and repr(collect_sorted_rows(actual_df)) == repr(
        collect_sorted_rows(expected_df)
    )


def test_refresh_compares_only_potentially_changed_facts(
    strained, tmp_path, monkeypatch
):
    rows = [observation(position, ndvi=position / 100) for position in range(50)]
    rows += [observation(50, ndvi=None), observation(51, ndvi=0.0)]
    corrections = [
        fix(1, 0, kind="delete"),
        fix(2, 1, ndvi=0.9),
        fix(3, 70, ndvi=0.4),
        fix(4, 2, ndvi=0.45),
    ]
    data_dir = write_tables(tmp_path, observations=rows, observation_fixes=corrections)
    original_compare_facts = fixes.compare_facts
    row_counts = []

    def compare_facts_spy(before, after):
        row_counts.extend([before.count(), after.count()])
        return original_compare_facts(before, after)

    monkeypatch.setattr(fixes, "compare_facts", compare_facts_spy)
    changes_df = fixes.refresh_after_fixes(strained, data_dir).select(
        "src_pos", "change_kind", "corrected"
    )
    assert collect_sorted_rows(changes_df) == [
        (0, "removed", True),
        (1, "changed", True),
        (2, "changed", True),
        (45, "removed", False),
        (50, "changed", False),
        (51, "added", False),
    ]
    assert row_counts == [5, 4]
