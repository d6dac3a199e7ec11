"""Tests that a load is deduplicated against a large history without shuffling the entire history."""

from pyspark.sql import functions as F

from cinderline.plans.changes.deliveries import drop_seen
from cinderline.schemas import FILE_COLUMNS
from cinderline.sources.scratch import materialize
from tests.builders import observation, collect_sorted_rows, table
from tests.comparison import get_physical_plan


def test_history_is_prefiltered_before_shuffle_when_auto_broadcast_is_disabled(
    strained,
):
    df = table(
        strained,
        "observations",
        [observation(n, altitude_m=float(n)) for n in range(60)],
    )
    history_df = df.filter("src_pos < 58").select(
        *FILE_COLUMNS, F.xxhash64(*FILE_COLUMNS).alias("fingerprint")
    )
    new_df = drop_seen(df.filter("src_pos >= 55"), materialize(history_df))
    assert collect_sorted_rows(new_df.select("src_pos")) == [(58,), (59,)]
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(new_df)
