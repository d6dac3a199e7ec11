"""Incrementally append new deliveries to the curated table without changing its existing rows, keys or medians."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.operators.arrivals import is_recent_arrival
from cinderline.operators.cleaning import deduplicate_stored
from cinderline.operators.joins import (
    LARGE_BLOOM_FILTER_BLOCKS,
    selective_join,
    with_join_hint,
)
from cinderline.plans.refresh.curate import curate
from cinderline.schemas import FILE_COLUMNS
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.warehouse import Warehouse

CURATED_TABLE = "curated_observations"
MEDIANS_TABLE = "curation_medians"
REJECTED_TABLE = "refused_observations"
SEEN_TABLE = "seen_observations"


def _fingerprint() -> Column:
    return F.xxhash64(*FILE_COLUMNS).alias("fingerprint")


def drop_seen(observations: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate the observations and drop those already present in `seen`.

    The history is prefiltered by fingerprint to avoid shuffling its full rows for every small load. Matches are then
    confirmed on the column values. Both sides are deduplicated, so the join has no hot keys.
    """
    deduplicated = materialize(
        deduplicate_stored(observations).drop("copies").select("*", _fingerprint())
    )
    matching_fingerprints = seen.select("fingerprint").join(
        with_join_hint(deduplicated.select("fingerprint")), "fingerprint", "left_semi"
    )
    candidates = selective_join(
        seen,
        materialize(matching_fingerprints),
        ["fingerprint"],
        "left_semi",
        LARGE_BLOOM_FILTER_BLOCKS,
    )
    return deduplicated.join(
        candidates,
        [deduplicated[name].eqNullSafe(candidates[name]) for name in FILE_COLUMNS],
        "left_anti",
    )


def append_load(warehouse: Warehouse, observations: DataFrame) -> None:
    """Curate observations and append them as the next `load_no`.

    Medians from the first load are used to impute missing values in all loads. Rejected rows are written to
    `refused_observations` with a reason. Previously seen rows are dropped, which makes loads idempotent. Surrogate keys
    stay contiguous across loads. As in `curate`, the observations are scanned several times.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    last_id, last_load_no, medians = 0, 0, None
    if CURATED_TABLE in snapshot.tables:
        last_id = snapshot.progress[f"{CURATED_TABLE}.foco_id"]
        last_load_no = snapshot.progress[f"{CURATED_TABLE}.load_no"]
        medians = dict(snapshot.tables[MEDIANS_TABLE].read(spark).collect())
        observations = materialize(
            drop_seen(observations, snapshot.tables[SEEN_TABLE].read(spark)).drop(
                "fingerprint"
            )
        )

    curation = curate(observations, last_id + 1, medians)
    added_count = curation.kept.count()
    if last_load_no and not added_count and curation.screened.isEmpty():
        return
    load_no = last_load_no + 1 if added_count or not last_load_no else last_load_no
    appends = {
        CURATED_TABLE: curation.rows.withColumn("load_no", F.lit(load_no)),
        REJECTED_TABLE: curation.screened.filter(F.isnotnull("reason")).select(
            "src_pos", *FILE_COLUMNS, "reason"
        ),
        SEEN_TABLE: curation.screened.select(*FILE_COLUMNS, _fingerprint()),
    }
    if not last_load_no:
        appends[MEDIANS_TABLE] = create_local_df(
            spark, curation.medians.items(), "column_name string, median_value double"
        )
    staged = warehouse.stage_all(appends)
    warehouse.publish(
        {
            name: files.after(snapshot.tables.get(name))
            for name, files in staged.items()
        },
        snapshot,
        {
            f"{CURATED_TABLE}.foco_id": last_id + added_count,
            f"{CURATED_TABLE}.load_no": load_no,
        },
    )


def append_new_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load older deliveries, append the last week's twice to exercise idempotency, and return the curated table."""
    warehouse = Warehouse(spark, target)
    observations = read_table(spark, data_dir, "observations")
    is_recent = is_recent_arrival(observations)
    for load_filter in (~is_recent, is_recent, is_recent):
        append_load(warehouse, observations.filter(load_filter))
    output_cols = [
        "mes",
        "velocidade_vento_kmh",
        "ndvi",
        "indice_fwi",
        "tipo_cobertura",
        "risco_classe",
    ]
    return warehouse.read(CURATED_TABLE).select(
        "foco_id", "src_pos", "load_no", *output_cols
    )
