"""Shared streaming utilities: deduplication and exactly-once micro-batch commits to the warehouse."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinderline.session import temporary_settings
from cinderline.sources.folders import Folder
from cinderline.sources.scratch import materialize, scratch_scope
from cinderline.sources.warehouse import Snapshot, TableFiles, Warehouse

Changes = Mapping[str, TableFiles]

# State grows with the number of distinct rows, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# State partitioning and file listing do not adapt to data size, so default both to one task per core.
_PER_CORE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
_APPENDS_PER_MERGE = 8


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas partial aggregation combines them first.
    `current_timestamp` is the micro-batch timestamp, which is stable on replay, so a row is new if and only if its
    first-seen and last-seen timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class MicroBatch:
    """Warehouse write context for one micro-batch. Methods stage table updates and return the changes to commit.

    Counters that a job stores in `progress` are committed atomically with the changes.
    """

    number: int
    warehouse: Warehouse
    base: Snapshot
    progress: dict[str, int] = field(default_factory=dict)

    def append(self, **tables: DataFrame) -> Changes:
        """Append rows to tables, with tiered compaction.

        Every 8th batch compacts the previous 7 appends into its own write, every 64th also includes the 7 preceding
        8-batch folders, and so on. Folder count and write amplification thus grow logarithmically with the batch count.
        """
        num_to_compact, tier_count = 0, self.number + 1
        while tier_count % _APPENDS_PER_MERGE == 0:
            num_to_compact = num_to_compact + _APPENDS_PER_MERGE - 1
            tier_count = tier_count // _APPENDS_PER_MERGE
        retained_files = {name: self.base.tables.get(name) for name in tables}
        for name, existing in retained_files.items():
            if existing and num_to_compact:
                files_to_compact = replace(
                    existing, folders=existing.folders[-num_to_compact:]
                )
                tables[name] = files_to_compact.read(self.warehouse.spark).unionByName(
                    tables[name]
                )
                retained_files[name] = replace(
                    existing, folders=existing.folders[:-num_to_compact]
                )
        return {
            name: files.after(retained_files[name])
            for name, files in self.warehouse.stage_all(tables).items()
        }

    def merge(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        affects: Callable[[int, int], bool] = operator.eq,
    ) -> Changes:
        """Merge `df` into a table by applying `merge_fn` to the union of the existing and new rows.

        If given, `partition_by` must be a low-cardinality integer column such as the week. An existing partition is
        then rewritten only if an incoming partition `affects` it, so batch cost does not grow with the table's history.
        """
        existing = self.base.tables.get(name)
        unaffected = None
        if existing and partition_by:
            df = materialize(df)
            batch_partitions = [
                value for (value,) in df.select(partition_by).distinct().collect()
            ]
            existing, unaffected = existing.divide(
                lambda old: any(affects(new, old) for new in batch_partitions)
            )
        if existing:
            df = existing.read(df.sparkSession).unionByName(
                df, allowMissingColumns=True
            )
        return {
            name: self.warehouse.stage(name, merge_fn(df), partition_by).after(
                unaffected
            )
        }


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and the function that turns each micro-batch into warehouse changes."""

    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, MicroBatch], Changes]

    def start(
        self, target: str, partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint under `target`.

        The batch ID is committed atomically with the batch's changes, so replays are idempotent. `partitions` sets the
        number of state partitions, which is fixed after the first run and defaults to the session's shuffle partitions.
        `trigger` is passed to `DataStreamWriter.trigger`.
        """
        spark = self.stream.sparkSession
        warehouse = Warehouse(spark, target)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            base = warehouse.snapshot()
            last_id = base.progress.get(self.name, -1)
            if batch_id < last_id:
                raise ValueError(
                    f"the checkpoint of {self.name} is at batch {batch_id}, but its tables at {last_id}"
                )
            if batch_id == last_id:
                # The batch is already committed, but it must still be consumed for the state store to advance.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope():
                batch = MicroBatch(batch_id, warehouse, base, {self.name: batch_id})
                warehouse.publish(self.apply(batch_df, batch), base, batch.progress)

        checkpoint_path = (
            Folder(spark, target).child("checkpoints").child(self.name).path
        )
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_path
        )
        parallelism_defaults = dict.fromkeys(
            _PER_CORE_SETTINGS, str(spark.sparkContext.defaultParallelism)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with temporary_settings(
            spark, _STATE_SETTINGS | parallelism_defaults, overrides
        ):
            return (
                writer.trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(commit_batch)
                .start()
            )
