"""Backfill by replaying stored tables through a streaming job in chunks (waves), restarting the job for each."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.session import run_concurrently, get_parallelism
from cinderline.sources.folders import Folder
from cinderline.sources.tables import read_table
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.workspace import Workspace
from cinderline.streaming.live import StreamingJob

# In order of preference; files are written with the first line ending that does not occur in any record.
_LINE_ENDINGS = ("\n", "\r\n", "\x1e\n")
# The input size is known up front, so it determines the state partition count.
# A Parquet split is several times larger once decompressed.
_STATE_PARTITIONS_PER_SPLIT = 3


class Replay:
    """Replays tables from `data_dir` into landing folders in a new workspace."""

    def __init__(self, spark: SparkSession, data_dir: str, waves: int = 3):
        self.spark = spark
        self.data_dir = data_dir
        self.waves = waves
        self.workspace = Workspace(spark, "replay")
        self._input_splits = self._wave = 0
        self._deliveries: list[Callable[[int], None]] = []

    def _open(self, name: str) -> tuple[DataFrame, Folder]:
        """Read an input table, create its empty landing folder and return both."""
        df = read_table(self.spark, self.data_dir, name)
        landing = self.workspace.folder.child(name)
        landing.create()
        self._input_splits += df.rdd.getNumPartitions()
        return df, landing

    def stream(self, name: str, timestamp_col: str) -> DataFrame:
        """Return an input table as a stream, split into waves covering equal ranges of `timestamp_col`."""
        df, landing = self._open(name)
        arrival_us = F.unix_micros(timestamp_col)
        min_us, max_us = (
            bound or 0 for bound in df.agg(F.min(arrival_us), F.max(arrival_us)).first()
        )
        interval_us = (max_us - min_us) // self.waves + 1

        def write_wave(wave: int) -> None:
            start_us = min_us + wave * interval_us
            df.filter(
                arrival_us.between(start_us, start_us + interval_us - 1)
            ).write.mode("append").parquet(landing.path)

        self._deliveries.append(write_wave)
        return self.spark.readStream.schema(df.schema).parquet(landing.path)

    def files(self, name: str) -> tuple[str, str, Callable[[], DataFrame]]:
        """Register a table of lines for replay as CSV files, each written entirely within one wave.

        Each file is written as a `file_id=<number>` folder of ordered parts, so large files can be written in parallel.
        Return the landing path, the line ending and a function that reads the `file_id` and `src_pos` of the lines in
        the current wave.
        """
        lines_df, landing = self._open(name)
        endings_in_use = lines_df.agg(
            *(F.bool_or(F.col("line").contains(ending)) for ending in _LINE_ENDINGS)
        ).first()
        if all(endings_in_use):
            raise ValueError(
                f"the records of {name} contain every line ending that could separate them"
            )
        line_ending = next(
            ending
            for ending, is_used in zip(_LINE_ENDINGS, endings_in_use)
            if not is_used
        )
        num_partitions = max(
            self._input_splits, self.spark.sparkContext.defaultParallelism
        )
        sort_keys = ("file_id", "src_pos")

        wave_col = F.pmod(F.xxhash64("file_id"), F.lit(self.waves)).alias("wave")
        position_files = self.workspace.warehouse.stage(
            name, lines_df.select(*sort_keys, wave_col), partition_by="wave"
        )

        def write_wave(wave: int) -> None:
            sorted_df = (
                lines_df.filter(wave_col == wave)
                .repartitionByRange(num_partitions, *sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
            sorted_df.drop("src_pos").write.mode("append").partitionBy("file_id").text(
                landing.path, lineSep=line_ending
            )

        self._deliveries.append(write_wave)
        return (
            landing.path,
            line_ending,
            lambda: position_files.read(self.spark).filter(F.col("wave") == self._wave),
        )

    def run(self, job: StreamingJob) -> Warehouse:
        """Write each wave and run the job from its checkpoint until it catches up, then return the warehouse."""
        state_partitions = min(
            max(self._input_splits, 1) * _STATE_PARTITIONS_PER_SPLIT,
            get_parallelism(self.spark),
        )
        for wave in range(self.waves):
            self._wave = wave
            run_concurrently(
                self.spark,
                *(partial(write_wave, wave) for write_wave in self._deliveries),
            )
            job.start(self.workspace.target.path, state_partitions).awaitTermination()
        return self.workspace.warehouse
