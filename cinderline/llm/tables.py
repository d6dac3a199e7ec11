"""Helpers for reading corpus tables and materializing intermediate results."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.session import temporary_settings
from cinderline.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small: sending one to Python holds several copies of it in off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 23)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, where `name` is `documents`, `pages`, `embeddings` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized table if it has too few partitions to keep all cores busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and return a scan of it, immediately freeing its obsolete shuffle files."""
    with temporary_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF, {}
    ):
        return materialize(df)


def adaptive_execution_disabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable adaptive query execution (AQE) for one loop iteration. Shuffles must set explicit partition counts.

    AQE starts a job and a thread for every shuffle and replans the query after each one. Spark retains those threads
    and the metadata for each job and plan, so long loops exhaust driver memory regardless of data size.
    """
    return temporary_settings(spark, {}, {"spark.sql.adaptive.enabled": "false"})


def in_held_out_fold(num_folds: int) -> Column:
    """Return a predicate for documents in the fold held out from training. It is false for a null `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
