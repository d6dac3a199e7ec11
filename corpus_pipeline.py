"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve their input columns. Each stage's output is checkpointed to shared storage, so losing an executor
requires recomputing at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cinderline.llm.decontamination import decontaminate
from cinderline.llm.language import filter_by_language_score, train_language_model
from cinderline.llm.near_duplicates import drop_near_duplicates
from cinderline.llm.packing import packing_manifest
from cinderline.llm.repeats import deduplicate_substrings
from cinderline.llm.tables import read_table, ensure_parallelism, store
from cinderline.sources.scratch import drop_materialized

# About 50 subword tokens, the usual threshold; shorter than any 50 words of prose.
REPEAT_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or where no language in `lang` accounts for at least half of the words.

    A null `lang` only excludes a row from model training. Retained rows, including duplicates, are unchanged.
    """
    return filter_by_language_score(
        ensure_parallelism(docs), train_language_model(docs)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles), with one row per id.

    Documents without words form singleton clusters. Rows with a null id are dropped.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each duplicate passage, and drop documents that become empty as a result.

    Documents without duplicate passages, including null and empty ones, are unchanged.
    """
    return deduplicate_substrings(ensure_parallelism(docs), REPEAT_BYTES)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for document ids contaminated by an item in `benchmark`. Null and empty texts never match."""
    return decontaminate(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 2,048-token sequences. A null or empty text is a single end-of-document token."""
    return packing_manifest(ensure_parallelism(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packing manifest for the remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
