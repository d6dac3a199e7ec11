"""Pack documents into training sequences with little padding, without splitting documents that fit in one sequence."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm.linear_grouping import Placement, plan_packing
from cinderline.llm.tables import read_table, ensure_parallelism, store
from cinderline.llm.tokens import tokenize_pieces, tokenizer_path
from cinderline.operators.ordering import assign_sequential_ids
from cinderline.sources.scratch import drop_materialized
from cinderline.sources.tables import create_local_df


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, num_groups: int = 1024
) -> DataFrame:
    """Add `sequence_id` and `offset` columns to `pieces`, which must have `doc_id`, `piece` and `length`.

    Only the length histogram is collected to the driver. The packing plan has a few rows per length regardless of
    corpus size, so it is broadcast and joined to the pieces on length and rank. Ties in length are broken by `doc_id`
    and `piece`; duplicate rows are packed separately. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    materialized = store(
        pieces.select(F.struct(*pieces.drop("sequence_id", "offset")).alias("row"))
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        materialized.groupBy("row.length").count().limit(capacity + 1).collect()
    ):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into sequences of {capacity}"
            )
        length_counts[length] = count
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession, plan_packing(length_counts, num_groups), schema
    )

    ranked = assign_sequential_ids(
        materialized, "rank", [F.desc("row.length"), "row.doc_id", "row.piece"], first=0
    )
    drop_materialized(materialized)
    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("row.length") == F.col("length"))
        & (relative_rank >= 0)
        & (relative_rank < F.col("pieces"))
    )
    return ranked.join(F.broadcast(plan), join_condition).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces' token `ids` into one row per sequence: `sequence_id`, `length`, `offsets`, `ids`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def packing_manifest(
    documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Tokenize and pack documents, and return each piece's placement with an `ids_crc32` checksum instead of `ids`."""
    pieces = tokenize_pieces(documents, tokenizer_file or tokenizer_path(), capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packing manifest of the documents table for sequences of 2,048 tokens."""
    return packing_manifest(
        ensure_parallelism(read_table(spark, data_dir, "documents")), tokenizer_file
    )
