"""Helpers for building small test corpora. All text is synthetic: random syllables or a few simple sentences."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
SYLLABLES = {
    "aa": "ka to mi ra su ne ho yu ki sa".split(),
    "bb": "sch berg und ei lich keit ver ung ä ß".split(),
    "cc": "eau oi que ment é ou ç tion ai eux".split(),
}

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = "row page node host path rule score spans version origin component digest length start cut place".split()


def words(seed, count, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(seed, count, lang="aa"):
    return " ".join(words(seed, count, lang))


def arrow(table_name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(arrow(table_name, rows)).coalesce(2)


def add_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("theirs")))


def write_folder(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow(name, rows), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
