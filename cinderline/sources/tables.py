"""Schemas and readers for the six input tables, plus helpers for small local DataFrames and SQL queries."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinderline.schemas import FILE_SCHEMA

INPUT_SCHEMAS = {
    "observations": f"src_pos bigint, delivery_id bigint, received_at timestamp, {FILE_SCHEMA}",
    "observation_lines": "src_pos bigint, file_id bigint, line string",
    "observation_fixes": f"fix_id bigint, src_pos bigint, issued_at timestamp, fix_kind string, {FILE_SCHEMA}",
    "locations": "location_id bigint, regiao string, lat double, lon double",
    "weather_responses": (
        "response_id bigint, location_id bigint, requested_at timestamp, logged_at timestamp, "
        "http_status int, error string, body string"
    ),
    "weather_files": "file_id bigint, written_at timestamp, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder `<data_dir>/<name>.parquet`. The explicit schema avoids inference from the footers."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of documents, repartitioning it if it has too few partitions for the available cores.

    Text compresses well, so a table that is too small to split can still be slow to parse.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_query(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query with `tables` exposed as named CTEs, without replacing or leaking temporary views."""
    if not tables:
        return spark.sql(statement)
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table_{index}}})"
        for index, name in enumerate(tables)
    )
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    df_by_placeholder = {
        f"table_{index}": df for index, df in enumerate(tables.values())
    }
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **df_by_placeholder)
