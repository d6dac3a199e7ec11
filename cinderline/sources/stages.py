"""CSV and JSON readers and writers that round-trip staging datasets losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cinderline.functions.csv_text import missing_to_null, to_number

# Spark's defaults trim whitespace and use backslash and NUL as escape characters, all of which alter values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's defaults silently drop extra fields and guess where a malformed quoted value ends.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
ROWS_PER_CSV_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files with headers. Nulls are written as empty fields and empty strings as `""`."""
    df.write.mode(mode).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE
    ).csv(path, lineSep="\n")


def _cast_strict(column: Column, field: StructField) -> Column:
    """Cast a string column to the field's declared type, failing the job on invalid values."""
    if field.dataType == StringType():
        return column.alias(field.name)
    if field.dataType == DoubleType():
        parsed = F.when(column == "NaN", float("nan")).otherwise(to_number(column))
    else:
        parsed = column.try_cast(field.dataType)
    error_message = F.concat(
        F.lit(f"{field.name} holds text that is no {field.dataType.typeName()}: "),
        column,
    )
    return F.when(
        column.isNotNull(), F.coalesce(parsed, F.raise_error(error_message))
    ).alias(field.name)


def _require_paired_quotes(spark: SparkSession, path: str) -> None:
    quote_count = F.sum(
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    )
    quote_counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(quote_count.alias("quotes"))
    )
    if malformed_file := quote_counts_df.filter("quotes % 2 = 1").first():
        raise ValueError(f"{malformed_file.file_path} has a quote that is never closed")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    missing_tokens: bool = True,
    line_ending: str | None = "\n",
) -> DataFrame:
    """Read CSV files with a common header, matching columns to `schema` by name.

    Parsing is strict: a missing column, a wrong field count, an unclosed quote or a malformed number such as `3d`
    fails the job. To quarantine malformed records instead, see `cinderline.sources.deliveries`.

    If `missing_tokens` is true, empty strings and tokens such as `NA` become null; otherwise values are unchanged.
    If `line_ending` is None, it is auto-detected per file, which also normalizes line breaks inside fields.
    """
    # Spark reads both an empty field and `""` as null unless `nullValue` is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, nullValue=uuid.uuid4().hex
    )
    raw_df = reader.csv(path, lineSep=line_ending, multiLine=True, enforceSchema=False)
    struct = StructType.fromDDL(schema)
    if missing_columns := [name for name in struct.names if name not in raw_df.columns]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    # An unclosed quote consumes the rest of the file. Parsing or casting catches it, except in a final string column.
    if missing_tokens and not any(
        f.name == raw_df.columns[-1] and f.dataType != StringType() for f in struct
    ):
        _require_paired_quotes(spark, path)
    if missing_tokens:
        # Use a separate projection: the cast references each column several times and would repeat the token check.
        raw_df = raw_df.select(
            *(missing_to_null(raw_df[name]).alias(name) for name in struct.names)
        )
    return raw_df.select(*(_cast_strict(raw_df[field.name], field) for field in struct))


def write_json(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write JSON Lines, preserving null fields and microsecond timestamp precision."""
    df.write.mode(mode).options(**_JSON_OPTIONS).partitionBy(*partition_by).json(path)


def read_json(
    spark: SparkSession, path: str, schema: str | StructType, arrays: bool = False
) -> DataFrame:
    """Read JSON with an explicit schema: one record per line, or one array per file if `arrays` is true."""
    return (
        spark.read.schema(schema).options(multiLine=arrays, mode="FAILFAST").json(path)
    )
