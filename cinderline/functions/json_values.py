"""Typed accessors for parsed JSON (Spark's VARIANT) that avoid type coercion, such as the string "12" to a number."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_member(value: Column, path: str) -> Column:
    """Return the JSON value at `path`: SQL null if it is missing, or a variant null for an explicit `null`."""
    return F.try_variant_get(value, path, "variant")


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_string(value: Column) -> Column:
    """Return the value as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_json_object(value: Column) -> Column:
    """Check that the value is a JSON object. The result is false for SQL null."""
    return value.try_cast("map<string,variant>").isNotNull()
