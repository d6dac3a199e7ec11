"""Parse JSON responses from the weather API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.functions.json_values import is_json_object, json_member, json_number
from cinderline.operators.columns import compute_once
from cinderline.schemas import (
    FALLBACK_SOURCE,
    LIVE_SOURCE,
    WEATHER_API_FIELDS,
    WEATHER_MEASURES,
)

# JSON path of the parsed document within the variant column added by `parse_json_document`.
DOCUMENT_PATH = "$[0]"


def parse_json_document(df: DataFrame, json_text: Column, output_col: str) -> DataFrame:
    """Add a variant column with the parsed JSON at `DOCUMENT_PATH`, or null unless the text is exactly one JSON value.

    Duplicate keys resolve to the last value. Spark only supports this through a session setting, which this function
    enables. Spark also ignores trailing content after the first value, so the text is wrapped in an array with its
    checksum, and is accepted only if the checksum parses as the second element.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(json_text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    checksum_matches = F.try_variant_get("_pair", "$[1]", "bigint") == checksum
    return compute_once(
        compute_once(df, _pair=wrapped),
        **{output_col: F.when(checksum_matches, F.col("_pair"))},
    ).drop("_pair")


def call_failed() -> Column:
    """Return true if the API call has an error, a missing or non-200 status, or a null body."""
    return (
        F.col("error").isNotNull()
        | ~F.col("http_status").eqNullSafe(200)
        | F.col("body").isNull()
    )


def is_valid_reading() -> Column:
    """Return true if the parsed response's `outcome` is 'ok'."""
    return F.col("outcome") == "ok"


def parse_weather(responses: DataFrame) -> DataFrame:
    """Add `outcome` and the four weather measures to each response, based on `http_status`, `error` and `body`.

    The outcome is 'failed' if the call failed, 'malformed' if the body or its `current` field is not a JSON object or a
    measure is neither a number nor null, 'incomplete' if a field is missing, and 'ok' otherwise. Measures are populated
    only for 'ok' rows, where a JSON null affects only the corresponding measure.
    """

    def get_field(path: str) -> Column:
        return json_member(F.col("_document"), DOCUMENT_PATH + path)

    json_fields = {
        f"_{name}_json": get_field(f".current.{key}")
        for name, key in WEATHER_API_FIELDS.items()
    }
    numeric_fields = {
        f"_{name}": json_number(F.col(f"_{name}_json")) for name in WEATHER_MEASURES
    }
    has_all_fields = F.expr(
        " AND ".join(f"{field} IS NOT NULL" for field in json_fields)
    )
    has_valid_types = F.expr(
        " AND ".join(
            f"({field} IS NOT NULL OR is_variant_null({field}_json))"
            for field in numeric_fields
        )
    )
    outcome = (
        F.when(call_failed(), "failed")
        .when(has_all_fields, F.when(has_valid_types, "ok").otherwise("malformed"))
        .when(
            is_json_object(F.coalesce(get_field(".current"), get_field(""))),
            "incomplete",
        )
        .otherwise("malformed")
    )
    return (
        parse_json_document(
            responses, F.when(~call_failed(), F.col("body")), "_document"
        )
        .transform(compute_once, **json_fields)
        .transform(compute_once, **numeric_fields)
        .transform(compute_once, outcome=outcome)
        .select(
            *responses.columns,
            "outcome",
            *(
                F.when(is_valid_reading(), F.col(field)).alias(name)
                for name, field in zip(WEATHER_MEASURES, numeric_fields)
            ),
        )
    )


def apply_fallback(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Add the source column `fonte`. Rows without a valid reading are kept and marked as fallback.

    With `strict`, a malformed response fails the job, since it suggests that the API has changed.
    """
    source = F.when(is_valid_reading(), LIVE_SOURCE)
    if strict:
        source = source.when(
            F.col("outcome") == "malformed",
            F.raise_error("a weather answer is malformed"),
        )
    return parsed.withColumn("fonte", source.otherwise(FALLBACK_SOURCE))
