"""Licence detection by hashing canonicalized text, loosely following the SPDX matching guidelines.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm.known_licences import known_licences
from cinderline.llm.tables import read_table, store
from cinderline.operators.joins import lookup

# Maps spelling variants found in licences, as word stems, to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Line prefixes ignored when matching: optional comment markers followed by a copyright statement or a list number.
_COMMENT_MARKS = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"(?:copyright\W{0,3}?(?:\(c\)|©|\d|[<\[{]y)|©|\(c\) *\d{4})[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_LINE_PREFIX = rf"\n{_COMMENT_MARKS}(?:{_COPYRIGHT}|{_LIST_NUMBER})"


def canonicalize_lines(text: Column) -> Column:
    """Reduce text to lowercase letters, digits and line breaks.

    Also strips copyright statements and list numbers, and normalizes spelling variants.
    """
    lines = F.replace(F.concat(F.lit("\n"), F.lower(text)), F.lit("\r"), F.lit("\n"))
    cleaned = F.replace(
        F.regexp_replace(lines, _LINE_PREFIX, "\n"), F.lit("&"), F.lit("and")
    )
    canonical = F.regexp_replace(
        F.replace(cleaned, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]+", ""
    )
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return canonical


def _to_single_line(canonical: Column) -> Column:
    """Join canonical text into a single line.

    "All rights reserved" is treated as part of the copyright statement and removed, unless there is no other text.
    """
    joined = F.replace(canonical, F.lit("\n"))
    return F.coalesce(
        F.nullif(F.replace(joined, F.lit("allrightsreserved")), F.lit("")), joined
    )


def _digest(canonical: Column) -> Column:
    return F.md5(canonical).alias("digest")


def scan_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full `text`, and each complete line, against a catalogue of (`licence`, `text`) entries.

    Returns one row per `doc_id` with the sorted `licences`, the first of them as `licence` (null if none),
    `is_licence_text` (whether the full document matches, which takes precedence over line matches) and `n_notices`
    (the number of line matches). Null or empty text matches nothing. Rows with the same ID, including null, are
    aggregated together. Other columns, and catalogue entries containing a null, are ignored.
    """
    canonical = F.col("canonical")
    entries = catalogue.select(
        "licence", canonicalize_lines(F.col("text")).alias("canonical")
    ).dropna()
    digests = store(
        entries.filter(_to_single_line(canonical) != "")
        .select(_digest(_to_single_line(canonical)), "licence")
        .distinct()
    )

    texts = documents.select(
        "doc_id", canonicalize_lines(F.coalesce("text", F.lit(""))).alias("canonical")
    )
    candidates = texts.select(
        "doc_id",
        F.posexplode(
            F.array_prepend(F.split(canonical, "\n"), _to_single_line(canonical))
        ),
    )
    hashed = candidates.select(
        "doc_id", (F.col("pos") == 0).alias("entire"), _digest(F.col("col"))
    )
    is_match = F.col("licence").isNotNull()
    full_matches = F.collect_set(F.when(F.col("entire"), F.col("licence")))
    licences = F.array_sort(
        F.when(F.size(full_matches) > 0, full_matches).otherwise(
            F.collect_set("licence")
        )
    )
    return (
        lookup(hashed, digests, ["digest"], "left", costly=True)
        .filter(is_match | F.col("entire"))
        .groupBy("doc_id")
        .agg(
            F.get(licences, 0).alias("licence"),
            licences.alias("licences"),
            (F.size(full_matches) > 0).alias("is_licence_text"),
            F.count_if(~F.col("entire")).alias("n_notices"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document using the built-in catalogue."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), known_licences(spark)
    )
