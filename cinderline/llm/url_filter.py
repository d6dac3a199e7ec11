"""URL allowlist and blocklist filtering, using a sort-merge range join so that both sides can be arbitrarily large.

The join key is the host with its labels reversed, followed by "#" and the path. A rule matches exactly the keys that
have its key as a prefix. These form an interval in sort order, and any two intervals are either nested or disjoint.
Each URL generates one probe per parent domain whose depth matches that of some rule's host.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm.tables import read_table, store
from cinderline.operators.joins import lookup
from cinderline.session import get_parallelism
from cinderline.sources.scratch import drop_materialized
from cinderline.sources.tables import create_local_df

RULE_SCHEMA = "verdict string, host string, path string"
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PARTITIONS_PER_TASK = 8
_SAMPLES_PER_PARTITION = 4
_BOUNDARY_BYTES = 200


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the lowercased `host` and the `path` after the first "://". Both are empty if it is absent."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _reversed_host_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _build_sort_key(labels: Column, *suffix_columns: str) -> Column:
    return (
        F.concat_ws("#", F.array_join(labels, "."), *suffix_columns)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Drop rules that can never match, deduplicate the rest, and compute each rule's sort `key` and host `depth`."""
    valid_rules = rules.filter(
        F.col("verdict").isNotNull()
        & ~F.col("host").rlike("[/?#]")
        & ~F.col("path").rlike("[?#]")
    )
    deduped = valid_rules.groupBy(
        _lower_ascii(F.col("host")).alias("host"), "path"
    ).agg(F.max("verdict").alias("verdict"))
    rule_name = F.concat("host", "path")
    depth = F.size(_reversed_host_labels()).alias("depth")
    rule_struct = F.struct(
        F.length(rule_name).alias("length"), depth, rule_name.alias("rule"), "verdict"
    )
    return deduped.select(
        _build_sort_key(_reversed_host_labels(), "path"),
        depth,
        rule_struct.alias("ruling"),
    )


def _sample_range_boundaries(probes: DataFrame, rules: DataFrame) -> list[bytes]:
    """Sample boundary keys that split both sides into balanced ranges. They affect partitioning, not results."""
    keys = (
        probes.select("key")
        .union(rules.select("key"))
        .select(F.substring("key", 1, _BOUNDARY_BYTES))
    )
    sample_size = (
        get_parallelism(probes.sparkSession)
        * _PARTITIONS_PER_TASK
        * _SAMPLES_PER_PARTITION
    )
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0).take(
        2 * sample_size
    )
    return sorted({bytes(key) for (key,) in sample})[::_SAMPLES_PER_PARTITION]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match probes to rules in key order, keeping a stack of open rule intervals with the innermost on top."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        matches = []
        for key, rule in zip(
            batch["key"].to_pylist(), batch["ruling"].to_pylist(), strict=True
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            matches.append(stack[-1][1] if stack and rule is None else None)
            if rule is not None:
                stack.append((key, rule))
        matched_rules = pa.array(matches, batch["ruling"].type)
        yield batch.select(["host", "path"]).append_column(
            "ruling", matched_rules
        ).filter(matched_rules.is_valid())


def _range_join(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each probe to its longest-prefix rule. Rules are replicated to every range their interval overlaps."""
    boundaries = _sample_range_boundaries(probes, rules)

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    spans = rules.withColumns(
        {
            "first": get_range_id("key"),
            "last": get_range_id(F.concat("key", F.lit(b"\xff"))),
        }
    )
    replicated_rules = spans.select(
        "key", "ruling", F.explode(F.sequence("first", "last")).alias("range")
    )
    combined = probes.withColumn("range", get_range_id("key")).unionByName(
        replicated_rules, allowMissingColumns=True
    )
    sorted_rows = combined.repartition("range").sortWithinPartitions("range", "key")
    return sorted_rows.mapInArrow(
        _sweep, combined.select("host", "path", "ruling").schema
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host`, `path`, best-matching `rule` and `verdict` for each `url`.

    `rules` has the columns `verdict`, `host` and `path`. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence, then the deeper host, then "block" over "allow". If
    no rule matches, as with a null or malformed URL, `rule` is null and the verdict is `default`. Rules containing a
    null are ignored. All rows of `pages` are preserved, and existing columns with the four output names are replaced.
    """
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        parse_url_parts(F.col("url"))
    )
    urls = store(parsed_pages.select("host", "path").distinct())
    intervals = store(_build_rule_intervals(rules))
    depths = F.lit(intervals.agg(F.collect_set("depth")).first()[0]).cast("array<int>")
    domains = urls.withColumn("depth", F.explode(depths)).filter(
        F.col("depth") <= F.size(_reversed_host_labels())
    )
    # Append the host to the key to avoid skew when many probes share a parent domain and path.
    probes = domains.select(
        _build_sort_key(F.slice(_reversed_host_labels(), 1, "depth"), "path", "host"),
        "host",
        "path",
    )

    best_matches = (
        _range_join(probes, intervals)
        .groupBy("host", "path")
        .agg(F.max("ruling").alias("ruling"))
    )
    verdicts = store(
        best_matches.select("host", "path", "ruling.rule", "ruling.verdict")
    )
    drop_materialized(urls, intervals)
    joined = lookup(
        parsed_pages.select("host", "path", F.struct("*").alias("page")),
        verdicts,
        ["host", "path"],
        "left",
    )
    return joined.select(
        "page.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL under the default rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_local_df(spark, DEFAULT_RULES, RULE_SCHEMA)
    ).drop("url")
