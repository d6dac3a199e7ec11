"""Joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cinderline.sources.scratch import materialize, get_materialized_size

HOT_KEY_ROWS_SETTING = "spark.cinderline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Only this many of the most frequent keys are salted; any other key accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096
_SAMPLED_ROWS_PER_SALT = 100
_BLOOM_FILTER_BLOCKS = 1 << 16

# Four times the default capacity. The larger broadcast is worthwhile when it keeps wide rows out of a shuffle.
LARGE_BLOOM_FILTER_BLOCKS = 1 << 18


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of `expr` in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"16 + coalesce(aggregate({expr}, 0L, (sum, item) -> sum + {_size_estimate_sql('item', data_type.elementType)}), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    return "8"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated in-memory size is within the session's broadcast threshold.

    Spark's own estimate uses the compressed file size and ignores row fan-out in the plan. Here the file size is only
    a shortcut: files above the threshold are rejected without a scan, and smaller ones are scanned without a shuffle.
    """
    threshold = _get_broadcast_threshold(table.sparkSession)
    disk_bytes = get_materialized_size(table)
    if (disk_bytes or 0) > threshold:
        return False
    row_structs = (table if disk_bytes is None else table.coalesce(1)).selectExpr(
        "struct(*) AS entry"
    )
    ((estimated_bytes,),) = row_structs.selectExpr(
        f"sum({_size_estimate_sql('entry', table.schema)})"
    ).collect()
    return (estimated_bytes or 0) <= threshold


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table fits, otherwise a sort-merge join. Assumes no hot keys."""
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def bloom_prefilter(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    size: int = _BLOOM_FILTER_BLOCKS,
) -> DataFrame:
    """Drop rows whose `keys` are definitely absent from a materialized `table`, without shuffling `rows`.

    Uses a split-block Bloom filter of at most `size` four-word blocks, regardless of the table's size; `size` must be a
    power of two. There are no false negatives, but a join is still needed to remove false positives. Above roughly 150
    keys per block, most rows pass the filter. Key types must match on both sides. With `how='left_anti'`, the rejected
    rows are returned instead.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    block_sql = f"{hash_sql} & {size - 1}"
    bit_masks = {
        f"_word{shift}": f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    }
    words = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    bloom_filter = table.groupBy(F.expr(f"{block_sql} AS _block")).agg(*words)
    all_bits_set = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"({block_sql}) = _block AND {all_bits_set}"),
        how,
    )


def selective_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int = _BLOOM_FILTER_BLOCKS,
) -> DataFrame:
    """Run an inner, semi or anti join to a materialized `table` that matches few of the `rows`. Assumes no hot keys.

    A small table is broadcast. Otherwise `bloom_prefilter`, with `size` blocks, keeps most unmatched rows out of the
    shuffle.
    """
    if fits_broadcast(table):
        return rows.join(table.hint("broadcast"), list(keys), how)
    joined = bloom_prefilter(rows, table, keys, size=size).join(
        table.hint("merge"), list(keys), how
    )
    return (
        joined.unionByName(bloom_prefilter(rows, table, keys, how, size))
        if how == "left_anti"
        else joined
    )


def _join_with_strategy(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases).hint(strategy), condition, how
    ).drop(*key_aliases.values())


def _find_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], counts: str | None
) -> DataFrame:
    """Return the keys with too many rows for one task, with the number of salts each needs in `_salts`.

    Key frequencies come from the table's `counts` column if given, and are otherwise estimated from a sample. They
    affect only partitioning, never the join result.
    """
    rows_per_salt = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if counts:
        salts_per_key = table.select(
            *keys, (F.col(counts) / rows_per_salt).alias("_salts")
        )
    else:
        sampled_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
        sample = rows.select(*keys).sample(sampled_per_salt / rows_per_salt, seed=0)
        salts_per_key = sample.groupBy(*keys).agg(
            (F.count("*") / sampled_per_salt).alias("_salts")
        )
    return (
        salts_per_key.filter(F.col("_salts") > 1)
        .withColumn("_salts", F.least(F.ceil("_salts"), F.lit(_MAX_SALTS)))
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, counts: str | None
) -> DataFrame:
    """Join with salting on hot keys only, replicating their `table` rows once per salt."""
    hot_keys = materialize(_find_hot_keys(rows, table, keys, counts))
    if hot_keys.isEmpty():
        return _join_with_strategy(rows, table, keys, how, "merge")
    num_salts = F.coalesce("_salts", F.lit(1))
    # Derive the salt from a hash of the row so that partitioning is deterministic across task retries.
    salted_rows = _join_with_strategy(
        rows, hot_keys, keys, "left", "broadcast"
    ).withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_table = _join_with_strategy(
        table, hot_keys, keys, "left", "broadcast"
    ).withColumn("_salt", all_salts)
    return _join_with_strategy(
        salted_rows.drop("_salts"),
        replicated_table.drop("_salts"),
        [*keys, "_salt"],
        how,
        "merge",
    ).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a materialized `table` with few rows per key, using null-safe equality.

    The table is broadcast if its measured size fits. Otherwise both sides are shuffled and hot keys are salted.
    Detecting hot keys takes an extra pass over `rows`; set `costly` to materialize them first if they are expensive to
    recompute. To skip that pass when the table has one row per key, set `counts` to the table column that holds each
    key's frequency in `rows`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or drops rows of its left side; it cannot be a {how} join"
        )
    if fits_broadcast(table):
        return _join_with_strategy(rows, table, keys, how, "broadcast")
    return _salted_join(materialize(rows) if costly else rows, table, keys, how, counts)


def join_latitude_band(
    facts: DataFrame,
    weather: DataFrame,
    agg_exprs: Mapping[str, Column],
    digits: int = 0,
    how: str = "inner",
) -> DataFrame:
    """Enrich each weather row with its `band` (latitude rounded to `digits`) and `agg_exprs` over that band's facts.

    Facts are pre-aggregated to one row per band to avoid a many-to-many join.
    """
    band = F.round("latitude", digits).alias("band")
    facts_by_band = facts.filter(F.col("latitude").isNotNull()).groupBy(band)
    band_stats = materialize(
        facts_by_band.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return lookup(weather.select("*", band), band_stats, ["band"], how)
