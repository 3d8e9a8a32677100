"""Skew-aware joins for data in which one key, or the null key, holds a large share of the rows."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from wagepanel.storage import checkpoint_to_storage

# A hot key is split into salt buckets of about this many rows, up to MAX_SALT_BUCKETS buckets.
ROWS_PER_SALT_BUCKET = 5_000
MAX_SALT_BUCKETS = 20_000

# Only the most frequent keys are salted, which bounds the hot-key broadcast. Every other key
# holds under 1/MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Lookups up to this size per shuffle partition use a shuffle hash join, which avoids a sort.
_HASHED_BYTES_PER_PARTITION = 32 * 1024**2

# Fixed size of the Bloom filter bitmap: 8 MB, stored in at most a million 64-bit words.
_BITMAP_BITS = 2**26


class _MaterialisedFrame(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated uncompressed size in bytes."""

    rows: DataFrame
    n: int
    size: int


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each key as ``n_filas``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_filas"))


def is_hot_key() -> Column:
    """Return whether a key's row count, ``n_filas``, exceeds one salt bucket."""
    return F.col("n_filas") > ROWS_PER_SALT_BUCKET


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and add a broadcast hint if they fit within the broadcast threshold.

    Adaptive query execution would only detect this after shuffling the other side of the join.
    """
    rows, _, size_bytes = _materialise_with_stats(rows)
    return (
        F.broadcast(rows)
        if size_bytes <= _broadcast_threshold(rows.sparkSession)
        else rows
    )


def join_skew_aware(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: bool = False,
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup_df``, which has one row per key and may grow with the data.

    The lookup is materialised and its size estimated. If it fits within the session's broadcast
    threshold, ``rows`` is not shuffled. Otherwise the join is salted, and semi and anti joins are
    prefiltered with a Bloom filter. Set ``counted`` if the lookup already lists every hot key with
    its ``n_filas``, to avoid counting the rows again.

    ``how`` is "inner", "left", "left_semi" or "left_anti". The join keys must have the same types
    on both sides, and null matches null.
    """
    lookup = _materialise_with_stats(lookup_df)
    if lookup.size <= _broadcast_threshold(rows.sparkSession):
        return join_null_safe(rows, F.broadcast(lookup.rows), keys, how)
    if how in ("inner", "left") or lookup.n > _BITMAP_BITS / 2:
        return _salted_join(rows, lookup, keys, how, counted)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup.rows, keys)
    joined_df = _salted_join(candidates_df, lookup, keys, how, counted)
    return joined_df if how == "left_semi" else joined_df.unionByName(unmatched_df)


def _salted_join(
    rows: DataFrame,
    lookup: _MaterialisedFrame,
    keys: Sequence[str],
    how: str,
    counted: bool,
) -> DataFrame:
    """Join with hot keys salted, replicating only their lookup rows to each salt bucket.

    Adaptive skew join handling is no substitute: Spark skips it whenever a later step could reuse
    the join's partitioning. The choice of hot keys affects partition balance, never the result.
    """
    num_buckets = F.least(
        F.ceil(F.col("n_filas") / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys_df = F.broadcast(
        (lookup.rows if counted else count_rows_per_key(rows, keys))
        .filter(is_hot_key())
        .orderBy(F.desc("n_filas"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_buckets.alias("slices"))
    )
    # The partition id spreads out duplicate rows and, unlike rand(), is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "slices")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    salted_df = join_null_safe(rows, hot_keys_df, keys, "left").select(
        *rows.columns, F.coalesce(salt, F.lit(0)).alias("slice")
    )
    replicated_df = join_null_safe(lookup.rows, hot_keys_df, keys, "left").select(
        *lookup.rows.columns, exploded_salts.alias("slice")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if lookup.size <= num_partitions * _HASHED_BYTES_PER_PARTITION:
        replicated_df = replicated_df.hint("shuffle_hash")
    return join_null_safe(salted_df, replicated_df, [*keys, "slice"], how).drop("slice")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them.

    The broadcast Bloom filter has a fixed size. A very large lookup saturates it, in which case
    every row is returned as a possible match.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(_BITMAP_BITS))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(mask) != 0)
    return rows.join(bitmap_df, is_set, "left_semi"), rows.join(
        bitmap_df, is_set, "left_anti"
    )


def _materialise_with_stats(rows: DataFrame) -> _MaterialisedFrame:
    """Checkpoint, count and size ``rows``: 8 bytes per row and field, plus variable-length data."""
    rows = checkpoint_to_storage(rows)
    variable_bytes = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | BooleanType | TimestampType)
    )
    fixed_bytes = F.lit(8 * (1 + len(rows.columns)))
    row_count, size_bytes = rows.agg(
        F.count("*"), F.sum(sum(variable_bytes, fixed_bytes))
    ).first()
    return _MaterialisedFrame(rows, row_count, size_bytes or 0)


def _broadcast_threshold(spark: SparkSession) -> int:
    """Parse the session's broadcast threshold, such as '10MB', into bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
