"""Expand deduplicated rows back into individual rows, giving each duplicate a distinct index.

Identical rows share a content hash. Hashing the content with the copy index gives each row its
own random draw, which stays deterministic across partitionings and retries. Large groups of
duplicates are expanded in slices that are distributed across tasks.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepanel.operators.frames import (
    DUPLICATE_COUNT_COL,
    collect_bounded,
    deduplicate_with_counts,
    create_local_df,
)

# Column holding a row's zero-based index among its duplicates.
COPY_INDEX_COL = "copia"

COPIES_PER_SLICE = 1_000

_MAX_ROWS_PER_PARTITION = 2_000_000


def number_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's ``columns`` and ``copia`` index. Only large groups are shuffled twice."""
    slices_df = _split_into_slices(deduplicate_with_counts(df, columns))
    is_large = F.col(DUPLICATE_COUNT_COL) > COPIES_PER_SLICE
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = slices_df.filter(is_large).repartition(
        num_partitions, *columns, "first"
    )
    return _explode_slices(slices_df.filter(~is_large).union(repartitioned_df), columns)


def expand_and_range_partition(
    deduped_df: DataFrame, columns: Sequence[str], key: Column, overhead_rows: int
) -> DataFrame:
    """Expand ``deduped_df`` into individual rows, partitioned and sorted by content alone.

    ``choose_partition_count`` sets the number of partitions, which hold balanced ranges of ``key``,
    a low-cardinality integer. Rows with a skewed key span as many partitions as they fill.
    """
    keyed_df = deduped_df.withColumn("key", key)
    key_counts = sorted(
        collect_bounded(
            keyed_df.groupBy("key").agg(F.sum(DUPLICATE_COUNT_COL)),
            "the table of ranges",
        )
    )
    *starts, row_count = accumulate((size for _, size in key_counts), initial=0)
    range_rows = [(*row, start) for row, start in zip(key_counts, starts)]
    ranges_df = create_local_df(
        deduped_df.sparkSession, range_rows, "key bigint, size bigint, start bigint"
    )
    num_partitions = choose_partition_count(row_count, overhead_rows)
    position = F.col("start") + F.pmod(F.xxhash64(*columns, "first"), F.col("size"))
    partitioned_df = (
        _split_into_slices(keyed_df)
        .join(F.broadcast(ranges_df), "key")
        .select(
            *columns,
            DUPLICATE_COUNT_COL,
            "first",
            (position * num_partitions / row_count).cast("int").alias("part"),
        )
        .repartitionById(num_partitions, "part")
        .sortWithinPartitions(*columns)
    )
    return _explode_slices(partitioned_df, columns).drop(COPY_INDEX_COL)


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort by a unique key, for estimators that sample by row position."""
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def choose_partition_count(row_count: int, overhead_rows: int) -> int:
    """Choose a partition count, given that each adds the cost of ``overhead_rows`` rows per pass.

    The result is a power of two, like most core counts, to avoid a single trailing task.
    """
    ideal = max(
        math.sqrt(row_count / overhead_rows), row_count / _MAX_ROWS_PER_PARTITION, 1
    )
    return 2 ** round(math.log2(ideal))


def _split_into_slices(deduped_df: DataFrame) -> DataFrame:
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col(DUPLICATE_COUNT_COL) - 1, F.lit(COPIES_PER_SLICE)
    )
    return deduped_df.withColumn("first", F.explode(starts))


def _explode_slices(slices_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    last_index = (
        F.least(F.col("first") + COPIES_PER_SLICE, F.col(DUPLICATE_COUNT_COL)) - 1
    )
    return slices_df.select(
        *columns, F.explode(F.sequence("first", last_index)).alias(COPY_INDEX_COL)
    )
