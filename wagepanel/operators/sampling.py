"""Deterministic samples and splits that depend only on the data and seed, never on partitioning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepanel.codebook import PERSON_KEY, PREDICTORS, SALARY, SEED
from wagepanel.functions.expressions import hashed_uniform
from wagepanel.operators.copies import COPY_INDEX_COL, number_duplicates
from wagepanel.operators.frames import DUPLICATE_COUNT_COL, deduplicate_with_counts
from wagepanel.storage import staged

VALIDATION_SHARE = 0.2

# Rows are paired within random buckets of about this size, small enough to sort in one task.
_ROWS_PER_CIRCLE = 100_000


class DataSplit(NamedTuple):
    """The training set and the held-out validation set used to compare models."""

    training: DataFrame
    validation: DataFrame


def with_split_label(
    rows: DataFrame, keep: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Select the key, salary, predictors and ``keep``, and add ``lado``: train or validation.

    Duplicates are assigned independently, so even a large group of identical rows is split 80/20.
    """
    columns = list(dict.fromkeys([*PERSON_KEY, SALARY, *PREDICTORS, *keep]))
    is_validation = hashed_uniform([*columns, COPY_INDEX_COL], seed) < VALIDATION_SHARE
    split_label = F.when(is_validation, "validation").otherwise("train")
    return number_duplicates(rows, columns).select(*columns, split_label.alias("lado"))


def split_train_validation(rows: DataFrame, keep: Sequence[str] = ()) -> DataSplit:
    """Build the train/validation split shared by all model families, in one pass over ``rows``."""
    labelled_df = staged(with_split_label(rows, keep))
    return DataSplit(
        labelled_df.filter("lado = 'train'"), labelled_df.filter("lado = 'validation'")
    )


def with_random_partner(
    rows: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Select ``columns`` and add those of a randomly paired row as the struct ``partner``.

    Rows are hashed into buckets, randomly ordered, and paired with the next row, wrapping around.
    Each row is a partner exactly once, which gives a permutation without a global sort.
    """
    numbered_df = staged(number_duplicates(rows, columns))
    num_buckets = 1 + numbered_df.count() // _ROWS_PER_CIRCLE
    random_key = hashed_uniform([*columns, COPY_INDEX_COL], seed)
    window = Window.partitionBy(F.floor(random_key * num_buckets)).orderBy(
        random_key, *columns
    )
    row_struct = F.struct(*columns)
    partner = F.coalesce(
        F.lead(row_struct).over(window), F.first(row_struct).over(window)
    )
    return numbered_df.select(*columns, partner.alias("partner"))


def sample_deterministically(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets an exponentially distributed arrival time, and the earliest are selected. Hashing
    alone would select all duplicates of a row or none, so rows are deduplicated and their copies
    get successive arrival times: with ``m`` copies left, the next interarrival time has rate ``m``.
    Only the earliest ``size`` distinct rows can be selected, so only those are exploded again.
    """
    columns = rows.columns
    duplicate_count = F.col(DUPLICATE_COUNT_COL)
    copy_index = F.col("copy")
    interarrival = -F.log(hashed_uniform([*columns, "copy"], seed)) / (
        duplicate_count - copy_index
    )
    candidates_df = (
        deduplicate_with_counts(rows, columns)
        .withColumn("copy", F.lit(0).cast("bigint"))
        .orderBy(interarrival, *columns)
        .limit(size)
    )
    return (
        candidates_df.repartition(*columns)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(copy_index, F.least(duplicate_count, F.lit(size)) - 1)
            ),
        )
        .withColumn(
            "arrival",
            F.sum(interarrival).over(Window.partitionBy(*columns).orderBy(copy_index)),
        )
        .orderBy("arrival", *columns)
        .limit(size)
        .select(*columns)
    )
