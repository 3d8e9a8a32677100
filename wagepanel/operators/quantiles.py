"""Exact quantiles and running totals for groups that are too large for a single task.

Spark's exact percentile holds a group's values in one executor's memory, and a window sorts a
group in one task. Here rows are first counted per distinct value, which removes the skew from
repeated salaries. The counts are evenly range-partitioned, and a prefix sum over the partition
totals gives each partition's offset, so that all partitions can be ranked in parallel.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wagepanel.operators.joins import broadcast_if_small, join_null_safe
from wagepanel.storage import checkpoint_to_storage

# Relative tolerance for comparing sums of fractional weights, so that an exact tie is not
# decided by the order of summation.
_WEIGHT_TOLERANCE = 1e-12

# Histogram bin width on a logarithmic scale. Fewer than 100,000 bins cover all doubles.
_BAND_WIDTH = 1 / 64


class ColumnSummary(NamedTuple):
    """A column's row count, mean and exact percentiles. Mean and percentiles are None if empty."""

    n: int
    mean: float | None
    quantiles: Mapping[int, float | None]


def approx_quantiles(
    value_col: str, percentiles: Iterable[int], rank_error: float
) -> Column:
    """Aggregate to an array of approximate quantiles, each within ``rank_error * n`` ranks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return F.percentile_approx(value_col, probabilities, int(2 / rank_error))


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return each group's distinct values with their row count ``n`` and any extra aggregates."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"), *aggs)


def counts_near_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Iterable[int],
    *aggs: Column,
) -> DataFrame:
    """Return compacted ``value_counts`` that preserve the totals and the given ``percentiles``.

    The first pass counts rows per narrow bin. The second counts distinct values only in bins that
    contain a quantile; every other bin is collapsed to its minimum. Values must not be null.
    """
    bin_id = F.signum(value_col) * F.floor(F.log1p(F.abs(value_col)) / _BAND_WIDTH)
    binned_df = df.withColumn("band", bin_id)
    keys = [*group_cols, "band"]
    bins_df = binned_df.groupBy(*keys).agg(
        F.min(value_col).alias(value_col), F.count("*").alias("n"), *aggs
    )
    window = Window.partitionBy(*group_cols)
    cumulative = F.sum("n").over(window.orderBy("band"))
    total = F.sum("n").over(window)
    contains_quantile = (
        (total * p).between((cumulative - F.col("n")) * 100, cumulative * 100)
        for p in percentiles
    )
    bins_df = checkpoint_to_storage(
        bins_df.withColumn("wanted", reduce(or_, contains_quantile))
    )
    candidates_df = join_null_safe(
        binned_df, broadcast_if_small(bins_df.filter("wanted").select(*keys)), keys
    )
    other_bins_df = bins_df.filter("NOT wanted").drop("band", "wanted")
    return value_counts(candidates_df, group_cols, value_col, *aggs).unionByName(
        other_bins_df
    )


class Ranking:
    """Materialised ``value_counts``, range-partitioned by group and value.

    ``counts`` holds them with their partition id in ``slice``. Spark samples the range boundaries,
    so a checkpoint keeps them stable across the steps that depend on them.
    """

    def __init__(self, counts: DataFrame, group_cols: Sequence[str], value_col: str):
        self._groups, self._value = group_cols, value_col
        partitioned_df = counts.repartitionByRange(*group_cols, value_col)
        self.counts = checkpoint_to_storage(
            partitioned_df.withColumn("slice", F.spark_partition_id())
        )

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], value_col: str, *aggs: Column
    ) -> "Ranking":
        """Rank a column within each group; ``aggs`` are extra aggregates per distinct value."""
        return cls(
            value_counts(df, group_cols, value_col, *aggs), group_cols, value_col
        )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Ranking":
        """Rank each column globally, after unpivoting to ``variable`` and ``valor``."""
        return cls.of(
            df.unpivot([], list(columns), "variable", "valor"), ["variable"], "valor"
        )

    def quantiles(
        self,
        percentiles: Mapping[str, int],
        totals: Mapping[str, Column] | None = None,
        weight: str = "n",
    ) -> DataFrame:
        """Return, per group, the smallest value whose cumulative weight reaches each percentile.

        With row counts as weights this is the value at rank ``ceil(p * n / 100)``. Values must not
        be null. The result has one row per group: the summed ``weight``, the sum of each
        expression in ``totals``, and one column for each entry of ``percentiles``. Only the few
        partitions that contain a quantile are sorted.
        """
        sum_exprs = {weight: F.col(weight), **(totals or {})}
        is_integral = isinstance(self.counts.schema[weight].dataType, IntegralType)
        tolerance_factor = 1 if is_integral else 1 - _WEIGHT_TOLERANCE
        total = F.col(f"total_{weight}")

        def reaches_percentile(prefix: str, percentile: int) -> Column:
            return (
                F.col(f"{prefix}_{weight}") * 100
                >= total * percentile * tolerance_factor
            )

        def contains_percentile(percentile: int) -> Column:
            starts_at_or_below = F.col(f"before_{weight}") * 100 <= total * percentile
            return starts_at_or_below & reaches_percentile("through", percentile)

        offsets_df = self._offsets(sum_exprs).filter(
            reduce(or_, map(contains_percentile, percentiles.values()))
        )
        return (
            self._accumulate(offsets_df, [weight])
            .groupBy(*self._groups)
            .agg(
                *(F.max(f"total_{name}").alias(name) for name in sum_exprs),
                *(
                    F.min(
                        F.when(reaches_percentile("running", p), F.col(self._value))
                    ).alias(name)
                    for name, p in percentiles.items()
                ),
            )
        )

    def running_totals(self, weights: Sequence[str]) -> DataFrame:
        """Return ``counts`` with inclusive ``running_<weight>`` and ``total_<weight>`` sums."""
        return self._accumulate(
            self._offsets({name: F.col(name) for name in weights}), weights
        )

    def _offsets(self, sum_exprs: Mapping[str, Column]) -> DataFrame:
        """Compute exclusive and inclusive prefix sums per group and partition, and group totals."""
        window = Window.partitionBy(*self._groups).orderBy("slice")
        frames = {
            "before": window.rowsBetween(Window.unboundedPreceding, -1),
            "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
            "total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        partition_totals_df = self.counts.groupBy(*self._groups, "slice").agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
        )
        return partition_totals_df.select(
            *self._groups,
            "slice",
            *(
                F.coalesce(F.sum(name).over(frame), F.lit(0)).alias(f"{prefix}_{name}")
                for name in sum_exprs
                for prefix, frame in frames.items()
            ),
        )

    def _accumulate(self, offsets_df: DataFrame, weights: Sequence[str]) -> DataFrame:
        """Compute running totals in each partition of ``offsets_df``, starting from its offset."""
        keys = [*self._groups, "slice"]
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(self._value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return join_null_safe(
            self.counts, broadcast_if_small(offsets_df), keys
        ).withColumns(
            {
                f"running_{w}": F.col(f"before_{w}") + F.sum(w).over(running_window)
                for w in weights
            }
        )


def compute_global_quantiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int]
) -> ColumnSummary:
    """Collect the exact quantiles of a whole column to the driver, for use as cut points."""
    named_percentiles = {f"p{percentile}": percentile for percentile in percentiles}
    totals = {"suma": F.col("n") * F.col("valor")}
    row = (
        Ranking.of_columns(df, [value_col]).quantiles(named_percentiles, totals).first()
    )
    if row is None:
        return ColumnSummary(0, None, dict.fromkeys(percentiles))
    return ColumnSummary(
        row.n, row.suma / row.n, {p: row[name] for name, p in named_percentiles.items()}
    )
