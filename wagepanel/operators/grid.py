"""Bin predictors and assign rows with the same combination of bins to the same grid cell.

Trees split on numeric thresholds or category equality, so rows in a cell are indistinguishable to
them. The number of cells depends on the bins, not on the number of rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wagepanel.errors import InputError
from wagepanel.operators.features import Predictors
from wagepanel.operators.quantiles import Ranking

# Spark ML's default for trees.
MAX_BINS = 32

# Bin edges are chosen from this many evenly spaced quantiles of the full dataset.
_QUANTILE_RESOLUTION = 10_000


@dataclass(frozen=True)
class BinningGrid:
    """Ascending bin edges for numeric predictors and training levels for categorical predictors.

    Each bin of each predictor has a *slot*, which also identifies a split condition: the value is
    in this bin or a higher one (numeric), or equals this level (categorical). Bin 0 holds the
    lowest values or the unseen codes, and its condition is always false.
    """

    cuts: Mapping[str, Sequence[float]]
    levels: Mapping[str, Sequence[str]]

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per predictor, with numeric predictors first."""
        return tuple(
            len(values) + 1 for values in (*self.cuts.values(), *self.levels.values())
        )

    @property
    def slots(self) -> list[slice]:
        """The slot range of each predictor."""
        return [
            slice(*bounds) for bounds in pairwise(accumulate(self.shape, initial=0))
        ]

    @property
    def features(self) -> np.ndarray:
        """The index of each slot's numeric or one-hot feature, or -1 for unseen codes."""
        features = [
            i
            for i, num_bins in enumerate(self.shape[: len(self.cuts)])
            for _ in range(num_bins)
        ]
        offsets = accumulate(map(len, self.levels.values()), initial=len(self.cuts))
        for start, end in pairwise(offsets):
            features += [-1, *range(start, end)]
        return np.array(features)

    def cell(self) -> Column:
        """Return each row's cell ID. Cells with the same categorical codes have contiguous IDs."""
        bin_indices = [_bin_index(name, edges) for name, edges in self.cuts.items()]
        for name, levels in self.levels.items():
            known_levels = F.lit(list(levels)).cast("array<string>")
            bin_indices.append(
                F.coalesce(
                    F.array_position(known_levels, F.col(name).cast("string")), F.lit(0)
                )
            )
        cell_id = F.lit(0).cast("bigint")
        for num_bins, bin_index in reversed(list(zip(self.shape, bin_indices))):
            cell_id = cell_id * num_bins + bin_index
        return cell_id

    def bins(self, cell_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Decode cell IDs into one array of bin indices per predictor."""
        return tuple(
            map(np.ascontiguousarray, np.unravel_index(cell_ids, self.shape, order="F"))
        )

    def answers_about(
        self, predictor_index: int, bin_indices: np.ndarray
    ) -> np.ndarray:
        """Evaluate one predictor's split conditions (rows) for each bin index (columns)."""
        num_bins = self.shape[predictor_index]
        split_bins = np.arange(num_bins, dtype=np.min_scalar_type(num_bins))[:, None]
        compare = np.greater_equal if predictor_index < len(self.cuts) else np.equal
        split_results = compare(bin_indices.astype(split_bins.dtype), split_bins)
        split_results[0] = False
        return split_results

    def answers(self, bin_indices: Sequence[np.ndarray]) -> np.ndarray:
        """Evaluate every slot's split condition (rows) for each cell's bin indices (columns)."""
        return np.vstack(
            [
                self.answers_about(*indexed_bins)
                for indexed_bins in enumerate(bin_indices)
            ]
        )


def fit_binning_grid(df: DataFrame, predictors: Predictors) -> BinningGrid:
    """Fit roughly equal-frequency numeric bins and collect categorical levels from all rows."""
    bin_edges, levels = {}, {}
    if predictors.numeric:
        rank = F.floor(
            (F.col("running_n") - F.col("n") / 2)
            * _QUANTILE_RESOLUTION
            / F.col("total_n")
        )
        numeric_df = df.select(
            *(F.col(name).cast("double") for name in predictors.numeric)
        )
        buckets = (
            Ranking.of_columns(numeric_df, predictors.numeric)
            .running_totals(["n"])
            .filter(F.col("valor").isNotNull())
            .groupBy("variable", rank)
            .agg(
                F.min("valor").alias("low"),
                F.max("valor").alias("high"),
                F.sum("n").alias("n"),
            )
            .collect()
        )
        for name in predictors.numeric:
            bin_edges[name] = _compute_bin_edges(
                sorted(bucket for bucket in buckets if bucket.variable == name)
            )
    if predictors.codes:
        # collect_set has no codegen support, so deduplicate first to keep its input small.
        distinct_codes_df = df.select(
            *(F.col(name).cast("string") for name in predictors.codes)
        ).distinct()
        levels_df = distinct_codes_df.agg(*map(F.collect_set, predictors.codes))
        levels = dict(zip(predictors.codes, map(sorted, levels_df.first())))
    grid = BinningGrid(bin_edges, levels)
    if math.prod(grid.shape) >= 2**63:
        raise InputError(
            "the predictors have too many combinations of bins to be numbered"
        )
    return grid


def fail_if_missing(name: str, value: Column) -> Column:
    """Return an expression that yields ``value``, or raises if column ``name`` is null or NaN."""
    is_missing = F.col(name).isNull() | F.isnan(name)
    return F.when(is_missing, F.raise_error(f"a row has no {name}")).otherwise(value)


def _compute_bin_edges(buckets: Sequence[Row]) -> list[float]:
    """Choose bin edges from the midpoints between ascending quantile buckets.

    Uses every midpoint if the buckets fit in ``MAX_BINS``, otherwise those that best approximate
    equal-frequency bins.
    """
    rows_per_bin = sum(bucket.n for bucket in buckets) / MAX_BINS
    edges, cumulative_count = [], 0
    for bucket, next_bucket in pairwise(buckets):
        cumulative_count += bucket.n
        if len(
            buckets
        ) <= MAX_BINS or cumulative_count + next_bucket.n / 2 > rows_per_bin * (
            len(edges) + 1
        ):
            edges.append((bucket.high + next_bucket.low) / 2)
    return edges


def _bin_index(name: str, edges: Sequence[float]) -> Column:
    """Return a numeric column's bin index using binary search.

    One comparison per edge would generate code too large for the JVM to compile. Each step
    references the previous one twice, but Spark evaluates it once as long as it is not inside a
    conditional branch.
    """
    value = fail_if_missing(name, F.col(name).cast("double"))
    num_bits = max(len(edges), MAX_BINS - 1).bit_length()
    padded_edges = F.lit(
        np.pad(
            np.array(edges, float),
            (0, 2**num_bits - len(edges)),
            constant_values=np.inf,
        )
    )
    index = F.lit(0)
    for bit in reversed(range(num_bits)):
        is_above = value > F.get(padded_edges, index.bitwiseOR(2**bit - 1))
        index = index.bitwiseOR(F.shiftleft(is_above.cast("int"), bit))
    return index
