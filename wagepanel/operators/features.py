"""Feature scaling and categorical encoding, fitted on training data and applied as expressions."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepanel.codebook import CODE_PREDICTORS, NUMERIC_PREDICTORS, UNKNOWN
from wagepanel.functions.expressions import has_multiple_values, look_up
from wagepanel.operators.frames import (
    DUPLICATE_COUNT_COL,
    collect_bounded,
    deduplicate_with_counts,
    union_by_name,
    row_number_in_group,
)


@dataclass(frozen=True)
class Predictors:
    """A model's input columns: finite numeric values and low-cardinality categorical codes."""

    numeric: tuple[str, ...]
    codes: tuple[str, ...]


ALL_PREDICTORS = Predictors(NUMERIC_PREDICTORS, CODE_PREDICTORS)


@dataclass(frozen=True)
class Scale:
    """A column's mean and sample standard deviation, which is 0 for a constant column."""

    mean: float = 0.0
    deviation: float = 0.0

    @property
    def factor(self) -> float:
        """The reciprocal of the standard deviation, or 0 so that a constant column is ignored."""
        return 1 / self.deviation if self.deviation else 0.0

    def standardise(self, name: str) -> Column:
        """Return the column as a z-score."""
        return (
            (F.col(name) - self.mean) / self.deviation if self.deviation else F.lit(0.0)
        )

    def restore(self, z_score: float) -> float:
        """Convert a z-score back to the column's original units."""
        return float(self.mean + z_score * self.deviation)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's mean and standard deviation in a single pass."""
    stats_row = df.agg(
        *(
            F.when(
                has_multiple_values(name), F.struct(F.avg(name), F.stddev_samp(name))
            )
            for name in columns
        )
    ).first()
    return {name: Scale(*(moments or ())) for name, moments in zip(columns, stats_row)}


def fit_folded_scales(
    deduped_df: DataFrame, columns: Sequence[str]
) -> dict[str, Scale]:
    """Fit scales on deduplicated rows weighted by ``n_copias``.

    Uses two passes to keep the standard deviations numerically stable.
    """
    weight = F.col(DUPLICATE_COUNT_COL)
    means_row = deduped_df.agg(
        *(
            F.when(
                has_multiple_values(name), F.sum(weight * F.col(name)) / F.sum(weight)
            )
            for name in columns
        )
    ).first()
    means = {name: mean for name, mean in zip(columns, means_row) if mean is not None}
    n, *sums_of_squares = deduped_df.agg(
        F.sum(weight),
        *(F.sum(weight * (F.col(name) - mean) ** 2) for name, mean in means.items()),
    ).first()
    scales = dict.fromkeys(columns, Scale())
    for (name, mean), sum_of_squares in zip(means.items(), sums_of_squares):
        scales[name] = Scale(mean, math.sqrt(sum_of_squares / (n - 1)))
    return scales


@dataclass(frozen=True)
class Encoding:
    """Each categorical column's training levels, by descending frequency then lexicographically."""

    levels: Mapping[str, tuple[str, ...]]

    def index(self, name: str) -> Column:
        """Return each row's category index. Unseen codes share the index after the last level."""
        index_by_level = {level: i for i, level in enumerate(self.levels[name])}
        return look_up(name, index_by_level, default=len(index_by_level))

    def indicators(self) -> list[Column]:
        """One-hot encode each categorical column. Unseen codes are encoded as all zeros."""
        return [
            F.col(name).eqNullSafe(level).cast("double")
            for name, levels in self.levels.items()
            for level in levels
        ]


def fit_encoding(df: DataFrame, columns: Sequence[str]) -> Encoding:
    """Learn the levels of validated categorical columns in a single pass."""
    combination_counts = collect_bounded(
        deduplicate_with_counts(df, columns), "the table of code combinations"
    )
    frequencies = {name: Counter() for name in columns}
    for *codes, n in combination_counts:
        for name, code in zip(columns, codes):
            frequencies[name][code] += n
    return Encoding(
        {
            name: tuple(sorted(sorted(counts), key=counts.get, reverse=True))
            for name, counts in frequencies.items()
        }
    )


def build_category_index(
    samples: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each code's ``indice`` under the first sample's encoding and its count per sample.

    ``samples`` maps each sample's output count column name to its DataFrame.
    """
    train_count = F.col(next(iter(samples)))
    counts_df = (
        union_by_name(
            df.unpivot(F.lit(name).alias("sample"), columns, "variable", "codigo")
            for name, df in samples.items()
        )
        .groupBy("variable", "codigo")
        .agg(*(F.count_if(F.col("sample") == name).alias(name) for name in samples))
    )
    rank = row_number_in_group(["variable"], [train_count.desc(), "codigo"]) - 1
    num_levels = F.count_if(train_count > 0).over(Window.partitionBy("variable"))
    index = F.least(rank, num_levels).cast("int")
    return counts_df.select("variable", "codigo", index.alias("indice"), *samples)


def with_labels(df: DataFrame, labels: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Add ``<column>_etiqueta`` for each labelled column. Unlabelled codes map to ``UNKNOWN``."""
    return df.withColumns(
        {
            f"{name}_etiqueta": look_up(name, mapping, default=UNKNOWN)
            for name, mapping in labels.items()
        }
    )
