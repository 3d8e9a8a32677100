"""K-means segmentation of workers: cluster assignment, Lloyd's algorithm and silhouette scores.

Spark ML supports neither custom initial centroids nor duplicate counts in a silhouette, so these
are implemented as aggregations. Each processes any number of named segmentations in a single
pass. Distances are Euclidean, with each feature scaled by its standard deviation.
"""

import math
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field, replace
from itertools import chain, cycle
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.errors import MissingTableError
from wagepanel.operators.features import Scale, fit_folded_scales
from wagepanel.operators.frames import (
    DUPLICATE_COUNT_COL,
    collect_bounded,
    deduplicate_with_counts,
    create_local_df,
)
from wagepanel.storage import checkpoint_to_storage, is_complete, write_table

Point = tuple[float, ...]
Name = TypeVar("Name", bound=Hashable)

_MODEL_SCHEMA = (
    "segmento int, orden int, variable string, centro double, media double, std double"
)


@dataclass(frozen=True)
class ClusterStats:
    """A cluster's row count, mean and sum of squared distances to its centroid."""

    n: int
    mean: Point
    cost: float


@dataclass(frozen=True)
class Segmentation:
    """Unscaled centroids by segment ID and, once computed, the stats of each non-empty cluster."""

    features: tuple[str, ...]
    centres: Mapping[int, Point]
    members: Mapping[int, ClusterStats] = field(default_factory=dict)

    @property
    def n(self) -> int:
        """The total row count across all segments."""
        return sum(stats.n for stats in self.members.values())

    @property
    def cost(self) -> float:
        """The sum of squared distances from all rows to their centroids."""
        return math.fsum(stats.cost for stats in self.members.values())

    def recentred(self) -> "Segmentation":
        """Return a copy with centroids set to the cluster means; empty clusters keep theirs."""
        means = {segment: stats.mean for segment, stats in self.members.items()}
        return Segmentation(self.features, {**self.centres, **means})

    def standardised(self, scales: Mapping[str, Scale]) -> list[list[float]]:
        """Return the centroids as z-scores, ordered by segment ID."""
        feature_scales = [scales[name] for name in self.features]
        return [
            [
                (value - scale.mean) * scale.factor
                for value, scale in zip(centroid, feature_scales)
            ]
            for _, centroid in sorted(self.centres.items())
        ]

    def squared_distance(
        self, first: Point, second: Point, scales: Mapping[str, Scale]
    ) -> float:
        """Return the scaled squared distance between two points in this feature space."""
        coordinates = zip(self.features, first, second)
        return sum(((a - b) * scales[name].factor) ** 2 for name, a, b in coordinates)

    def spread(self, segment: int, scales: Mapping[str, Scale]) -> float:
        """Return a segment's variance: the mean squared distance of its rows from their mean."""
        stats = self.members[segment]
        return max(stats.cost / stats.n - self._squared_offset(segment, scales), 0.0)

    def is_settled(self, tolerance: float, scales: Mapping[str, Scale]) -> bool:
        """Check convergence: whether every centroid is within ``tolerance`` of its cluster mean."""
        return all(
            self._squared_offset(s, scales) <= tolerance**2 for s in self.members
        )

    def _squared_offset(self, segment: int, scales: Mapping[str, Scale]) -> float:
        return self.squared_distance(
            self.centres[segment], self.members[segment].mean, scales
        )


@dataclass(frozen=True)
class SegmentModel:
    """A segmentation and the feature scales it was fitted with, enough to assign new rows."""

    segmentation: Segmentation
    scales: Mapping[str, Scale]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one row per segment and feature, overwriting any existing model."""
        records = [
            (segment, position, name, centroid[position], *astuple(self.scales[name]))
            for segment, centroid in self.segmentation.centres.items()
            for position, name in enumerate(self.segmentation.features)
        ]
        write_table(create_local_df(spark, records, _MODEL_SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load the model that ``save`` wrote to ``path``."""
        if not is_complete(spark, path):
            raise MissingTableError(f"{path} holds no saved segmentation")
        centroids, scales = {}, {}
        for row in sorted(
            collect_bounded(spark.read.schema(_MODEL_SCHEMA).parquet(path), path)
        ):
            centroids[row.segmento] = (*centroids.get(row.segmento, ()), row.centro)
            scales[row.variable] = Scale(row.media, row.std)
        return cls(Segmentation(tuple(scales), centroids), scales)


@dataclass(frozen=True)
class WeightedPoints:
    """The ``count`` distinct feature vectors of ``n`` rows, with duplicate counts and scales."""

    folded: DataFrame
    count: int
    n: int
    scales: Mapping[str, Scale]

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names."""
        return tuple(self.scales)


@contextmanager
def distinct_points(
    rows: DataFrame, features: Sequence[str]
) -> Iterator[WeightedPoints]:
    """Deduplicate rows with no missing features into weighted points, cached for repeated passes.

    Age, tenure and hours have low cardinality, so iterations scan far fewer points than there are
    rows. The cache is backed by a checkpoint, so losing an executor never forces a source reread.
    """
    # fillna changes no values, but marks the columns non-nullable so distances skip null checks.
    complete_df = rows.select(*features).dropna().fillna(0.0)
    points_df = checkpoint_to_storage(
        deduplicate_with_counts(complete_df, features)
    ).persist()
    try:
        count, n = points_df.agg(F.count("*"), F.sum(DUPLICATE_COUNT_COL)).first()
        yield WeightedPoints(
            points_df, count, n or 0, fit_folded_scales(points_df, features)
        )
    finally:
        points_df.unpersist()


def assign(
    rows: DataFrame,
    segmentations: Mapping[str, Segmentation],
    scales: Mapping[str, Scale],
) -> DataFrame:
    """Return each row once per ``esquema`` with its nearest ``segmento`` and ``squared_distance``.

    Ties go to the lowest segment ID. If there are no centroids, each row appears once, with nulls.
    """
    non_empty = _drop_empty_segmentations(segmentations)
    if not non_empty:
        null_exprs = (
            "string(NULL) esquema",
            "int(NULL) segmento",
            "double(NULL) squared_distance",
        )
        return rows.selectExpr("*", *null_exprs)
    name_col = F.lit(list(non_empty))[F.col("variant")].alias("esquema")
    assigned_df = _locate(rows, list(non_empty.values()), scales)
    return assigned_df.select(*rows.columns, name_col, "segmento", "squared_distance")


def compute_cluster_stats(
    points: WeightedPoints, segmentations: Mapping[Name, Segmentation]
) -> dict[Name, Segmentation]:
    """Return the segmentations with cluster stats. One aggregation yields one row per centroid."""
    non_empty = _drop_empty_segmentations(segmentations)
    if not non_empty:
        return dict(segmentations)
    means_sql = ", ".join(
        f"{_weighted_mean_sql(name)} AS {name}" for name in points.scales
    )
    stats_df = (
        _locate(points.folded, list(non_empty.values()), points.scales)
        .groupBy("variant", "segmento")
        .agg(
            F.sum(DUPLICATE_COUNT_COL),
            F.expr(f"struct({means_sql})"),
            F.expr(f"sum({DUPLICATE_COUNT_COL} * squared_distance)"),
        )
    )
    names = list(non_empty)
    stats = {name: {} for name in segmentations}
    for variant, segment, n, mean, cost in stats_df.collect():
        name = names[variant]
        cluster_mean = tuple(mean[feature] for feature in non_empty[name].features)
        stats[name][segment] = ClusterStats(n, cluster_mean, cost)
    return {
        name: replace(seg, members=stats[name]) for name, seg in segmentations.items()
    }


def run_lloyd(
    points: WeightedPoints,
    initial: Mapping[Name, Segmentation],
    max_iter: int,
    tolerance: float = 0.0,
) -> dict[Name, Segmentation]:
    """Alternate assignment and centroid updates; return each segmentation's last assignment.

    A segmentation has converged and stops once no centroid would move further than ``tolerance``.
    Call ``recentred()`` on the result to apply the final centroid update.
    """
    results, active = {}, initial
    for _ in range(max_iter):
        with_stats = compute_cluster_stats(points, active)
        results.update(with_stats)
        active = {
            name: seg.recentred()
            for name, seg in with_stats.items()
            if not seg.is_settled(tolerance, points.scales)
        }
    return results


def compute_silhouette_scores(
    points: WeightedPoints, segmentations: Mapping[Name, Segmentation]
) -> dict[Name, float | None]:
    """Compute each segmentation's exact mean silhouette score using squared distance.

    Cluster stats must already be computed. The score is None with fewer than two non-empty
    segments. A row's mean squared distance to a segment is its squared distance to the segment's
    mean plus the segment's variance, so no pairwise distances are needed.
    """
    scores = dict.fromkeys(segmentations)
    names = [name for name, seg in segmentations.items() if len(seg.members) > 1]
    if not names:
        return scores
    scorable = [segmentations[name] for name in names]
    scales = points.scales
    slots = _slots(scorable)
    stats_maps_sql = ", ".join(
        _segment_stats_map_sql(seg, slots, scales) for seg in scorable
    )
    intra_dist, *inter_dists = (
        f"{_squared_distance_sql(f'mean_{i}', scales)} + spread_{i}" for i in slots
    )
    scores_df = (
        _locate(points.folded, scorable, scales)
        .select(
            "variant",
            "segmento",
            DUPLICATE_COUNT_COL,
            *scales,
            *(f"weight_{name}" for name in scales),
        )
        .selectExpr("*", f"inline(array(array({stats_maps_sql})[variant][segmento]))")
        .selectExpr(
            "variant",
            DUPLICATE_COUNT_COL,
            # A row's distance to itself is 0, so it only needs excluding from the denominator.
            f"try_divide(({intra_dist}) * size, size - 1) AS a",
            f"least({', '.join(inter_dists)}, double('inf')) AS b",
        )
        .groupBy("variant")
        .agg(
            F.expr(_weighted_mean_sql("coalesce(try_divide(b - a, greatest(a, b)), 0)"))
        )
    )
    return scores | {names[variant]: score for variant, score in scores_df.collect()}


def _locate(
    rows: DataFrame, segmentations: Sequence[Segmentation], scales: Mapping[str, Scale]
) -> DataFrame:
    """Return each row once per ``variant`` (segmentation index) with its nearest centroid.

    The centroids are passed as columns of one constant array, not as literals in the expressions.
    Spark then generates the same code in every iteration and compiles it only once.
    """
    slots = _slots(segmentations)
    variants_sql = ", ".join(
        _struct_sql({"variant": variant, **_centre_constants(seg, slots, scales)})
        for variant, seg in enumerate(segmentations)
    )
    distance_exprs = [
        f"{_squared_distance_sql(f'centre_{i}', scales)} AS to_centre_{i}"
        for i in slots
    ]
    min_distance_sql = "least(" + ", ".join(f"to_centre_{i}" for i in slots) + ")"
    when_clauses = " ".join(f"WHEN to_centre_{i} THEN segment_{i}" for i in slots)
    return (
        rows.selectExpr("*", f"inline(array({variants_sql}))")
        .selectExpr("*", *distance_exprs)
        .selectExpr("*", f"{min_distance_sql} AS squared_distance")
        .selectExpr("*", f"CASE squared_distance {when_clauses} END AS segmento")
    )


def _centre_constants(
    segmentation: Segmentation, slots: range, scales: Mapping[str, Scale]
) -> dict[str, float]:
    """Return the feature weights, plus a segment ID and centroid for each slot.

    Unused slots are padded by repeating the first centroids, which cannot change the minimum.
    """
    weights = [scales[name].factor ** 2 for name in segmentation.features]
    constants = _named_coordinates("weight", segmentation.features, weights, scales)
    for i, (segment, centroid) in zip(
        slots, cycle(sorted(segmentation.centres.items()))
    ):
        constants[f"segment_{i}"] = segment
        constants |= _named_coordinates(
            f"centre_{i}", segmentation.features, centroid, scales
        )
    return constants


def _segment_stats_map_sql(
    segmentation: Segmentation, slots: range, scales: Mapping[str, Scale]
) -> str:
    """Build a SQL map from each segment to its size and all means and spreads (its own first)."""
    entries = []
    for current_segment, stats in segmentation.members.items():
        constants = {"size": float(stats.n)}
        others = cycle(
            segment for segment in segmentation.members if segment != current_segment
        )
        for i, segment in zip(slots, chain([current_segment], others)):
            constants[f"spread_{i}"] = segmentation.spread(segment, scales)
            mean = segmentation.members[segment].mean
            constants |= _named_coordinates(
                f"mean_{i}", segmentation.features, mean, scales
            )
        entries.append(f"{current_segment}, {_struct_sql(constants)}")
    return f"map({', '.join(entries)})"


def _named_coordinates(
    prefix: str,
    features: Sequence[str],
    values: Sequence[float],
    all_features: Iterable[str],
) -> dict[str, float]:
    """Map each prefixed feature name to its value, or to 0 if it is not in ``features``."""
    value_by_feature = dict(zip(features, values))
    return {
        f"{prefix}_{name}": float(value_by_feature.get(name, 0))
        for name in all_features
    }


def _drop_empty_segmentations(
    segmentations: Mapping[Name, Segmentation],
) -> dict[Name, Segmentation]:
    return {name: seg for name, seg in segmentations.items() if seg.centres}


def _slots(segmentations: Sequence[Segmentation]) -> range:
    """Return one slot per centroid of the largest segmentation; ``least`` requires two or more."""
    return range(max(2, *(len(seg.centres) for seg in segmentations)))


def _squared_distance_sql(prefix: str, features: Iterable[str]) -> str:
    diffs = {name: f"({name} - {prefix}_{name})" for name in features}
    return " + ".join(
        f"weight_{name} * {diff} * {diff}" for name, diff in diffs.items()
    )


def _weighted_mean_sql(expr: str) -> str:
    return f"sum({DUPLICATE_COUNT_COL} * {expr}) / sum({DUPLICATE_COUNT_COL})"


def _struct_sql(constants: Mapping[str, float]) -> str:
    def to_literal(number: float) -> str:
        return str(number) if isinstance(number, int) else f"{number!r}D"

    return (
        "struct("
        + ", ".join(f"{to_literal(v)} AS {name}" for name, v in constants.items())
        + ")"
    )
