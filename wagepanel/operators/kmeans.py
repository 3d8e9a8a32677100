"""K-means for several values of k, at little more than the cost of one fit.

Random initialisation often converges to a poor local optimum, which distorts comparisons across k.
Spark ML therefore first over-clusters the points into many small clusters. Merging these by Ward's
criterion gives good initial centres for every k without another scan, and Lloyd's algorithm then
refines all of the models in shared passes over the data.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from wagepanel.codebook import SEED
from wagepanel.operators.copies import (
    choose_partition_count,
    repartition_deterministically,
)
from wagepanel.operators.features import Scale
from wagepanel.operators.frames import DUPLICATE_COUNT_COL
from wagepanel.operators.segments import (
    Point,
    WeightedPoints,
    Segmentation,
    assign,
    compute_cluster_stats,
    run_lloyd,
)
from wagepanel.storage import checkpoint_to_storage

# Iteration stops early once no centre moves more than TOLERANCE standard deviations.
MAX_ITERATIONS = 20
TOLERANCE = 0.01

_INIT_CLUSTERS = 20
_INIT_ITERATIONS = 3

# Each pass launches one task per partition, with an overhead equivalent to about this many points.
_PARTITION_OVERHEAD = 10_000

# A point within this squared distance of a centre differs from it only by floating-point error.
_SAME_POINT_TOLERANCE = 1e-18


def fit_kmeans(
    points: WeightedPoints, k_values: Sequence[int], seed: int = SEED
) -> dict[int, Segmentation]:
    """Fit k-means for each of ``k_values`` and compute the cluster sizes.

    No cluster is empty, and a model has fewer than k only if there are too few distinct points.
    """
    if not points.count:
        return {k: Segmentation(points.features, {}) for k in k_values}
    initial_clusters = _fit_initial_clusters(
        points, max(_INIT_CLUSTERS, 4 * max(k_values)), seed
    )
    initial_clusters = compute_cluster_stats(points, {"fine": initial_clusters})["fine"]
    initial_models = {k: _merged(initial_clusters, k, points.scales) for k in k_values}
    models = run_lloyd(points, initial_models, MAX_ITERATIONS, TOLERANCE)
    return {k: _add_missing_clusters(points, models[k], k) for k in k_values}


def _fit_initial_clusters(points: WeightedPoints, k: int, seed: int) -> Segmentation:
    """Run a short Spark ML fit on z-scores, weighting distinct points by their duplicate count."""
    features = points.features
    scales = points.scales.values()
    num_partitions = choose_partition_count(points.count, _PARTITION_OVERHEAD)
    partitioned_df = repartition_deterministically(
        points.folded, features, num_partitions
    )
    z_scores = F.array(*map(Scale.standardise, scales, features))
    vectors_df = checkpoint_to_storage(
        partitioned_df.select(
            array_to_vector(z_scores).alias("features"), DUPLICATE_COUNT_COL
        )
    )
    # The block solver, which Spark ML would choose by default, fails on a single point.
    estimator = KMeans(
        k=k,
        seed=seed,
        maxIter=_INIT_ITERATIONS,
        weightCol=DUPLICATE_COUNT_COL,
        solver="row",
    )
    model = estimator.fit(vectors_df)
    centres = [
        tuple(map(Scale.restore, scales, centre)) for centre in model.clusterCenters()
    ]
    return _number_centres(features, centres)


def _merged(
    clusters: Segmentation, k: int, scales: Mapping[str, Scale]
) -> Segmentation:
    """Repeatedly merge the pair of clusters with the lowest Ward cost until only k remain."""
    sizes = {stats.mean: stats.n for stats in clusters.members.values()}

    def compute_ward_cost(pair: tuple[Point, Point]) -> float:
        m, n = (sizes[mean] for mean in pair)
        return m * n / (m + n) * clusters.squared_distance(*pair, scales)

    while len(sizes) > k:
        first, second = min(combinations(sorted(sizes), 2), key=compute_ward_cost)
        m, n = sizes.pop(first), sizes.pop(second)
        sizes[tuple((m * a + n * b) / (m + n) for a, b in zip(first, second))] = m + n
    return _number_centres(clusters.features, sizes)


def _add_missing_clusters(
    points: WeightedPoints, model: Segmentation, k: int
) -> Segmentation:
    """Seed new clusters at the farthest points until k are non-empty or every point is a centre.

    Spark ML returns too few clusters when a few outliers dominate its initialisation sampling.
    """
    for _ in range(k):
        if len(model.members) == k:
            break
        assigned_df = assign(points.folded, {"fit": model}, points.scales)
        farthest = assigned_df.orderBy(
            F.desc("squared_distance"), *model.features
        ).first()
        centres = [model.centres[cluster_id] for cluster_id in model.members]
        if farthest.squared_distance > _SAME_POINT_TOLERANCE:
            centres.append(tuple(farthest[name] for name in model.features))
        elif len(centres) == len(model.centres):
            break
        initial_models = {"fit": _number_centres(model.features, centres)}
        model = run_lloyd(points, initial_models, MAX_ITERATIONS, TOLERANCE)["fit"]
    return model


def _number_centres(
    features: tuple[str, ...], centres: Iterable[Point]
) -> Segmentation:
    """Build a segmentation with the centres sorted in ascending order and numbered from 0."""
    return Segmentation(features, dict(enumerate(sorted(centres))))
