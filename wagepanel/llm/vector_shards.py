"""Partition vectors into overlapping clusters that each fit in one task, even under heavy skew."""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepanel.llm.columns import explode_slice_ids
from wagepanel.llm.vector_graph import to_unit_vectors
from wagepanel.operators.frames import union_by_name
from wagepanel.storage import staged

_MIN_CHILDREN, _MAX_CHILDREN = 4, 128
_LLOYD_ITERATIONS = 6
_ROWS_PER_TASK = 4096

# Breaks ties so parallel vectors are distributed evenly. Far below any real cosine difference.
_JITTER = 1e-12


def assign_overlapping_shards(
    points_df: DataFrame, max_size: int, sample_size: int
) -> DataFrame:
    """Return one row per point and assigned ``shard``; exactly one per point is marked ``home``.

    ``points_df`` needs a ``space`` column and a ``vector`` that is unique within its space. Shards
    never span spaces. Cells with more than ``max_size`` points are split recursively by k-means,
    fitted on about ``sample_size`` points. Whenever a point's home cell is split, the point is also
    replicated to the second-nearest child, so neighbours across a boundary can still be compared.
    """
    assigned_df = points_df.withColumns({"shard": F.col("space"), "home": F.lit(True)})
    shard_dfs = []
    for level in count():
        sizes_df = assigned_df.groupBy("shard").agg(F.count("*").alias("size"))
        oversized_df = staged(sizes_df.filter(F.col("size") > max_size))
        if oversized_df.isEmpty():
            return union_by_name([*shard_dfs, assigned_df])
        shard_dfs.append(assigned_df.join(oversized_df, "shard", "left_anti"))
        cells_df = assigned_df.join(oversized_df, "shard")
        hash_bucket = F.pmod(F.xxhash64(F.lit(level), "vector"), "size")
        grouped_samples = cells_df.filter(hash_bucket < sample_size).groupBy("shard")
        fitted_df = grouped_samples.applyInArrow(
            lambda sample: _fit_cell_split(max_size, sample),
            "shard string, size long, planes array<double>",
        )
        num_slices = F.ceil(F.col("size") / _ROWS_PER_TASK)
        planes_df = staged(fitted_df).withColumn("slice", explode_slice_ids(num_slices))
        sliced_df = cells_df.withColumn("slice", F.floor(hash_bucket / _ROWS_PER_TASK))
        cogrouped = sliced_df.groupBy("shard", "slice").cogroup(
            planes_df.groupBy("shard", "slice")
        )
        assigned_df = staged(
            cogrouped.applyInArrow(_assign_to_child_cells, sliced_df.schema).select(
                assigned_df.columns
            )
        )


def _fit_cell_split(max_size: int, sample: pa.Table) -> pa.Table:
    """Fit k-means on a cell's sample and return its mean, followed by each child's direction.

    Clustering directions from the mean splits dense and sparse cells equally evenly.
    """
    size = sample["size"][0].as_py()
    vectors = np.unique(to_unit_vectors(sample["vector"]), axis=0)
    mean = vectors.mean(axis=0)
    directions = _normalise(vectors - mean)
    k = min(max(ceil(3 * size / max_size), _MIN_CHILDREN), _MAX_CHILDREN)
    centroids = directions[
        np.resize(np.random.default_rng(size).permutation(len(vectors)), k)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        membership = (directions @ centroids.T).argmax(axis=1) == np.arange(k)[:, None]
        centroids = _normalise(centroids + membership @ directions)
    planes = np.vstack([mean, centroids]).ravel()
    return pa.table({"shard": sample["shard"][:1], "size": [size], "planes": [planes]})


def _assign_to_child_cells(rows: pa.Table, fitted: pa.Table) -> pa.Table:
    if not len(rows) or not len(fitted):
        return rows
    vectors = to_unit_vectors(rows["vector"])
    planes = fitted["planes"][0].values.to_numpy().reshape(-1, vectors.shape[1])
    scores = (vectors - planes[0]) @ planes[1:].T
    scores += _JITTER * np.random.default_rng(len(rows)).random(scores.shape)
    nearest = np.argsort(-scores, axis=1)
    is_home = rows["home"].to_numpy()
    source_indices = np.r_[np.arange(len(rows)), np.flatnonzero(is_home)]
    parent_shard = rows["shard"][0].as_py()
    child_shards = pa.array(
        [f"{parent_shard}/{child}" for child in range(len(planes) - 1)]
    )
    updated_columns = {
        "shard": child_shards.take(np.r_[nearest[:, 0], nearest[is_home, 1]]),
        "home": np.r_[is_home, np.zeros(is_home.sum(), bool)],
    }
    return pa.table(
        {name: rows[name].take(source_indices) for name in rows.column_names}
        | updated_columns
    )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
