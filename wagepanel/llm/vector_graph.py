"""Build a flat proximity graph over one shard of unit vectors and run range searches on it.

Construction follows Vamana (Subramanya et al., 2019): robust pruning keeps a neighbour only if no
closer selected neighbour occludes it, so greedy search reaches any point in a few hops.
"""

import numpy as np
import pyarrow as pa

# Maximum number of vector components gathered per batch when scoring pairs.
_COMPONENTS_PER_BATCH = 2**18


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a matrix of L2-normalized rows."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_graph(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Return each point's out-neighbours, sorted by distance and padded with -1.

    Candidates are the point's nearest neighbours plus a few random points for long-range edges.
    """
    n = len(vectors)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    n_nearest = min(2 * degree, n - 1)
    nearest = np.argpartition(distances, n_nearest, axis=1)[:, : n_nearest + 1]
    random_points = np.random.default_rng(n).integers(n, size=(n, degree))
    return robust_prune(distances, np.hstack([nearest, random_points]), degree, alpha)


def robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly select the nearest candidate and prune those it occludes, for all points at once."""
    points = np.arange(len(candidates))
    order = np.argsort(distances[points[:, None], candidates], axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, axis=1)
    candidate_distances = distances[points[:, None], candidates]
    is_eligible = candidates != points[:, None]
    neighbours = np.full((len(points), degree), -1)
    for slot in range(degree):
        selected = candidates[points, is_eligible.argmax(axis=1)]
        neighbours[:, slot] = np.where(is_eligible.any(axis=1), selected, -1)
        is_eligible &= candidates != selected[:, None]
        is_eligible &= (
            alpha * distances[selected[:, None], candidates] >= candidate_distances
        )
    return neighbours


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    floor: float,
    beam: int,
) -> np.ndarray:
    """Return a mask of the points found for each query with cosine similarity >= ``floor``.

    Each search starts from the entry points in its row of ``entries``. Every iteration expands all
    in-range frontier points, plus the best frontier point if it is still within the beam. The beam
    holds all in-range points plus ``beam`` more, so it grows as matches are found and results are
    never truncated.
    """
    query_idx = np.arange(len(queries))
    scores = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    frontier = scores.copy()
    to_score = np.zeros(scores.shape, bool)
    to_score[query_idx[:, None], entries] = True
    while True:
        pairs = np.divmod(np.flatnonzero(to_score), len(vectors))
        scores[pairs] = frontier[pairs] = paired_cosine_similarity(
            queries, vectors, *pairs
        )
        best_idx = frontier.argmax(axis=1)
        best_score = frontier[query_idx, best_idx]
        beam_rank = np.count_nonzero(
            (scores > best_score[:, None]) & (scores < floor), axis=1
        )
        to_expand = frontier >= floor
        to_expand[query_idx, best_idx] = np.isfinite(best_score) & (beam_rank < beam)
        active = to_expand.any(axis=0)
        if not active.any():
            return scores >= floor
        frontier[to_expand] = -np.inf
        to_score = (to_expand[:, active].astype(np.float32) @ adjacency[active] > 0) & (
            scores == -np.inf
        )


def paired_cosine_similarity(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of unit vectors ``left[i]`` and ``right[j]``."""
    result = np.empty(len(i), left.dtype)
    batch_size = 1 + _COMPONENTS_PER_BATCH // left.shape[1]
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.einsum("ij,ij->i", left[i[batch]], right[j[batch]])
    return result
