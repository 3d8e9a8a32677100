"""Cluster near-duplicate embeddings using range search on a robust-pruned proximity graph.

1. Deduplicate identical vectors into points and partition the points into overlapping shards.
2. Build a graph per shard, then merge each point's adjacency lists across its shards.
3. Query each point against each of its shards, starting from the medoid and from the point itself.
   Verify the candidates in double precision.
4. When a match has close neighbours in another shard, route the query there too, so that clusters
   larger than a shard are still found in full. Count each link only in its target's home shard to
   avoid double counting. Tasks return counts and spanning forests instead of pairs.
5. Estimate recall by comparing a sample of points against all points.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagepanel.functions.expressions import null_aware_hash
from wagepanel.llm.batches import flatten_list_array, list_array, lengths_to_offsets
from wagepanel.llm.columns import explode_slice_ids
from wagepanel.llm.components import connected_components, with_component
from wagepanel.llm.vector_graph import (
    build_graph,
    paired_cosine_similarity,
    range_search,
    to_unit_vectors,
)
from wagepanel.llm.vector_shards import assign_overlapping_shards
from wagepanel.operators.frames import union_by_name
from wagepanel.storage import staged

_SEARCH_BATCH_SIZE = 64

# One row per query with matches, plus one row with a null point per spanning forest edge.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "point": pa.int64(),
        "n_points": pa.int64(),
        "n_rows": pa.int64(),
        "first_id": pa.int64(),
        "linked_id": pa.int64(),
        "onward": pa.list_(pa.struct({"shard": pa.string(), "entry": pa.int64()})),
    }
)


class LowRecallError(RuntimeError):
    """Estimated recall is below the minimum. Increase the shard size or beam width to improve it."""


@dataclass(frozen=True)
class GraphSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    The search also traverses points up to ``slack`` below the threshold. ``degree`` and ``alpha``
    control pruning, and ``beam`` is the search beam width. ``fit_sample`` is the approximate sample
    size for fitting a cell's clusters, and ``audit_sample`` for estimating recall. Every point is
    indexed and searched regardless of sampling.
    """

    threshold: float = 0.98
    slack: float = 0.01
    shard_size: int = 1024
    degree: int = 16
    alpha: float = 1.2
    beam: int = 6
    fit_sample: int = 4096
    audit_sample: int = 2000
    min_recall: float = 0.9


def group_similar_vectors(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Rows are compared only if they have the same vector dimension and, unless ``label_col`` is None,
    the same label. ``n_links`` is the number of other directly linked rows. ``component_id`` is the
    smallest key in the connected component, and the row with that key is marked ``kept``. Raises
    ``LowRecallError`` if the estimated recall is too low.

    A row is kept with no links if its key or label is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Duplicate rows link to each other, and rows with
    the same key belong to the same component. Other columns are ignored.
    """
    keyed_df = df.select(
        F.col(key_col).cast("long").alias("vec_id"),
        F.col(vector_col).alias("vector"),
        _blocking_key(key_col, vector_col, label_col).alias("space"),
    )
    digest = F.struct(*(null_aware_hash(["space", "vector"], seed) for seed in (0, 1)))
    valid_df = keyed_df.where(F.col("space").isNotNull()).withColumn("digest", digest)
    points = staged(
        valid_df.groupBy("digest", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    results = _search_all_shards(points.drop("digest"), settings)
    totals = results.groupBy("point").agg(
        *(F.sum(c).alias(c) for c in ("n_points", "n_rows"))
    )
    link_counts = staged(
        points.drop("space", "vector").join(totals, "point", "left").fillna(0)
    )
    recall = _estimate_recall(points, link_counts, settings)
    if recall < settings.min_recall:
        raise LowRecallError(f"the search found only {recall:.1%} of the audited links")

    n_links = (F.col("n_rows") + F.col("copies") - 1).alias("n_links")
    linked_df = staged(
        valid_df.join(link_counts, "digest").select("vec_id", "first_id", n_links)
    )
    components = connected_components(
        results.select("first_id", "linked_id").union(
            linked_df.select("vec_id", "first_id")
        )
    )
    invalid_df = keyed_df.where(F.col("space").isNull()).select(
        "vec_id", F.lit(0).alias("n_links")
    )
    combined_df = linked_df.drop("first_id").union(invalid_df)
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return with_component(
        combined_df, "vec_id", components, "component_id"
    ).withColumns({"kept": is_canonical, "audited_recall": F.lit(recall)})


def _blocking_key(key_col: str, vector_col: str, label_col: str | None) -> Column:
    """Build a blocking key from the label and vector dimension. Invalid rows get null."""
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_valid = (
        F.col(key_col).isNotNull()
        & label.isNotNull()
        & F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    return F.when(
        is_valid,
        F.to_json(F.struct(label.alias("label"), F.size(vector).alias("size"))),
    )


def _build_merged_graph(
    sharded_points: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Return one row per (point, shard), with ``neighbours`` merged across the point's shards.

    ``exits`` lists the point's home shard and any shards where it has a close neighbour.
    """
    schema = "shard string, point long, neighbours array<long>, is_exit boolean"
    adjacency = sharded_points.groupBy("shard").applyInArrow(
        lambda shard: _build_shard(settings, shard), schema
    )
    merged = adjacency.groupBy("point").agg(
        F.explode(F.collect_list("shard")).alias("shard"),
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list(F.when(F.col("is_exit"), F.col("shard"))).alias("exits"),
    )
    return staged(merged)


def _build_shard(settings: GraphSettings, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("first_id")
    vectors = to_unit_vectors(shard["vector"])
    points = shard["point"].to_numpy()
    neighbours = build_graph(vectors, settings.degree, settings.alpha)
    edge_mask = neighbours >= 0
    top_similarity = paired_cosine_similarity(
        vectors, vectors, np.arange(len(points)), neighbours[:, 0]
    )
    has_close_neighbour = edge_mask[:, 0] & (
        top_similarity >= settings.threshold - settings.slack
    )
    return pa.table(
        {
            "shard": shard["shard"],
            "point": points,
            "neighbours": list_array(
                points[neighbours[edge_mask]], lengths_to_offsets(edge_mask.sum(axis=1))
            ),
            "is_exit": has_close_neighbour | shard["home"].to_numpy(),
        }
    )


def _search_all_shards(points: DataFrame, settings: GraphSettings) -> DataFrame:
    """Query each point against its assigned shards and any it is routed to, once per shard."""
    sharded_points = assign_overlapping_shards(
        points, settings.shard_size, settings.fit_sample
    )
    graph = _build_merged_graph(sharded_points, settings)

    def search_local_shard(shard_points: pa.Table, adjacency: pa.Table) -> pa.Table:
        shard = shard_points.sort_by("point")
        adjacency = adjacency.sort_by("point")
        for name in ("neighbours", "exits"):
            shard = shard.append_column(name, adjacency[name])
        return _search_shard(
            settings, shard, shard.append_column("entry", shard["point"])
        )

    results = [_apply_cogrouped(sharded_points, graph, ["shard"], search_local_shard)]
    visited = graph.select("shard", "point")
    while True:
        routes = results[-1].select("point", F.inline("onward"))
        unique_routes = routes.groupBy("shard", "point").agg(
            F.min("entry").alias("entry")
        )
        pending_routes = staged(
            unique_routes.join(visited, ["shard", "point"], "left_anti")
        )
        if pending_routes.isEmpty():
            return union_by_name(results)
        visited = visited.union(pending_routes.select("shard", "point"))
        results.append(
            _search_routed_shards(
                points, sharded_points, graph, pending_routes, settings
            )
        )


def _search_routed_shards(
    points: DataFrame,
    sharded_points: DataFrame,
    graph: DataFrame,
    routes: DataFrame,
    settings: GraphSettings,
) -> DataFrame:
    """Run routed queries, salting them and replicating hot shards across tasks to reduce skew."""
    n_slices = F.ceil(F.count("*") / settings.shard_size).alias("slices")
    slice_counts = staged(routes.groupBy("shard").agg(n_slices))
    replicated_shards = (
        sharded_points.join(slice_counts, "shard")
        .join(graph.join(slice_counts, "shard", "left_semi"), ["shard", "point"])
        .withColumn("slice", explode_slice_ids("slices"))
    )
    salted_queries = (
        points.select("point", "first_id", "vector")
        .join(routes, "point")
        .join(slice_counts, "shard")
        .withColumn("slice", F.pmod(F.xxhash64("point"), "slices"))
    )
    return _apply_cogrouped(
        replicated_shards,
        salted_queries,
        ["shard", "slice"],
        lambda shard, queries: _search_shard(settings, shard, queries),
    )


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, keys: list[str], search_fn: Callable
) -> DataFrame:
    # Both sides share lineage, so re-alias the right side to avoid ambiguous column references.
    cogrouped = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return staged(
        cogrouped.applyInArrow(search_fn, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )


def _search_shard(
    settings: GraphSettings, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    shard = shard.sort_by("point")
    points = shard["point"].to_numpy()
    first_ids = shard["first_id"].to_numpy()
    home_row_counts = shard["copies"].to_numpy() * shard["home"].to_numpy()
    target_shards, has_route = _get_shard_routes(shard)
    query_points = queries["point"].to_pylist()
    query_ids = queries["first_id"].to_pylist()
    labels, results = first_ids.copy(), []
    for query_idx, matches in _verified_neighbours(settings, shard, queries):
        match_labels = labels[matches]
        label = min(match_labels.min(), query_ids[query_idx])
        if match_labels.max() > label:
            labels[np.isin(labels, match_labels)] = label
        match_routes = has_route[matches]
        target_indices = np.flatnonzero(match_routes.any(axis=0))
        entry_points = points[matches[match_routes[:, target_indices].argmax(axis=0)]]
        results.append(
            {
                "point": query_points[query_idx],
                "n_points": np.count_nonzero(home_row_counts[matches]),
                "n_rows": home_row_counts[matches].sum(),
                "first_id": query_ids[query_idx],
                "linked_id": label,
                "onward": list(zip(target_shards[target_indices], entry_points)),
            }
        )
    forest_edges = [
        {"first_id": a, "linked_id": b} for a, b in zip(first_ids, labels) if a != b
    ]
    return pa.Table.from_pylist(results + forest_edges, _SEARCH_RESULT_SCHEMA)


def _get_shard_routes(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the target shard names and a boolean routing matrix of points by target shards."""
    routes = shard["exits"].combine_chunks()
    encoded = routes.flatten().dictionary_encode()
    has_route = np.zeros((len(shard), len(encoded.dictionary)), bool)
    has_route[routes.value_parent_indices().to_numpy(), encoded.indices.to_numpy()] = (
        True
    )
    return encoded.dictionary.to_numpy(zero_copy_only=False), has_route


def _verified_neighbours(
    settings: GraphSettings, shard: pa.Table, queries: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (query index, shard row indices) for each query with matches, excluding self-matches."""
    if not len(queries):
        return
    points = shard["point"].to_numpy()
    query_points = queries["point"].to_numpy()
    vectors = to_unit_vectors(shard["vector"])
    query_vectors = to_unit_vectors(queries["vector"])
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    entry_points = np.c_[
        np.searchsorted(points, queries["entry"]), np.full(len(query_vectors), medoid)
    ]
    search = partial(range_search, vectors.astype(np.float32), _build_adjacency(shard))
    min_similarity = settings.threshold - settings.slack
    for start in range(0, len(query_vectors), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        is_match = search(
            query_vectors[batch].astype(np.float32),
            entry_points[batch],
            min_similarity,
            settings.beam,
        )
        is_match &= points != query_points[batch, None]
        pairs = np.nonzero(is_match)
        is_match[pairs] = (
            paired_cosine_similarity(query_vectors[batch], vectors, *pairs)
            >= settings.threshold
        )
        for row in np.flatnonzero(is_match.any(axis=1)):
            yield start + row, np.flatnonzero(is_match[row])


def _build_adjacency(shard: pa.Table) -> np.ndarray:
    """Build the symmetric adjacency matrix of the merged graph, restricted to this shard."""
    points = shard["point"].to_numpy()
    neighbours, offsets = flatten_list_array(shard["neighbours"].combine_chunks())
    sources = np.repeat(np.arange(len(points)), np.diff(offsets))
    targets = np.searchsorted(points, neighbours)
    in_shard = points.take(targets, mode="clip") == neighbours
    adjacency = np.zeros((len(points), len(points)), np.float32)
    adjacency[sources[in_shard], targets[in_shard]] = adjacency[
        targets[in_shard], sources[in_shard]
    ] = 1
    return adjacency


def _estimate_recall(
    points: DataFrame, link_counts: DataFrame, settings: GraphSettings
) -> float:
    """Estimate search recall against brute-force link counts for a sample of points."""
    is_sampled = (
        F.pmod(F.xxhash64("digest"), F.lit(points.count() or 1)) < settings.audit_sample
    )
    samples_by_key = {
        key: (group["point"].to_numpy(), to_unit_vectors(group["vector"]))
        for key, group in _group_by_blocking_key(points.where(is_sampled).toArrow())
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_links = 0
        for batch in batches:
            for start in range(0, len(batch), settings.shard_size):
                for key, group in _group_by_blocking_key(
                    batch.slice(start, settings.shard_size)
                ):
                    if key in samples_by_key:
                        sample_ids, vectors = samples_by_key[key]
                        is_match = (
                            vectors @ to_unit_vectors(group["vector"]).T
                            >= settings.threshold
                        )
                        n_links += np.sum(
                            is_match
                            & (sample_ids[:, None] != group["point"].to_numpy())
                        )
        yield pa.record_batch({"links": pa.array([n_links], pa.int64())})

    partial_counts = points.select("space", "point", "vector").mapInArrow(
        count_links, "links long"
    )
    true_links = partial_counts.agg(F.sum("links")).first()[0]
    found_links = link_counts.where(is_sampled).agg(F.sum("n_points")).first()[0]
    return found_links / true_links if true_links else 1.0


def _group_by_blocking_key(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for key in pc.unique(table["space"]):
        yield key.as_py(), table.filter(pc.equal(table["space"], key))
