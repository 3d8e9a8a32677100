"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Candidate pairs are never materialized as rows, and bucket sizes are not capped.

1. Texts are deduplicated by shingle set, and only one representative of each set is bucketed.
2. Buckets around the same document are merged into a *candidate group*, so each text is shuffled
   about once rather than once per band. A task verifies a group and returns a spanning forest.
3. A group too large for one task is hash-partitioned into blocks in two independent rounds. This
   connects most of a large cluster of near duplicates at a cost linear in its size.
4. The remaining matches in an oversized group are found exactly by prefix filtering (Chaudhuri et
   al., 2006). Its texts are regrouped by their rarest shingles into much smaller groups, so shared
   boilerplate no longer groups them together. Within each new group, texts outside the largest
   component are compared with all other members.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepanel.llm.batches import Kernel, apply_to_texts, text_chunks
from wagepanel.llm.columns import explode_slice_ids, sanitize_text, with_struct_fields
from wagepanel.llm.components import connected_components, with_component
from wagepanel.llm.minhash import (
    CirculantMinHash,
    Candidate,
    MinHashSettings,
    shingle_sets,
    spanning_links,
)
from wagepanel.operators.joins import split_by_bloom_filter
from wagepanel.storage import staged

_LINKS_PER_BATCH = 10_000


def group_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest key in the row's connected component of verified matches, and
    that document is kept. Keys must be integers. ASCII letters are lowercased. A text that is null
    or has no words matches nothing. Rows with a null key also match nothing and are kept. Rows
    that share a key are treated as one document with the matches of all its texts. Other columns
    are not read.
    """
    signatures, components = _compute_components(docs, key_col, text_col, settings)
    labelled = with_component(signatures, "doc_id", components, "component_id")
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return labelled.select("doc_id", "n_shingles", "component_id", is_representative)


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, deduplicated by key and text."""
    signatures, components = _compute_components(docs, key_col, text_col, settings)
    ids_to_drop = components.select(F.col("node").alias("doc_id"))
    duplicate_ids = (
        signatures.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    keyed_docs = docs.select(
        F.col(key_col).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    candidates, unmatched = split_by_bloom_filter(
        keyed_docs, ids_to_drop.union(duplicate_ids), ["doc_id"]
    )
    deduplicated = (
        candidates.join(ids_to_drop, "doc_id", "left_anti")
        .withColumn("text", F.col("row")[text_col])
        .dropDuplicates(["doc_id", "text"])
    )
    return unmatched.select("row").union(deduplicated.select("row")).select("row.*")


def _compute_components(
    docs: DataFrame, key_col: str, text_col: str, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the signature of every row and the connected component of every non-root document."""
    texts = docs.select(
        F.col(key_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    signatures = staged(
        with_struct_fields(texts, _compute_signatures(settings)).drop("text")
    )
    eligible = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = staged(
        eligible.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("bands").alias("buckets"),
            F.count("*").alias("copies"),
        )
    )
    representatives = distinct_sets.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("original")
    )
    exact_links = eligible.join(representatives, "digest").select("doc_id", "original")

    members = staged(_build_candidate_groups(distinct_sets))
    candidate_texts = staged(
        split_by_bloom_filter(texts, members, ["doc_id"])[0].distinct()
    )
    oversized_groups = staged(
        _block_counts(members, settings).filter(F.col("blocks") > 1)
    )
    links = _verified_links(
        _assign_random_blocks(members, oversized_groups), candidate_texts, settings
    )
    components = connected_components(links.union(exact_links))
    if oversized_groups.isEmpty():
        return signatures, components

    def with_labels(df: DataFrame) -> DataFrame:
        return staged(with_component(df, "doc_id", components, "label"))

    oversized_members = with_labels(
        members.join(oversized_groups, "centre", "left_semi")
    )
    regrouped = with_labels(
        _build_candidate_groups(
            _prefix_filter_buckets(oversized_members, candidate_texts, settings)
        )
    )
    assignments = staged(_assign_cross_component_tiles(regrouped, settings))
    component_merges = connected_components(
        _verified_links(assignments, candidate_texts, settings)
    )
    relabelled = with_component(components, "component", component_merges, "component")
    return signatures, staged(component_merges.unionByName(relabelled))


def _compute_signatures(settings: MinHashSettings) -> Column:
    def make_kernel() -> Kernel:
        hasher = CirculantMinHash(settings)

        def hash_texts(texts: pa.Array) -> list:
            doc_shingles = list(shingle_sets(texts, settings.shingle_words))
            return [
                list(map(func, doc_shingles))
                for func in (len, xxhash.xxh3_128_digest, hasher.bands)
            ]

        return hash_texts

    return apply_to_texts(
        "text", make_kernel, "n_shingles long, digest binary, bands array<long>"
    )


def _build_candidate_groups(doc_buckets: DataFrame) -> DataFrame:
    """Return (centre, doc_id, n_shingles) rows such that documents in one bucket share a centre.

    A bucket's leader is its smallest ``doc_id``. Its centre, which identifies the candidate group,
    is the smallest leader of any bucket containing that leader.
    """
    entries = doc_buckets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = staged(bucket_stats.filter(F.col("n") > 1).drop("n"))
    doc_leaders = staged(
        entries.join(shared_buckets, "bucket").drop("bucket").distinct()
    )
    centres = (
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "centre")
    )
    return doc_leaders.join(staged(centres), "leader").drop("leader").distinct()


def _block_counts(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the number of ``blocks`` needed for each candidate group."""
    by_texts = F.count("*") / settings.block_texts
    by_shingles = F.sum("n_shingles") / settings.block_shingles
    return members.groupBy("centre").agg(
        F.ceil(F.greatest(by_texts, by_shingles)).alias("blocks")
    )


def _assign_random_blocks(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Assign each member to one tile, or to two independently hashed tiles in an oversized group."""
    with_block_counts = members.join(oversized_groups, "centre", "left").fillna(
        1, ["blocks"]
    )
    replicated = with_block_counts.withColumn(
        "deal", explode_slice_ids(F.least("blocks", F.lit(2)))
    )
    block_id = F.pmod(F.xxhash64("doc_id", "deal"), "blocks")
    return _assign_tiles(
        replicated.withColumn("label", F.col("doc_id")), F.col("deal"), block_id
    )


def _prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return each text's ``buckets``: enough of its rarest shingles that any match must share one.

    Only shingles that occur in more than one component can contribute to a new match. Texts with
    too few of these to reach the threshold are filtered out.
    """

    def compute_shingles(chunk: pa.Array) -> list:
        return [
            [
                hashes.view("int64")
                for hashes in shingle_sets(chunk, settings.shingle_words)
            ]
        ]

    shingles = apply_to_texts("text", lambda: compute_shingles, "shingles array<long>")
    repartitioned = texts.join(members, "doc_id").repartition("centre", "doc_id")
    numbered = repartitioned.withColumn("number", F.monotonically_increasing_id())
    doc_shingles = staged(with_struct_fields(numbered, shingles).drop("text"))
    doc_cols = ["number", "doc_id", "n_shingles"]
    entries = doc_shingles.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    ).select(*doc_cols, "centre", "label", F.explode("shingles").alias("shingle"))
    is_cross_component = (F.min("label") < F.max("label")).alias("is_bridge")
    shingle_counts = entries.groupBy("centre", "shingle").agg(
        F.count("*").alias("n"), is_cross_component
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"]
    ranked = (
        entries.join(staged(shingle_counts.filter("is_bridge")), ["centre", "shingle"])
        .groupBy(*doc_cols)
        .agg(rarest_first.alias("bridges"))
    )
    max_misses = F.size("bridges") - F.ceil(
        settings.percent * F.col("n_shingles") / 100
    ).cast("int")
    buckets = F.slice("bridges", 1, max_misses + 1).alias("buckets")
    return staged(
        ranked.filter(max_misses >= 0).select("doc_id", "n_shingles", buckets)
    )


def _assign_cross_component_tiles(
    members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign tiles that pair each member outside its group's largest component with all others."""
    sizes = members.groupBy("centre", "label").count()
    largest = sizes.groupBy("centre").agg(
        F.max(F.struct("count", "label"))["label"].alias("label")
    )
    outside_largest = staged(members.join(largest, ["centre", "label"], "left_anti"))
    grid_rows = _block_counts(outside_largest, settings).toDF("centre", "n_rows")
    grid_columns = _block_counts(members, settings).toDF("centre", "n_columns")
    grids = staged(grid_rows.join(grid_columns, "centre"))
    row_replicas = outside_largest.join(grids, "centre").withColumn(
        "other", explode_slice_ids("n_columns")
    )
    column_replicas = members.join(grids, "centre").withColumn(
        "other", explode_slice_ids("n_rows")
    )
    doc_hash = F.xxhash64("doc_id")
    replica_index = F.col("other")
    return _assign_tiles(row_replicas, F.pmod(doc_hash, "n_rows"), replica_index).union(
        _assign_tiles(column_replicas, replica_index, F.pmod(doc_hash, "n_columns"))
    )


def _assign_tiles(
    members: DataFrame, row_index: Column, column_index: Column
) -> DataFrame:
    """Assign each document to a tile, a set of texts compared with each other in one task."""
    return members.select(
        "doc_id", "label", F.xxhash64("centre", row_index, column_index).alias("tile")
    )


def _verified_links(
    assignments: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges between labels that form a spanning forest of each tile's near duplicates."""

    def iter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Candidate]]:
        hasher = None
        for batch in batches:
            hasher = hasher or CirculantMinHash(settings)
            for chunk_slice in text_chunks(batch["text"]):
                chunk = batch[chunk_slice]
                doc_shingles = shingle_sets(chunk["text"], settings.shingle_words)
                for tile, label, shingles in zip(
                    chunk["tile"].tolist(), chunk["label"].tolist(), doc_shingles
                ):
                    if len(shingles):
                        yield tile, Candidate(label, shingles, hasher.bands(shingles))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = (
            link
            for _, tile in groupby(iter_candidates(batches), itemgetter(0))
            for link in spanning_links(
                [candidate for _, candidate in tile], settings.percent
            )
        )
        for link_batch in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(nodes, pa.int64()) for nodes in zip(*link_batch)], ["a", "b"]
            )

    tiles = (
        texts.join(assignments, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "label")
    )
    return tiles.mapInArrow(verify, "a long, b long")
