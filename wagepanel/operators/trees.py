"""Regression trees on bootstrap samples, trained together with one Spark job per level.

Each row is sampled independently for each tree. The split that minimises squared error depends
only on the sample count and salary total in each grid cell, so the input is scanned once and
aggregated by cell and tree. Each level then reads these totals, one range of cells per task, builds
histograms by leaf and bin, and shuffles them by tree. Only the splits are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import wagepanel
from wagepanel.codebook import SALARY
from wagepanel.operators.copies import expand_and_range_partition
from wagepanel.operators.frames import deduplicate_with_counts
from wagepanel.operators.grid import BinningGrid, fail_if_missing
from wagepanel.storage import staged

# Each partition shuffles statistics for every node, at a cost equivalent to this many rows.
_PARTITION_OVERHEAD = 10_000

# Number of cell ranges used to range-partition the rows.
_RANGES = 4_096

# Each row of the totals table holds this many cells and trees, a few megabytes.
_CELLS_PER_BLOCK, _TREES_PER_BLOCK = 32_768, 10

# Rows are sampled in chunks that fit in the CPU cache. Four rows share one 64-bit random word.
_ROWS_PER_DRAW = 4 * 4_096

# Lookup table from a 16-bit random number to a row's bootstrap weight: Poisson with mean 1.
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.int32)

# Relative tolerance within which two means or gains are treated as equal.
_TOLERANCE = 1e-11

_BLOCK_SCHEMA = "part int, first_tree int, cells binary, counts binary, totals binary"
_HISTOGRAM_SCHEMA = "tree int, part int, first_cell bigint, places binary, sums binary"
_SPLIT_SCHEMA = "tree int, questions binary, means binary"


@dataclass(frozen=True)
class Tree:
    """A tree stored as level-order arrays of each node's split slot, left child and mean salary.

    The right child (condition true) directly follows the left child (condition false). A leaf has
    split slot 0 and is its own child. ``ends`` is the cumulative node count at each level.
    """

    questions: np.ndarray
    children: np.ndarray
    values: np.ndarray
    ends: np.ndarray

    @classmethod
    def root(cls) -> "Tree":
        """Create an untrained tree with only a root node."""
        return cls(np.array([0]), np.array([0]), np.array([np.nan]), np.array([1]))

    @property
    def depth(self) -> int:
        """The number of levels below the root."""
        return len(self.ends) - 1

    @property
    def tips(self) -> range:
        """The frontier: nodes in the last level, the only ones that can still be split."""
        return range(self.ends[-2] if self.depth else 0, self.ends[-1])

    def leaves(self, outcomes: np.ndarray) -> np.ndarray:
        """Return each cell's leaf index, given the split outcomes from ``BinningGrid.answers``."""
        n_cells = outcomes.shape[1]
        offsets = self.questions * n_cells
        cells = np.arange(n_cells)
        nodes = self.children[0] + outcomes[self.questions[0]]
        for _ in range(1, self.depth):
            # Indices are always in range; "wrap" is just NumPy's cheapest bounds-handling mode.
            go_right = outcomes.take(
                offsets.take(nodes, mode="wrap") + cells, mode="wrap"
            )
            nodes = self.children.take(nodes, mode="wrap") + go_right
        return nodes

    def grown(self, split_slots: np.ndarray, means: np.ndarray) -> "Tree":
        """Return a copy of the tree with one more level.

        Takes each frontier node's split slot (0 for no split) and its node, left and right means.
        """
        start = self.tips.start
        to_split = np.flatnonzero(split_slots)
        n_nodes = self.tips.stop + 2 * len(to_split)
        children = np.concatenate([self.children[:start], np.arange(start, n_nodes)])
        children[start + to_split] = np.arange(self.tips.stop, n_nodes, 2)
        return Tree(
            np.concatenate(
                [self.questions[:start], split_slots, np.zeros(2 * len(to_split), int)]
            ),
            children,
            np.concatenate(
                [self.values if start else means[:, 0], means[to_split, 1:].ravel()]
            ),
            np.append(self.ends, n_nodes),
        )

    def pruned(self, depth: int) -> "Tree":
        """Return the tree truncated to ``depth`` levels below the root."""
        ends = self.ends[: depth + 1]
        nodes = np.arange(ends[-1])
        child_in_range = self.children[nodes] < len(nodes)
        children = np.where(child_in_range, self.children[nodes], nodes)
        return Tree(
            self.questions[nodes] * child_in_range, children, self.values[nodes], ends
        )


@dataclass(frozen=True)
class _TreeLevel:
    """The active trees by ID, and the map and reduce steps of the job that splits them."""

    grid: BinningGrid
    trees: Mapping[int, Tree]
    features_per_node: int
    seed: int

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield count and salary histograms by frontier node and slot, for each block and tree."""
        for batch in batches:
            for i in range(len(batch)):
                if records := list(
                    self._tally_block(*(column[i] for column in batch.columns))
                ):
                    tree_ids, partition_ids, *other_cols = zip(*records)
                    columns = [
                        pa.array(tree_ids, pa.int32()),
                        pa.array(partition_ids, pa.int32()),
                        *other_cols,
                    ]
                    yield pa.record_batch(columns, _column_names(_HISTOGRAM_SCHEMA))

    def split(self, histograms: pa.Table) -> pa.Table:
        """Merge one tree's histograms and return each frontier node's best split and its means."""
        tree_id = histograms["tree"][0].as_py()
        candidate_mask = self._offered(tree_id)
        sums = np.zeros((2, candidate_mask.size))
        # Sum in a fixed order so that floating-point results are reproducible across runs.
        for record in sorted(
            histograms.to_pylist(), key=lambda r: (r["part"], r["first_cell"])
        ):
            indices = np.frombuffer(record["places"], np.uint32)
            sums[:, indices] += np.frombuffer(record["sums"]).reshape(2, -1)
        split_slots, means = _find_best_splits(
            self.grid, sums.reshape(2, *candidate_mask.shape), candidate_mask
        )
        columns = [histograms["tree"][:1], [split_slots.tobytes()], [means.tobytes()]]
        return pa.table(columns, _column_names(_SPLIT_SCHEMA))

    def _tally_block(
        self, partition_id: pa.Scalar, first_tree: pa.Scalar, *packed: pa.Scalar
    ) -> Iterator[tuple]:
        buffers = (scalar.as_buffer() for scalar in packed)
        cells, counts, totals = map(np.frombuffer, buffers, (np.int64, np.int32, float))
        stats_per_tree = zip(
            counts.reshape(-1, len(cells)), totals.reshape(-1, len(cells))
        )
        outcomes = self.grid.answers(self.grid.bins(cells))
        is_categorical = ~np.isin(self.grid.features, range(len(self.grid.cuts)))
        for tree_id, cell_stats in enumerate(stats_per_tree, first_tree.as_py()):
            if tree_id not in self.trees:
                continue
            tree = self.trees[tree_id]
            slot_mask = self._offered(tree_id) | is_categorical
            # Histogram row 0 collects the cells whose leaf is above the frontier.
            nodes = np.maximum(tree.leaves(outcomes) - (tree.tips.start - 1), 0)
            sums = _build_histograms(
                self.grid, cells, nodes, cell_stats, len(slot_mask) + 1
            )
            indices = np.flatnonzero(slot_mask & (sums[0, 1:] > 0)).astype(np.uint32)
            sparse_sums = sums[:, 1:].reshape(2, -1)[:, indices]
            yield tree_id, partition_id.as_py(), int(
                cells[0]
            ), indices.tobytes(), sparse_sums.tobytes()

    def _offered(self, number: int) -> np.ndarray:
        """Return a (frontier node, slot) mask of the features sampled for tree ``number``."""
        tree = self.trees[number]
        features = self.grid.features
        rng = _make_rng(self.seed, number, tree.depth)
        order = rng.random((len(tree.tips), max(features.max() + 1, 1))).argsort()
        return (order < self.features_per_node)[:, features] & (features >= 0)


def bootstrap_totals(
    rows: DataFrame, grid: BinningGrid, trees: int, seed: int
) -> DataFrame:
    """Compute the bootstrap sample count and salary total per tree and cell, packed into blocks.

    Rows are partitioned and sorted by value, then sampled by position, so the same input and seed
    give the same totals on any cluster.
    """
    salary = fail_if_missing(SALARY, F.col(SALARY).cast("double"))
    binned_df = rows.select(grid.cell().alias("cell"), salary.alias(SALARY))
    deduplicated_df = staged(deduplicate_with_counts(binned_df, binned_df.columns))
    cell_range = F.expr(f"cell DIV {math.ceil(math.prod(grid.shape) / _RANGES)}")
    partitioned_df = expand_and_range_partition(
        deduplicated_df, binned_df.columns, cell_range, _PARTITION_OVERHEAD
    )
    # Pickle the functions by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(wagepanel)
    return partitioned_df.mapInArrow(
        partial(_bootstrap_partition, trees, seed), _BLOCK_SCHEMA
    )


def grow_trees(
    totals: DataFrame,
    grid: BinningGrid,
    max_depths: Sequence[int],
    features_per_node: int,
    seed: int,
) -> list[Tree]:
    """Train one tree per maximum depth from ``bootstrap_totals``. Empty samples predict NaN."""
    trees = [Tree.root() for _ in max_depths]
    active_trees = dict(enumerate(trees))
    while active_trees:
        level = _TreeLevel(grid, active_trees, features_per_node, seed)
        histograms = totals.mapInArrow(level.tally, _HISTOGRAM_SCHEMA).groupBy("tree")
        splits = histograms.applyInArrow(
            lambda table: level.split(table), _SPLIT_SCHEMA
        ).collect()
        active_trees = {}
        for tree_id, split_slots, means in splits:
            decoded = np.frombuffer(split_slots, np.int64), np.frombuffer(
                means
            ).reshape(-1, 3)
            tree = trees[tree_id] = trees[tree_id].grown(*decoded)
            if tree.tips and tree.depth < max_depths[tree_id]:
                active_trees[tree_id] = tree
    return [tree.pruned(depth) for tree, depth in zip(trees, max_depths)]


def _bootstrap_partition(
    trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of totals for one partition, which is bounded in size and sorted by cell."""
    if not (all_batches := list(batches)):
        return
    partition_id = TaskContext.get().partitionId()
    cells, salaries = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
    )
    bounds = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
    for block_start in range(0, len(bounds) - 1, _CELLS_PER_BLOCK):
        block_bounds = bounds[block_start : block_start + _CELLS_PER_BLOCK + 1]
        block_salaries, offsets = (
            salaries[block_bounds[0] : block_bounds[-1]],
            block_bounds[:-1] - block_bounds[0],
        )
        for first_tree in range(0, trees, _TREES_PER_BLOCK):
            tree_ids = range(first_tree, min(first_tree + _TREES_PER_BLOCK, trees))
            rngs = (
                _make_rng(seed, tree_id, partition_id, block_start)
                for tree_id in tree_ids
            )
            counts, totals = zip(
                *(_resample_totals(rng, block_salaries, offsets) for rng in rngs)
            )
            id_cols = [
                pa.array([value], pa.int32()) for value in (partition_id, first_tree)
            ]
            packed = [
                [np.array(array).tobytes()]
                for array in (cells[block_bounds[:-1]], counts, totals)
            ]
            yield pa.record_batch([*id_cols, *packed], _column_names(_BLOCK_SCHEMA))


def _resample_totals(
    rng: np.random.Generator, salaries: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one bootstrap sample's count and salary total for cells starting at ``offsets``."""
    counts = np.zeros(len(offsets), np.int32)
    totals = np.zeros(len(offsets))
    for start in range(0, len(salaries), _ROWS_PER_DRAW):
        chunk = salaries[start : start + _ROWS_PER_DRAW]
        random_words = rng.bit_generator.random_raw(math.ceil(len(chunk) / 4))
        weights = _DRAWS.take(random_words.view(np.uint16)[: len(chunk)], mode="wrap")
        low, high = offsets.searchsorted([start, start + len(chunk) - 1], "right")
        chunk_offsets = np.maximum(offsets[low - 1 : high] - start, 0)
        counts[low - 1 : high] += np.add.reduceat(
            weights, chunk_offsets, dtype=np.int32
        )
        totals[low - 1 : high] += np.add.reduceat(weights * chunk, chunk_offsets)
    return counts, totals


def _build_histograms(
    grid: BinningGrid,
    cells: np.ndarray,
    nodes: np.ndarray,
    cell_stats: Sequence[np.ndarray],
    n_nodes: int,
) -> np.ndarray:
    """Sum each array in ``cell_stats`` by node and slot, given ascending cells and their nodes.

    After a predictor is aggregated, adjacent cells in the same node that differ only in that
    predictor are merged, so each subsequent predictor has far fewer terms to sum.
    """
    sums = np.empty((len(cell_stats), n_nodes, sum(grid.shape)))
    for n_bins, slots in zip(grid.shape, grid.slots):
        reduced_cells = cells // n_bins
        indices = (nodes - reduced_cells) * n_bins + cells
        for hist, weights in zip(sums, cell_stats):
            hist[:, slots] = np.bincount(indices, weights, n_nodes * n_bins).reshape(
                -1, n_bins
            )
        is_boundary = (reduced_cells[1:] != reduced_cells[:-1]) | (
            nodes[1:] != nodes[:-1]
        )
        offsets = np.flatnonzero(np.concatenate([[True], is_boundary]))
        cells = reduced_cells[offsets]
        nodes = nodes[offsets]
        cell_stats = [
            np.add.reduceat(weights, offsets, dtype=weights.dtype)
            for weights in cell_stats
        ]
    return sums


def _find_best_splits(
    grid: BinningGrid, sums: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each frontier node's best split slot and its node, left and right means.

    The best split is the candidate that reduces squared error most. Ties go to the lowest slot.
    """
    child_sums = np.empty((2, *sums.shape))
    for predictor, (n_bins, slots) in enumerate(zip(grid.shape, grid.slots)):
        go_right = grid.answers_about(predictor, np.arange(n_bins))
        child_masks = np.array([~go_right, go_right], float)
        child_sums[..., slots] = np.einsum(
            "stb,aqb->satq", sums[..., slots], child_masks
        )
    counts, totals = child_sums
    means = totals / np.maximum(counts, 1)
    parent_counts = counts.sum(axis=0)
    mean_diff = np.abs(means[1] - means[0])
    is_valid = candidate_mask & (mean_diff > _TOLERANCE * np.abs(means[0]))
    # The gain is the square root of the reduction in squared error, or 0 if either child is empty.
    gains = np.where(
        is_valid,
        mean_diff * np.sqrt(counts.prod(axis=0) / np.maximum(parent_counts, 1)),
        0,
    )
    split_slots = (gains >= gains.max(axis=1, keepdims=True) * (1 - _TOLERANCE)).argmax(
        axis=1
    )
    nodes = np.arange(len(candidate_mask))
    populated_slots = parent_counts.argmax(axis=1)
    n_samples = parent_counts[nodes, populated_slots]
    node_means = totals.sum(axis=0)[nodes, populated_slots] / np.where(
        n_samples, n_samples, np.nan
    )
    return split_slots, np.column_stack([node_means, *means[:, nodes, split_slots]])


def _make_rng(seed: int, *key: int) -> np.random.Generator:
    return np.random.default_rng(np.random.SeedSequence(seed % 2**64, spawn_key=key))


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]
