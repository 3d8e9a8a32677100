"""Find maximal repeats using a suffix array and longest common prefix (LCP) intervals."""

import numpy as np

from wagepanel.llm.batches import lengths_to_offsets

# Maximum number of symbols processed in one step of the prefix comparison.
_COMPARISON_BATCH_SIZE = 2**20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, with each pass sorting only the suffixes that are still tied.
    """
    n = len(symbols)
    suffixes = np.arange(n)
    rank = np.empty(n, np.int64)
    tied = np.arange(n)
    keys, prefix_length = symbols, 1
    while len(tied):
        sort_order = np.argsort(keys)
        starts = suffixes[tied][sort_order]
        keys = keys[sort_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        suffixes[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * n + rank[starts + prefix_length]
        prefix_length *= 2
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array.

    Only adjacent suffixes with different preceding symbols are compared. For any other suffix, the
    LCP is one less than that of the suffix starting one position earlier.
    """
    positions = np.arange(len(symbols))
    ranks_to_compare = np.flatnonzero(_preceding_symbols_differ(symbols, suffixes))
    starts = suffixes[ranks_to_compare + 1]
    prev_starts = suffixes[ranks_to_compare]
    ends = positions.copy()
    ends[starts] += _common_prefix_lengths(symbols, starts, prev_starts)
    return (np.maximum.accumulate(ends) - positions)[suffixes]


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal repeat occurrences of at least ``min_length``.

    Each start is returned once, with its longest repeat, which contains any shorter ones. An LCP
    interval represents a right-maximal repeat. The repeat is also left-maximal if its suffixes are
    not all preceded by the same symbol.
    """
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    candidates = np.flatnonzero(lcp >= min_length)
    first, last = _lcp_intervals(candidates, lcp[candidates])
    cumulative_changes = lengths_to_offsets(
        _preceding_symbols_differ(symbols, suffixes)
    )
    maximal_ranks = candidates[cumulative_changes[last] > cumulative_changes[first]]
    max_lengths = np.zeros(len(symbols), np.int64)
    max_lengths[maximal_ranks] = lcp[maximal_ranks]
    max_lengths[maximal_ranks - 1] = np.maximum(
        max_lengths[maximal_ranks - 1], lcp[maximal_ranks]
    )
    return suffixes[max_lengths > 0], max_lengths[max_lengths > 0]


def _lcp_intervals(
    ranks: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last rank of the LCP interval at each given entry's depth.

    Omitted entries must have smaller LCP values than all given entries.
    """
    is_adjacent = np.diff(ranks) == 1
    n_before = _count_preceding_at_least_as_deep(depths.tolist(), is_adjacent.tolist())
    n_after = _count_preceding_at_least_as_deep(
        depths[::-1].tolist(), is_adjacent[::-1].tolist()
    )[::-1]
    return ranks - n_before - 1, ranks + n_after


def _count_preceding_at_least_as_deep(
    depths: list[int], is_adjacent: list[bool]
) -> np.ndarray:
    """Count each entry's consecutive predecessors of equal or greater depth, in linear time."""
    run_lengths = []
    for i, depth in enumerate(depths):
        run_start = i
        while (
            run_start and is_adjacent[run_start - 1] and depths[run_start - 1] >= depth
        ):
            run_start -= run_lengths[run_start - 1] + 1
        run_lengths.append(i - run_start)
    return np.array(run_lengths, np.int64)


def _preceding_symbols_differ(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent suffix pairs whose preceding symbols differ."""
    preceding = symbols[suffixes - 1]
    return preceding[1:] != preceding[:-1]


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing blocks that double in size."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    block_size = 1
    while len(active):
        offsets = lengths[active, None] + np.arange(block_size)
        left_symbols = symbols.take(left[active, None] + offsets, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), block_size)
        active = active[~has_mismatch]
        block_size = min(
            2 * block_size, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active))
        )
    return lengths
