"""Vectorized byte-pair encoding (BPE) merges, with one piece per row of a padded matrix.

Each iteration merges the leftmost lowest-rank pair in every row. The row is then compacted, only
the two pairs adjacent to the merge are looked up again, and fully merged rows are removed.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from wagepanel.llm.batches import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max

# Each piece is assigned to the smallest bucket that fits it.
_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairTable:
    """An open-addressing hash table that maps a pair of token ids to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_TOKEN, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, which is also its merged token id."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = self._next(slots[pending])
        return self._merged[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def merge_pieces(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count of each piece.

    A piece that is already in the vocabulary is encoded as a single token.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    offsets = lengths_to_offsets(lengths)
    ids = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    vocab_ids = np.array([ranks.get(piece, _NO_TOKEN) for piece in pieces], np.int32)
    in_vocab_rows = np.flatnonzero(vocab_ids != _NO_TOKEN)
    ids[concat_ranges(offsets[in_vocab_rows], lengths[in_vocab_rows])] = _NO_TOKEN
    ids[offsets[in_vocab_rows]] = vocab_ids[in_vocab_rows]

    buckets = np.where(
        vocab_ids == _NO_TOKEN, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
    )
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        indices = concat_ranges(offsets[rows], lengths[rows])
        mask = np.arange(width) < lengths[rows, None]
        matrix = np.full(mask.shape, _NO_TOKEN, np.int32)
        matrix[mask] = ids[indices]
        ids[indices] = _merge_rows(matrix, table)[mask]
    for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
        ids[offsets[row] : offsets[row + 1]] = _merge_long_piece(pieces[row], ranks)

    is_token = ids != _NO_TOKEN
    return ids[is_token], np.diff(lengths_to_offsets(is_token)[offsets])


def _merge_rows(matrix: np.ndarray, table: PairTable) -> np.ndarray:
    """Apply all possible merges to each row and pad the result to the input shape."""
    result = np.full_like(matrix, _NO_TOKEN)
    rows = np.arange(len(matrix))
    # Pad one column on each side so that every merge has two neighbours.
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
    pair_ranks = table.lookup(ids[:, :-1], ids[:, 1:])
    while len(rows):
        merge_pos = pair_ranks.argmin(axis=1)
        merged = pair_ranks[np.arange(len(rows)), merge_pos]
        can_merge = merged != _NO_TOKEN
        if not can_merge.all():
            result[rows[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
            rows = rows[can_merge]
            ids = ids[can_merge]
            pair_ranks = pair_ranks[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = merged[can_merge]
        prefix_mask = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        pair_ranks = np.where(
            prefix_mask[:, :-1], pair_ranks[:, :-1], pair_ranks[:, 1:]
        )
        row_idx = np.arange(len(rows))
        ids[row_idx, merge_pos] = merged
        pair_ranks[row_idx, merge_pos - 1] = table.lookup(
            ids[row_idx, merge_pos - 1], merged
        )
        pair_ranks[row_idx, merge_pos] = table.lookup(
            merged, ids[row_idx, merge_pos + 1]
        )
    return result


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge an oversized piece using a heap, since the matrix approach would take quadratic time.

    Returns one value per byte: the id of the token that starts there, or ``_NO_TOKEN``.
    """
    n = len(piece)
    ends = list(range(1, n + 1))
    prev_starts = list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < n:
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(n):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < n and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [
        ranks[piece[start:end]] if end else _NO_TOKEN for start, end in enumerate(ends)
    ]
