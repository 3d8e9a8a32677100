"""Per-task cache that avoids re-encoding text pieces, most of which occur many times."""

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa

from wagepanel.llm.batches import (
    TokenizedTexts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# The cache is cleared once it exceeds this many ids, which limits it to about 100 MB for prose.
MAX_CACHED_IDS = 3_000_000

# Takes distinct pieces and returns their flattened token ids and the token count of each piece.
PieceEncoder = Callable[[list[str]], tuple[np.ndarray, Sequence[int]]]


class PieceCache:
    """A cache of token ids for the pieces seen by a task. It affects speed only, not results."""

    def __init__(self, encode_pieces: PieceEncoder, capacity: int = MAX_CACHED_IDS):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._clear()

    def encode(self, pieces: TokenizedTexts) -> pa.ListArray:
        """Return the token ids of each text by concatenating the ids of its pieces."""
        slots = self._slots_of(pieces.vocabulary.to_numpy(zero_copy_only=False))
        starts = self._offsets[slots]
        ends = self._offsets[slots + 1]
        lengths = (ends - starts)[pieces.codes]
        ids = self._ids[concat_ranges(starts[pieces.codes], lengths)]
        return list_array(ids, lengths_to_offsets(lengths)[pieces.offsets])

    def _slots_of(self, pieces: np.ndarray) -> np.ndarray:
        if len(self._ids) > self._capacity:
            self._clear()
        slots = np.fromiter(
            map(self._slots.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        is_miss = slots < 0
        if uncached_pieces := pieces[is_miss].tolist():
            ids, lengths = self._encode_pieces(uncached_pieces)
            slots[is_miss] = np.arange(len(uncached_pieces)) + len(self._slots)
            self._slots.update(zip(uncached_pieces, slots[is_miss].tolist()))
            self._offsets = np.append(
                self._offsets, lengths_to_offsets(lengths)[1:] + len(self._ids)
            )
            self._ids = np.append(self._ids, ids.astype(np.int32))
        return slots

    def _clear(self) -> None:
        self._slots: dict[str, int] = {}
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)
