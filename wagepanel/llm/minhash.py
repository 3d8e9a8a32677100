"""Shingling, circulant MinHash LSH banding and exact Jaccard verification of candidates."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wagepanel.llm.batches import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    lengths_to_offsets,
    split_words,
)

# Sized so that a batch of shifted permutation rows fits in the CPU cache.
_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. With 48 bands of 5 rows, the false negative rate is about 2e-6 at exactly 75%
    similarity and 5e-9 at 80%. A verification task holds at most two blocks of texts, each of about
    ``block_texts`` texts or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    universe_bits: int = 20
    seed: int = 0
    block_texts: int = 256
    block_shingles: int = 2_000_000


class Candidate(NamedTuple):
    """A text to compare. Texts with the same ``label`` are known to be connected."""

    label: int
    shingles: np.ndarray
    bands: np.ndarray


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives the whole signature from two permutations.

    The first permutation randomizes the set's positions in the universe. Coordinate k is then the
    minimum, over that set, of the second permutation circularly shifted by k. A shingle's values
    for all coordinates are thus one contiguous slice of a lookup table and need no hashing.
    """

    def __init__(self, settings: MinHashSettings):
        self._settings = settings
        rng = np.random.default_rng(settings.seed)
        signature_length = settings.bands * settings.rows
        self._first = rng.permutation(1 << settings.universe_bits)
        second = rng.permutation(1 << settings.universe_bits).astype(np.uint32)
        self._shifts = sliding_window_view(
            np.r_[second, second[: signature_length - 1]], signature_length
        )
        self._powers = np.cumprod(np.full(settings.rows, GOLDEN_RATIO_64))
        self._band_numbers = np.arange(settings.bands, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set."""
        positions = self._first[
            shingles >> np.uint64(64 - self._settings.universe_bits)
        ]
        min_hashes = self._shifts[positions[:_SHINGLES_PER_BATCH]].min(axis=0)
        for start in range(_SHINGLES_PER_BATCH, len(positions), _SHINGLES_PER_BATCH):
            batch = self._shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, batch.min(axis=0), out=min_hashes)
        return min_hashes

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        by_band = (
            self.signature(shingles).reshape(self._settings.bands, -1).astype(np.uint64)
        )
        return (by_band @ self._powers + self._band_numbers).view(np.int64)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``k`` is padded to a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(k - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[:-1], padding), 0)
    ngrams, offsets = ngram_hashes(
        padded, lengths_to_offsets(words.counts + padding), k
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles = np.sort(ngrams[start:stop])
        is_duplicate = shingles[1:] == shingles[:-1]
        yield (
            np.delete(shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else shingles
        )


def spanning_links(
    candidates: Sequence[Candidate], threshold_pct: int
) -> set[tuple[int, int]]:
    """Return (label, root) edges that form a spanning forest of the verified matches.

    Two candidates are compared only if they share a band and are not yet connected, so a cluster
    of near duplicates takes about one comparison per member.
    """
    labels = np.array([candidate.label for candidate in candidates])
    bands = np.stack([candidate.bands for candidate in candidates])
    for i, candidate in enumerate(candidates):
        unconnected = np.flatnonzero(labels[:i] != labels[i])
        for j in unconnected[
            (bands[unconnected] == candidate.bands).any(axis=1)
        ].tolist():
            low, high = sorted((labels[i], labels[j]))
            if low != high and _meets_jaccard_threshold(
                candidate.shingles, candidates[j].shingles, threshold_pct
            ):
                labels[labels == high] = low
    return {
        (c.label, root)
        for c, root in zip(candidates, labels.tolist())
        if c.label != root
    }


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> bool:
    if 100 * min(len(left), len(right)) < threshold_pct * max(len(left), len(right)):
        return False
    n_shared = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared)
