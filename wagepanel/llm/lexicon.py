"""Tokenise a corpus, count its tokens and map them to language model symbols.

Each frequent token gets a dedicated symbol. Other tokens are generated in two steps: the model
emits a suffix class, then the class emits the token with probability proportional to its count plus
one. Each class reserves one extra zero-count slot for out-of-vocabulary tokens.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepanel.llm.batches import TokenizedTexts, map_texts, split_words
from wagepanel.storage import staged

# End-of-text token. Words are never empty, so it cannot collide with a real word.
END_TOKEN = ""

# Larger chunks contain more repeated words and batch more texts into each HMM time step.
CHUNK_BYTES = 4 * 2**20

_SUFFIX_LENGTH = 3
_NUM_SUFFIX_CLASSES = 1024


class Lexicon(NamedTuple):
    """The most frequent ``tokens`` and their ``counts``, held in memory by each task.

    The first ``n_own`` tokens have dedicated symbols, numbered after the suffix classes.
    ``frequencies`` holds the corpus-wide count of each symbol, and ``class_sizes`` holds the
    denominator that normalises token counts within each class.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    frequencies: np.ndarray
    class_sizes: np.ndarray
    n_distinct: int

    @property
    def n_tokens(self) -> int:
        """Total number of training tokens."""
        return int(self.frequencies.sum())

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Out-of-lexicon tokens get a count of 0."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH).dictionary_encode()
        checksums = np.array(
            [zlib.crc32(s.encode()) for s in suffixes.dictionary.to_pylist()]
        )
        class_ids = checksums[suffixes.indices.to_numpy()] % _NUM_SUFFIX_CLASSES
        symbols = np.where(ranks < self.n_own, _NUM_SUFFIX_CLASSES + ranks, class_ids)
        return symbols, np.append(self.counts, 0)[ranks]

    def log10_within_class(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log10 P(token | symbol) for tokens with the given symbols and counts."""
        probs = (counts + 1) / self.class_sizes.take(symbols, mode="clip")
        return np.where(symbols < _NUM_SUFFIX_CLASSES, np.log10(probs), 0.0)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, split each text into words and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def count_tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """Return a staged DataFrame of each distinct ``token`` and its ``count``."""

    def count_batch(texts: pa.Array) -> dict:
        tokens = tokenize_texts(texts)
        return {"token": tokens.vocabulary, "n": np.bincount(tokens.codes)}

    partial_counts = map_texts(
        docs, text_col, count_batch, "token string, n long", CHUNK_BYTES
    )
    return staged(partial_counts.groupBy("token").agg(F.sum("n").alias("count")))


def build_lexicon(
    vocabulary: DataFrame, max_tokens: int, max_dedicated: int, min_dedicated_count: int
) -> Lexicon:
    """Collect up to ``max_tokens`` most frequent tokens and aggregate rare tokens by suffix class."""
    histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("count"))
    )
    histogram = histogram.limit(max_tokens + 1).toArrow()

    def get_count_cutoff(limit: int) -> int:
        """Return an exclusive count cutoff. Ties are kept or dropped together, so need no ordering."""
        return int(
            histogram["count"]
            .to_numpy()[np.cumsum(histogram["n"]) > limit]
            .max(initial=0)
        )

    lexicon_cutoff = get_count_cutoff(max_tokens)
    dedicated_cutoff = max(
        lexicon_cutoff, get_count_cutoff(max_dedicated), min_dedicated_count - 1
    )
    top_tokens = vocabulary.filter(F.col("count") > lexicon_cutoff).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    counts = top_tokens["count"].to_numpy()
    dedicated_counts = counts[counts > dedicated_cutoff]

    rare_tokens = vocabulary.filter(F.col("count") <= dedicated_cutoff)
    class_totals, distinct_counts = np.zeros((2, _NUM_SUFFIX_CLASSES), np.int64)
    for class_id, total, n in (
        rare_tokens.groupBy(_suffix_class()).agg(F.sum("count"), F.count("*")).collect()
    ):
        class_totals[class_id], distinct_counts[class_id] = total, n
    return Lexicon(
        tokens=top_tokens["token"].combine_chunks(),
        counts=counts,
        n_own=len(dedicated_counts),
        frequencies=np.r_[class_totals, dedicated_counts],
        class_sizes=class_totals + distinct_counts + 1,
        n_distinct=len(dedicated_counts) + int(distinct_counts.sum()),
    )


def _suffix_class() -> Column:
    return (
        F.crc32(F.right("token", F.lit(_SUFFIX_LENGTH)).cast("binary"))
        % _NUM_SUFFIX_CLASSES
    )
