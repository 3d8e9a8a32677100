"""Helpers for vectorised processing of a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wagepanel.llm.columns import sanitize_text

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 2**20

# Each task holds several copies of a batch off-heap, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Maps a chunk of texts to output columns, each with one value per text.
Kernel = Callable[[pa.Array], Sequence]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]


def apply_to_texts(
    text_column: str,
    make_kernel: Callable[[], Kernel],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column from whole texts. Each task reuses one kernel for all its chunks."""
    _limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for chunk in text_chunks(texts, chunk_bytes):
                columns = zip(kernel(texts[chunk]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(compute, return_type)(sanitize_text(text_column))


def map_texts(
    docs_df: DataFrame,
    text_column: str,
    transform: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of whole texts to zero or more rows; ``transform`` returns a dict of columns."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch[0], chunk_bytes):
                yield pa.record_batch(transform(batch[0][chunk]))

    _limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(sanitize_text(text_column).alias("text")).mapInArrow(
        compute, schema
    )


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about ``chunk_bytes`` each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices totalling at most ``max_size``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash of every ``k``-word n-gram within a text, and the per-text offsets."""
    num_windows = max(len(hashes) - k + 1, 0)
    rolling_hashes = np.zeros(num_windows, np.uint64)
    for i in range(k):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + hashes[i : i + num_windows]
    counts = np.maximum(np.diff(offsets) - k + 1, 0)
    return rolling_hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(
        counts
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
