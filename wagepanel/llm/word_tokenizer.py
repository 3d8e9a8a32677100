"""Encode texts with the ``tokenizers`` library, caching the token IDs of each distinct word."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wagepanel.llm.batches import split_words
from wagepanel.llm.piece_cache import PieceCache

# Detects tokenizers that preserve case or whitespace, or merge tokens across word boundaries.
_PROBE_TEXT = "  It's  New York,\tof the U.S.A... isn't it?\n\nÉté, 1,5 km. A.b,c \r\n"

# Delimits words batched into a single encode call, which is twice as fast as one call per word.
_SEPARATOR = "\x01"

# The lowest UTF-8 leading byte of any combining mark.
_FIRST_MARK_BYTE = 0xCC


class WordTokenizer:
    """Produces the IDs of ``Tokenizer.encode`` without added special tokens, padding or truncation.

    The library takes microseconds per word. If the tokenizer lowercases, drops whitespace and
    splits words from punctuation, a word's IDs are independent of its context and are cached.
    Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = PieceCache(self._encode_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        self._separator_ids, expected_ids = self._encode_whole([_SEPARATOR, probe])
        self.by_word = self._encode_by_word(pa.array([probe])).to_pylist() == [
            expected_ids
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        return pa.array(self._encode_whole(texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(split_words(_normalise_texts(texts)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, skipping normalisation and pre-tokenization for those with only a-z."""
        plain_mask = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        other_words = [
            word for word, is_plain in zip(words, plain_mask) if not is_plain
        ]
        tokenize = self._tokenizer.model.tokenize
        other_ids = iter(self._encode_together(other_words))
        ids_per_word = [
            [token.id for token in tokenize(word)] if is_plain else next(other_ids)
            for word, is_plain in zip(words, plain_mask)
        ]
        id_lists = pa.array(ids_per_word, pa.list_(pa.int32()))
        return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()

    def _encode_together(self, words: list[str]) -> list[list[int]]:
        (ids,) = self._encode_whole([f" {_SEPARATOR} ".join([*words, ""])])
        word_ends = np.flatnonzero(np.isin(ids, self._separator_ids)).tolist()
        if len(self._separator_ids) == 1 and len(word_ends) == len(words):
            return [
                ids[prev_end + 1 : end] for prev_end, end in pairwise([-1, *word_ends])
            ]
        return self._encode_whole(words)


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and insert a space between a-z and a full stop or comma."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1]).copy()
    upper_indices = (
        np.flatnonzero((data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))) + 1
    )
    # A combining mark may compose with the lowercase letter but not with the uppercase one.
    can_lowercase = np.isin(data[upper_indices - 1], list(b" \n")) & (
        data[upper_indices + 1] < _FIRST_MARK_BYTE
    )
    data[upper_indices[can_lowercase]] += ord("a") - ord("A")
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    insert_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    new_offsets = (offsets + np.searchsorted(insert_indices, offsets)).astype(np.int32)
    new_data = np.insert(data, insert_indices, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )
