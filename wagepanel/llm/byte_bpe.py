"""Byte-level BPE encoding and decoding in a single pass, without a shuffle."""

import base64
import re
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepanel.errors import InputError
from wagepanel.llm.batches import (
    Kernel,
    TokenizedTexts,
    apply_to_texts,
    list_array,
    lengths_to_offsets,
)
from wagepanel.llm.columns import with_struct_fields
from wagepanel.llm.pair_merging import PairTable, merge_pieces
from wagepanel.llm.piece_cache import PieceCache

# GPT-2 pre-tokenization pattern. BPE merges are applied to each piece separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of letters and digits added after Unicode 16. tiktoken pre-tokenizes with that
# version, so it treats them as symbols, like any unassigned character.
_AFTER_UNICODE_16 = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED"
    " 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_AFTER_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(r" ?(\w+)", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
    + "]"
)


class ByteBpe:
    """A byte-level BPE tokenizer whose token ids are also merge ranks. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError("a byte-level vocabulary must have a token for every byte")
        self._ranks = dict(ranks)
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Pre-tokenize each text into pieces."""
        pieces = [self._pieces(text) for text in texts.to_pylist()]
        encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ).dictionary_encode()
        offsets = lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
        return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids and the token count per piece."""
        return merge_pieces(
            [piece.encode() for piece in pieces], self._ranks, self._pairs
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            list_array(tokens, lengths_to_offsets(ids.value_lengths().to_numpy())), b""
        )

    def _pieces(self, text: str) -> list[str]:
        is_latin1 = len(text.encode("latin-1", "ignore")) == len(text)
        if is_latin1 or not _AFTER_UNICODE_16_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked = _AFTER_UNICODE_16_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def encode_texts(
    docs_df: DataFrame,
    tokenizer: ByteBpe,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, their bytes as ``decoded``.

    A null or empty text yields an empty list. All rows are preserved, including duplicates,
    regardless of their other columns. Existing columns with the output names are replaced.
    """

    def make_kernel() -> Kernel:
        cache = PieceCache(tokenizer.merge)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = cache.encode(tokenizer.split(texts))
            return [ids, tokenizer.decode(ids)] if round_trip else [ids]

        return encode

    schema = "token_ids array<int>" + ", decoded binary" * round_trip
    return with_struct_fields(docs_df, apply_to_texts(text_column, make_kernel, schema))


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may contain invalid UTF-8.

    A null list is treated as empty. A list with a null or unknown id decodes to null.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    token_ids = F.coalesce(
        F.col(ids_column).cast("array<int>"), F.array().cast("array<int>")
    )
    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(token_ids))
