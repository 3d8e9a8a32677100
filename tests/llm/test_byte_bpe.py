"""Test that byte-level BPE matches tiktoken's token ids and round-trips to the original bytes."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, read_rows
from wagepanel.errors import InputError
from wagepanel.llm import queries
from wagepanel.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts
from wagepanel.llm.piece_cache import PieceCache
from wagepanel.operators.frames import create_local_df
from wagepanel.storage import read_table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return ByteBpe.from_file(f"{tokenizer_dir}/{queries.BYTE_VOCABULARY}")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    lines = Path(tokenizer_dir, queries.BYTE_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(vocabulary, *texts):
    pieces = vocabulary.split(pa.array(texts, pa.string()))
    return PieceCache(vocabulary.merge).encode(pieces).to_pylist()


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(" \n\t\xa0\x1c'sdelrv1é!"), min_size=1, max_size=5
    )
)
def test_arbitrary_text_matches_tiktoken(vocabulary, library, texts):
    assert encode(vocabulary, *texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_unicode_splitting_matches_tiktoken(vocabulary, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    text = "".join(f"a{character}'s" for character in characters)
    assert encode(vocabulary, text) == [library.encode_ordinary(text)]


@pytest.mark.parametrize("length", [4, 5, 16, 17, 512, 513, 20_000])
def test_matches_tiktoken_across_piece_lengths(vocabulary, library, length):
    texts = ["a" * length, "".join(random.Random(length).choices("aethins", k=length))]
    assert encode(vocabulary, *texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    small_vocabulary = ByteBpe(
        SINGLE_BYTES | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    )
    assert encode(small_vocabulary, "aaa", "abc", "xyz", "xyzx") == [
        [257, 97],
        [97, 256],
        [259],
        [*b"xyzx"],
    ]


def test_encodes_correctly_after_full_cache_resets(vocabulary, library):
    cache = PieceCache(vocabulary.merge, capacity=50)
    for text in (generate_text(100, seed) for seed in range(3)):
        token_ids = cache.encode(vocabulary.split(pa.array([text])))
        assert token_ids.to_pylist() == [library.encode_ordinary(text)]


def test_query_matches_tiktoken(spark, corpus, library):
    expected = []
    for doc_id, text, _ in read_rows(corpus):
        token_ids = library.encode_ordinary(text or "")
        joined_ids = " ".join(map(str, token_ids))
        digests = (
            sha256(value.encode()).hexdigest() for value in (joined_ids, text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(collect_rows(queries.byte_bpe_round_trip(spark, corpus)), expected)


def test_token_ids_decode_to_original_text(spark, odd_corpus, vocabulary):
    encoded_df = encode_texts(read_table(spark, odd_corpus, "documents"), vocabulary)
    for text, decoded in collect_rows(
        decode_tokens(encoded_df, vocabulary).select("text", "decoded")
    ):
        assert decoded == (text or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    rows = [[None], [[]], [[104, 255]], [[104, 256]], [[-1]], [[None]]]
    tokens_df = create_local_df(spark, rows, "token_ids array<int>")
    decoded_df = decode_tokens(tokens_df, ByteBpe(SINGLE_BYTES))
    assert [row[1] for row in collect_rows(decoded_df)] == [
        b"",
        b"",
        b"h\xff",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InputError, match="every byte"):
        ByteBpe({b"a": 0})
