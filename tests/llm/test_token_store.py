"""Test that the token store holds the tokenizer's IDs in order and supports selective reads."""

import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.checks import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows
from wagepanel.errors import MissingTableError
from wagepanel.llm import queries
from wagepanel.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from wagepanel.llm.word_tokenizer import WordTokenizer
from wagepanel.storage import read_table

FRAGMENTS = [*"aZsé.,' \n\x01\x0b\x1c\x85\xa0́̌JİΣ1", "<|endoftext|>", "<|ENDOFTEXT|>"]
texts = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.STORE_VOCABULARY}"


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def by_word(library):
    return WordTokenizer(library.to_str())


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(some=st.lists(texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(library, by_word, some):
    assert by_word.by_word
    actual = by_word.encode(pa.array(["skipped.", *some])[1:])
    assert actual.to_pylist() == [reference_token_ids(library, text) for text in some]


def test_case_and_whitespace_preserving_tokenizer_encodes_whole_texts(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    actual = WordTokenizer(tokenizer.to_str()).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert actual.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_token_store_matches_reference_tokenizer(spark, corpus, library):
    expected, offset = [], 0
    for doc_id, text, _ in sorted(
        read_rows(corpus), key=lambda row: (row[0] is not None, row[0])
    ):
        ids = [*reference_token_ids(library, text), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_same_rows(collect_rows(queries.token_store(spark, corpus)), expected)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_shards_are_sorted_encoded_and_indexed(
    spark, sample_corpus, tokenizer_file, tmp_path, encoding, stored_as
):
    docs = read_table(spark, sample_corpus, "documents")
    layout = StorageLayout(
        encoding, text_bytes_per_shard=2**20, row_group_bytes=2**15, page_bytes=2**12
    )
    write_token_store(docs, str(tmp_path), tokenizer_file, 2, layout=layout)
    files = [
        pq.ParquetFile(path) for path in sorted(Path(tmp_path, "shards").glob("part-*"))
    ]
    doc_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert doc_ids == sorted(row[0] for row in read_rows(sample_corpus))
    assert sum(file.num_row_groups for file in files) > len(files)
    row_group = files[0].metadata.row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    assert stored_as in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_predicate_pushdown_column_pruning_and_range_reads(
    spark, odd_corpus, tokenizer_file, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    docs = read_table(spark, odd_corpus, "documents")
    path = str(tmp_path)
    write_token_store(docs, path, tokenizer_file, 2, metadata=["source", "shard"])
    store_df = read_token_store(spark, path)
    lengths_df = store_df.filter("doc_id = 3").select(
        "n_tokens", "meta.source", "meta.shard"
    )
    assert collect_rows(lengths_df) == [(2, "ñews", "shard")]
    assert "EqualTo(doc_id,3)" in get_executed_plan(
        lengths_df
    ) and "token_ids" not in get_executed_plan(lengths_df)
    all_rows = store_df.collect()
    total = sum(row.n_tokens for row in all_rows)
    for start, stop in [
        (0, 1),
        (90, 400),
        (total - 500, total + 9),
        (total, total + 1),
    ]:
        expected = [
            r.start for r in all_rows if r.start < stop and r.start + r.n_tokens > start
        ]
        actual = read_token_range(spark, path, start, stop).select("start").collect()
        assert sorted(row.start for row in actual) == sorted(expected)


def test_duplicate_rows_are_distributed_across_shards(spark, tokenizer_file, tmp_path):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    write_token_store(
        docs, str(tmp_path), tokenizer_file, 2, layout=StorageLayout("delta", 5000)
    )
    assert pq.read_table(tmp_path / "manifest")["n_docs"].to_numpy().max() <= 1000
    offset_rows = read_token_store(spark, str(tmp_path)).select("start").collect()
    assert sorted(row.start for row in offset_rows) == list(range(0, 12_000, 3))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, str(tmp_path), tokenizer_file, 2)


def test_read_raises_when_manifest_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        read_token_store(spark, str(tmp_path))
