"""Store a tokenized corpus in Parquet list columns, optimized for selective reads.

    shards/     one file per range of document ids, one row per document, in ascending order
    manifest/   one row per shard, with the total token count of all preceding shards

Row groups and pages are kept small, and Parquet's page indexes record each page's range of document
ids and token offsets. Reads that filter by document or token range therefore decode only the
matching pages, and reads that select only lengths or metadata skip the token ids entirely.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagepanel.llm.batches import Kernel, apply_to_texts, flatten_list_array, list_array
from wagepanel.llm.columns import sanitize_text, with_struct_fields
from wagepanel.llm.word_tokenizer import WordTokenizer
from wagepanel.storage import join_path, require_exists

# Caps the size of the manifest, which is summed in a single task and broadcast. Once the cap is
# reached, shards get larger instead.
MAX_SHARDS = 1_000_000

_ENCODED_SCHEMA = "shard_start long, shard_end long, token_ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Size and encoding settings for the Parquet files.

    With "dictionary" encoding, the bit width depends on the number of distinct ids in the row
    group. "delta" encoding needs no dictionary page, which suits vocabularies of over 250,000 ids.
    Document ids and token offsets are ascending, so they are always delta-encoded.
    """

    encoding: str = "dictionary"
    text_bytes_per_shard: int = 128 * 2**20
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    rows_per_page: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.rows_per_page,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write a store to ``path``, which must not exist.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library format. The ``metadata``
    columns are stored in a ``meta`` struct alongside the ids; other columns are dropped. Null or
    empty text is encoded as just ``end_id``. Null keys sort first. Rows with duplicate keys are all
    written, ordered by text hash, and may span shards. Empty input produces an empty store.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def make_kernel() -> Kernel:
        tokenizer, tokens_written = WordTokenizer(tokenizer_json), 0

        def encode(texts: pa.Array) -> list:
            nonlocal tokens_written
            ids, offsets = flatten_list_array(tokenizer.encode(texts))
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            shard_offsets, tokens_written = (
                tokens_written + offsets,
                tokens_written + len(ids),
            )
            return [shard_offsets[:-1], shard_offsets[1:], list_array(ids, offsets)]

        return encode

    meta_cols = [F.struct(*metadata).alias("meta")] if metadata else []
    input_df = docs_df.select(
        F.col(key_col).alias("doc_id"),
        sanitize_text(text_col).alias("text"),
        *meta_cols,
    )
    # Include the partition id so that even identical rows can be spread across shards.
    tie_break = F.struct(F.xxhash64("text"), F.spark_partition_id())
    sorted_df = (
        input_df.withColumn("tie_break", tie_break)
        .repartitionByRange(_shard_count(input_df, layout), "doc_id", "tie_break")
        .sortWithinPartitions("doc_id", "tie_break")
    )
    shards_df = with_struct_fields(
        sorted_df, apply_to_texts("text", make_kernel, _ENCODED_SCHEMA)
    )
    shards_df = shards_df.withColumn("shard", F.spark_partition_id()).drop(
        "text", "tie_break"
    )
    shards_df.write.options(**layout.writer_options()).parquet(
        join_path(path, "shards")
    )
    _build_manifest(
        docs_df.sparkSession.read.parquet(join_path(path, "shards"))
    ).write.parquet(join_path(path, "manifest"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Includes ``meta`` if it was written. Filters on ``doc_id`` are pushed down to the page indexes.
    """
    return _with_positions(*_open(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_token_store``, but read only the documents with tokens in ``[start, stop)``."""
    shards_df, manifest_df = _open(spark, path)
    offset = F.col("tokens_before")
    overlapping_df = manifest_df.filter(
        (offset < stop) & (offset + F.col("n_tokens") > start)
    )
    shard_position = F.struct("shard", "tokens_before")
    first, last = overlapping_df.agg(
        F.min(shard_position), F.max(shard_position)
    ).first()
    if first is None or start >= stop:
        return _with_positions(shards_df.filter(F.lit(False)), manifest_df)
    shard = F.col("shard")
    overlaps_range = (
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (F.col("shard_end") > start - first.tokens_before))
        & ((shard < last.shard) | (F.col("shard_start") < stop - last.tokens_before))
    )
    return _with_positions(shards_df.filter(overlaps_range), manifest_df)


def _shard_count(df: DataFrame, layout: StorageLayout) -> int:
    """Compute the shard count from the text size, rounded up to a multiple of the core count."""
    total_bytes = df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        MAX_SHARDS, n_cores * ceil(total_bytes / layout.text_bytes_per_shard / n_cores)
    )


def _build_manifest(shards_df: DataFrame) -> DataFrame:
    shard_stats_df = shards_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.max("shard_end").alias("n_tokens"),
    )
    tokens_before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return shard_stats_df.withColumn("tokens_before", tokens_before)


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the shards and manifest. The manifest is written last, so it marks a complete store."""
    manifest_df = spark.read.parquet(require_exists(spark, join_path(path, "manifest")))
    return spark.read.parquet(join_path(path, "shards")), manifest_df


def _with_positions(shards_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    return shards_df.join(
        F.broadcast(manifest_df.select("shard", "tokens_before")), "shard"
    ).select(
        "doc_id",
        (F.col("tokens_before") + F.col("shard_start")).alias("start"),
        (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
        *(name for name in ("token_ids", "meta") if name in shards_df.columns),
    )
