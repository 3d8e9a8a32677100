"""Queries that run each operator on its full input table with production settings.

Each query takes a SparkSession and the directory containing the ``documents``, ``embeddings`` and
``pages`` tables, and returns one row per input row. Large outputs are reported as digests so that
runs can be compared cheaply. Vocabularies are read from ``tokenizer_dir``, which defaults to the
TOKENIZER_DIR environment variable.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.llm.batches import flatten_list_array
from wagepanel.llm.byte_bpe import ByteBpe, encode_texts
from wagepanel.llm.embedding_duplicates import group_similar_vectors
from wagepanel.llm.language_model import score_texts, train_language_model
from wagepanel.llm.license_scan import find_licenses
from wagepanel.llm.license_templates import BASE_PHRASES
from wagepanel.llm.main_text import extract_main_text, fit_block_classifier
from wagepanel.llm.mixing import Mixture, plan_mixture, cyclic_weights
from wagepanel.llm.near_duplicates import group_near_duplicates
from wagepanel.llm.quality import assess_quality
from wagepanel.llm.secret_rules import GENERIC_RULES
from wagepanel.llm.secret_scan import find_secrets
from wagepanel.llm.token_store import read_token_store, write_token_store
from wagepanel.storage import resolve_output_folder, read_table

MIXTURE = Mixture(cyclic_weights(5, 2, 1), budget=1.0, max_epochs=3)

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of generic kinds."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.98."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded_df = encode_and_decode(_read_documents(spark, data_dir), tokenizer_dir)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encode_and_decode(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add the ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns."""
    vocabulary = ByteBpe.from_file(
        _resolve_vocabulary_path(tokenizer_dir, BYTE_VOCABULARY)
    )
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(decimal_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode_texts(docs_df, vocabulary, round_trip=True)
        .withColumns(digests)
        .drop("decoded")
    )


def hmm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood, holding out a seventh of the documents from training."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    ).eqNullSafe(2)
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs_df.filter(~F.col("held_out")))
    return score_texts(docs_df, model, keep=("doc_id", "held_out"))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its length in code points."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""

    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(token_ids)
        sequences = (
            ids[start:stop].astype("<u4") for start, stop in pairwise(offsets.tolist())
        )
        return pa.array(map(zlib.crc32, sequences), pa.int64())

    path = resolve_output_folder(spark, output_dir, "token_store")
    tokenizer_file = _resolve_vocabulary_path(tokenizer_dir, STORE_VOCABULARY)
    write_token_store(
        _read_documents(spark, data_dir), path, tokenizer_file, STORE_END_ID
    )
    checksum = F.arrow_udf(compute_checksums, "long")("token_ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality pass/fail flags."""
    return assess_quality(_read_documents(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mixture the size of the corpus."""
    plan_df = plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest match score."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.col(matches_col)["label"])), ","
        )

    base_matches = F.filter(
        "licenses", lambda match: match.template < len(BASE_PHRASES)
    )
    licenses_df = find_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
