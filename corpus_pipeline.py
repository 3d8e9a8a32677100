"""From raw documents to a tokenised training mix, in five stages.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns. ``run`` materialises each stage's output as Parquet and
reads it back, so completed stages are never recomputed, even after executor loss.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.llm.columns import unique_column_name
from wagepanel.llm.mixing import mix_sources
from wagepanel.llm.near_duplicates import drop_near_duplicates
from wagepanel.llm.quality import filter_quality_documents
from wagepanel.llm.queries import MIXTURE, encode_and_decode
from wagepanel.llm.secret_scan import redact_secrets
from wagepanel.session import build_session
from wagepanel.storage import resolve_output_folder, read_table, table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or too repetitive."""
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping a single row with the smallest id from each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted rows only."""
    original_text_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    is_redacted = F.col("text") != F.col(original_text_col)
    n_chars = F.when(is_redacted, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times."""
    return mix_sources(docs, MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded bytes."""
    encoded_df = encode_and_decode(docs.select("doc_id", "text", "source"))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a table named after it to ``output_dir``; these tables must not already exist.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    resolved_output_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(resolved_output_dir, name))
        docs = read_table(spark, resolved_output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the stages' tables")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.data, folders.output)
