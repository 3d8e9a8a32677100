"""Detect license text in documents using n-gram diagonal voting.

The rolling hash of every word n-gram is joined to the positions of that n-gram in the templates.
Each match votes for its diagonal: its text position minus its template position. A verbatim copy
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes by
one, so neighbouring diagonals are merged. Spans with enough votes are then aligned with their
template word by word. Only the votes and the texts with a candidate span are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wagepanel.errors import InputError
from wagepanel.llm.batches import apply_to_texts, ngram_hashes, list_array, split_words
from wagepanel.llm.columns import sanitize_text, with_struct_fields
from wagepanel.llm.license_templates import TEMPLATES, Template
from wagepanel.operators.frames import create_local_df
from wagepanel.operators.joins import split_by_bloom_filter
from wagepanel.storage import staged

# The template n-grams are broadcast, so the total template size is capped.
MAX_TEMPLATE_WORDS = 1_000_000

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_SCAN_RESULT_SCHEMA = (
    "n_words long,"
    " licenses array<struct<start: long, end: long, template: int, label: string, score: double>>"
)


@dataclass(frozen=True)
class VotingSettings:
    """Fuzzy matching thresholds for license notices. Phrases always require an exact match.

    Votes are cast by n-grams of ``gram_words`` words, or by the whole template if it is shorter.
    Diagonals up to ``max_drift`` apart are merged. A span is verified if a ``min_votes`` fraction
    of the notice's n-grams voted for it, and accepted if it contains a ``min_score`` fraction of
    the notice's words in order.
    """

    gram_words: int = 3
    max_drift: int = 4
    min_votes: float = 0.3
    min_score: float = 0.75


def find_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    settings: VotingSettings = VotingSettings(),
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to ``docs``, replacing existing columns with those names.

    ``licenses`` lists the verified spans in order: zero-based word offsets ``start`` and ``end``
    (exclusive), the ``template`` index, its ``label``, and ``score``, the fraction of its words
    matched. Null or empty texts have no matches. Results depend only on the text, so all rows are
    preserved, including duplicates, regardless of their other columns.
    """
    template_words = [
        _split_normalized_words(template.wording.encode()) for template in templates
    ]
    if (
        not (templates and all(template_words))
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise InputError(
            f"templates need a word each, and {MAX_TEMPLATE_WORDS} in all at most"
        )
    ngram_sizes = [min(len(words), settings.gram_words) for words in template_words]
    hashed_docs = docs.select(
        F.struct("*").alias("row"), F.xxhash64(text_col).alias("text_hash")
    )

    def with_text(df: DataFrame) -> DataFrame:
        return df.withColumn("text", F.col("row")[text_col])

    index = _template_ngrams(docs.sparkSession, templates, ngram_sizes, settings)
    votes = _text_ngrams(with_text(hashed_docs), sorted(set(ngram_sizes))).join(
        F.broadcast(index), "gram"
    )
    spans = staged(_find_candidate_spans(votes))
    candidates, unmatched = split_by_bloom_filter(hashed_docs, spans, ["text_hash"])
    with_spans = candidates.join(spans, "text_hash", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    scanned = with_struct_fields(
        with_text(with_spans), _verify_spans(templates, settings.min_score)
    )
    input_cols = [
        name for name in docs.columns if name.lower() not in ("n_words", "licenses")
    ]
    return scanned.select(
        *(F.col("row")[name].alias(name) for name in input_cols), "n_words", "licenses"
    )


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _rolling_hashes(texts: pa.Array, ngram_sizes: Sequence[int]) -> list[pa.ListArray]:
    """Return the word n-gram hashes of each text, as one list array per n-gram size."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(normalized, pa.string()))
    hashes = words.hashes()
    ngrams = (ngram_hashes(hashes, words.offsets, size) for size in ngram_sizes)
    return [list_array(values.view(np.int64), offsets) for values, offsets in ngrams]


def _text_ngrams(df: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    field_names = [f"runs_of_{size}" for size in ngram_sizes]
    schema = ", ".join(f"{name} array<long>" for name in field_names)
    hashes = apply_to_texts(
        "text", lambda: lambda texts: _rolling_hashes(texts, ngram_sizes), schema
    )
    hashes_by_size = F.array(*(F.col("hashes")[name] for name in field_names))
    return (
        df.select("text_hash", hashes.alias("hashes"))
        .select("text_hash", F.explode(hashes_by_size).alias("grams"))
        .select("text_hash", F.posexplode("grams").alias("position", "gram"))
    )


def _template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_sizes: Sequence[int],
    settings: VotingSettings,
) -> DataFrame:
    rows = []
    for template_id, (template, size) in enumerate(zip(templates, ngram_sizes)):
        (ngrams,) = _rolling_hashes(pa.array([template.wording]), [size])[0].to_pylist()
        max_drift = 0 if template.phrase else settings.max_drift
        required_votes = (
            len(ngrams) if template.phrase else ceil(settings.min_votes * len(ngrams))
        )
        length = len(ngrams) + size - 1
        rows += [
            (ngram, pos, template_id, length, max_drift, required_votes)
            for pos, ngram in enumerate(ngrams)
        ]
    schema = "gram long, place int, template int, length int, drift int, needed int"
    return create_local_df(spark, rows, schema)


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Return the candidate ``spans`` for each text. Votes from duplicate texts count only once."""
    group_cols = ["text_hash", "template", "length", "drift", "needed"]
    diagonals = votes.groupBy(
        *group_cols, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"))
    window = Window.partitionBy("text_hash", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    bands = (
        diagonals.withColumn("opens_band", gap > F.col("drift"))
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias(
                "votes"
            ),
            F.greatest(F.min("diagonal"), F.lit(0)).alias("start"),
            (F.max("diagonal") + F.col("length")).alias("end"),
        )
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "template"))).alias(
        "spans"
    )
    return (
        bands.where(F.col("votes") >= F.col("needed")).groupBy("text_hash").agg(spans)
    )


def _verify_spans(templates: Sequence[Template], min_score: float) -> Column:
    """Return each text's word count and the spans whose words, not just hashes, match a template."""
    template_words = [
        _split_normalized_words(template.wording.encode()) for template in templates
    ]

    def match_spans(text: bytes, spans: list[dict]) -> tuple[int, list[tuple]]:
        words = _split_normalized_words(text)
        matches = set()
        for start, end, template_id in map(dict.values, spans):
            template = templates[template_id]
            expected_words = template_words[template_id]
            alignment = SequenceMatcher(
                None, words[start:end], expected_words, autojunk=False
            )
            blocks = alignment.get_matching_blocks()[:-1]
            score = sum(block.size for block in blocks) / len(expected_words)
            if blocks and score >= (1 if template.phrase else min_score):
                match_start = start + blocks[0].a
                match_end = start + blocks[-1].a + blocks[-1].size
                matches.add(
                    (match_start, match_end, template_id, template.label, score)
                )
        return len(words), sorted(matches)

    def verify(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.binary()), spans.to_pylist())
        return pa.array(
            [match_spans(text.as_py(), text_spans or []) for text, text_spans in pairs],
            arrow_type,
        )

    schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)
    return F.arrow_udf(verify, schema)(sanitize_text("text"), "spans")
