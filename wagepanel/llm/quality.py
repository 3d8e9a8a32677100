"""Quality filters that reject short or repetitive documents.

Maximal repeats are found with a suffix array over each document's words. The rules limit the
fraction of the document covered by repeats and the length of the longest repeat. Documents in a
chunk share one suffix array but use disjoint symbols, so a repeat never crosses a document
boundary. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wagepanel.llm.batches import (
    TokenizedTexts,
    apply_to_texts,
    segment_sums,
    split_words,
)
from wagepanel.llm.columns import with_struct_fields
from wagepanel.llm.suffix_array import find_maximal_repeats

_SYMBOLS = b"#*$%&|<>"

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, repeat_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length and repetition.

    A repeat is a sequence of at least ``min_repeat`` words that occurs more than once in a text,
    including overlapping occurrences.

    A document fails the base rules if it has fewer than ``min_words`` words or repeats cover more
    than ``max_word_percent`` of its words. It is also rejected if repeats cover more than
    ``max_char_percent`` of the characters in its words, or any repeat exceeds ``max_repeat`` words.
    """

    min_words: int = 10
    min_repeat: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 30
    max_repeat: int = 200


def assess_quality(
    docs_df: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags, replacing existing columns with the same names.

    ``n_words`` and ``word_chars`` count words and their code points; ``n_repeat_words`` and
    ``repeat_chars`` count those inside repeats. ``longest_repeat`` is measured in words.
    ``n_symbols`` counts markup-like characters and ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line; both are for reporting only. ``base_failed`` and ``kept`` are the
    pass/fail flags.

    Null text is treated as empty: all its metrics are 0 and it is rejected. Rows are evaluated
    independently, so duplicate rows and nulls in other columns are preserved.
    """
    return with_struct_fields(docs_df, _quality_metrics_column(text_col, rules))


def filter_quality_documents(
    docs_df: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, without adding any columns."""
    return docs_df.filter(_quality_metrics_column(text_col, rules)["kept"])


def _quality_metrics_column(text_col: str, rules: QualityRules) -> Column:
    return apply_to_texts(
        text_col, lambda: partial(_compute_quality_metrics, rules), _SCHEMA
    )


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> list:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    in_repeat, longest_repeat = _find_repeats(words, rules.min_repeat)
    n_words = words.counts
    n_repeat_words = segment_sums(in_repeat, words.offsets)
    word_chars, repeat_chars = (
        segment_sums(values, words.offsets) for values in (lengths, lengths * in_repeat)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_word_percent * n_words
    )
    within_limits = (100 * repeat_chars <= rules.max_char_percent * word_chars) & (
        longest_repeat <= rules.max_repeat
    )
    raw_texts = texts.cast(pa.binary()).to_pylist()
    return [
        n_words,
        word_chars,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words,
        base_failed,
        within_limits & ~base_failed,
        repeat_chars,
        longest_repeat,
    ]


def _find_repeats(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words inside repeats and the length of each text's longest repeat."""
    n_texts = len(words.counts)
    end_code = len(words.vocabulary)
    codes = np.insert(words.codes, words.offsets[1:], end_code)
    text_idx = np.repeat(np.arange(n_texts), words.counts + 1)
    starts, lengths = find_maximal_repeats(
        text_idx * (end_code + 1) + codes, min_length
    )
    repeat_ends = np.zeros(len(codes), np.int64)
    repeat_ends[starts] = starts + lengths
    in_repeat = np.maximum.accumulate(repeat_ends) > np.arange(len(codes))
    longest_repeat = np.zeros(n_texts, np.int64)
    np.maximum.at(longest_repeat, text_idx[starts], lengths)
    return in_repeat[codes != end_code], longest_repeat


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
