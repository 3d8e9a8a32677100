"""Score texts by their likelihood under a hidden Markov language model trained on the corpus.

Training counts all tokens, materialises the corpus as symbols and runs Baum-Welch on the full
corpus: each task returns expected counts, which Spark aggregates to update the model. The full
vocabulary stays in a DataFrame. Tasks hold only the most frequent tokens in memory, and the rest
are resolved with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepanel.llm.batches import (
    apply_to_texts,
    chunk_by_size,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from wagepanel.llm.columns import with_struct_fields
from wagepanel.llm.hmm import Hmm
from wagepanel.llm.lexicon import (
    CHUNK_BYTES,
    Lexicon,
    build_lexicon,
    count_tokens,
    tokenize_texts,
)
from wagepanel.storage import staged

# Bounds memory use: forward-backward stores two float32 values per state for each symbol.
_SYMBOLS_PER_BATCH = 2**18

_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, score double, unresolved array<string>"


@dataclass(frozen=True)
class HmmSettings:
    """Model hyperparameters and per-task size limits.

    Up to ``own_symbols`` tokens that occur at least ``min_own_count`` times get dedicated emission
    probabilities. Tasks hold counts for up to ``lexicon_tokens`` tokens in memory; above
    ``own_symbols``, this affects speed but not scores. Training splits each text into consecutive
    windows of ``window`` tokens to bound memory use; scoring never splits a text. Each state's
    emissions are smoothed towards the corpus frequencies by ``smoothing`` pseudocounts per symbol.
    """

    states: int = 12
    iterations: int = 5
    own_symbols: int = 2**14
    min_own_count: int = 3
    lexicon_tokens: int = 2**18
    window: int = 512
    smoothing: float = 0.25
    seed: int = 0


class LanguageModel(NamedTuple):
    """A trained model. ``vocabulary`` is the table of all training tokens with their counts."""

    hmm: Hmm
    lexicon: Lexicon
    vocabulary: DataFrame


def train_language_model(
    docs: DataFrame, text_col: str = "text", settings: HmmSettings = HmmSettings()
) -> LanguageModel:
    """Train a language model on all tokens in ``docs``.

    A null text contributes only the end token, and rows are not deduplicated. Empty input produces
    a model that is uniform over the suffix classes.
    """
    vocabulary = count_tokens(docs, text_col)
    lexicon = build_lexicon(
        vocabulary,
        settings.lexicon_tokens,
        settings.own_symbols,
        settings.min_own_count,
    )
    windows = _materialize_windows(docs, text_col, lexicon, settings.window)
    smoothed = lexicon.frequencies + 1.0
    prior = np.r_[
        np.ones(1 + settings.states), settings.smoothing * smoothed / smoothed.mean()
    ]
    hmm = Hmm.random(smoothed, settings.states, settings.seed)
    for _ in range(settings.iterations):
        hmm = Hmm.from_counts(_expected_counts(windows, hmm) + prior[:, None])
    return LanguageModel(hmm, lexicon, vocabulary)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and scores for each row. Scores replace columns of the same name.

    ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and
    ``train_tokens`` is the size of the training corpus. ``score`` is the model's log10 probability
    of the whole text, and ``base_score`` is an add-one smoothed unigram baseline. A null text is
    scored as just the end token. Rows are scored independently, regardless of their keys.
    """
    lexicon = model.lexicon
    score_fn = partial(_score_with_lexicon, model.hmm, lexicon)
    input_df = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    scored_df = with_struct_fields(
        input_df,
        apply_to_texts("text", lambda: score_fn, _PARTIAL_SCORES_SCHEMA, CHUNK_BYTES),
    )
    scored_df = staged(
        scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    # In both models, an out-of-lexicon token's probability is proportional to its count plus one.
    rare_token_stats = (
        scored_df.select("row", F.explode("unresolved").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    joined_df = scored_df.join(rare_token_stats, "row", "left").fillna(
        0, ["n_rare", "log_rare"]
    )
    log_total = float(np.log10(lexicon.n_tokens + lexicon.n_distinct + 1))
    base_score = F.col("log_counts") + F.col("log_rare") - F.col("n_tokens") * log_total
    return joined_df.select(
        *(
            F.col("kept")[name].alias(name)
            for name in keep
            if name.lower() not in _SCORE_COLUMNS
        ),
        "n_tokens",
        (F.col("n_known") + F.col("n_rare")).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("score") + F.col("log_rare")).alias("score"),
    )


def _materialize_windows(
    docs: DataFrame, text_col: str, lexicon: Lexicon, window_size: int
) -> DataFrame:
    """Stage the corpus as rows of up to ``window_size`` packed symbols to avoid re-tokenising it."""
    packed_dtype = _packed_type(len(lexicon.frequencies))

    def encode_windows(texts: pa.Array) -> dict:
        tokens = tokenize_texts(texts)
        symbols = lexicon.look_up(tokens.vocabulary)[0].astype(packed_dtype)[
            tokens.codes
        ]
        n_windows = -(-tokens.counts // window_size)
        window_offsets = window_size * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        starts = np.repeat(tokens.offsets[:-1], n_windows) + window_offsets
        return {
            "symbols": [window.tobytes() for window in np.split(symbols, starts[1:])]
        }

    return staged(
        map_texts(docs, text_col, encode_windows, "symbols binary", CHUNK_BYTES)
    )


def _expected_counts(windows: DataFrame, hmm: Hmm) -> np.ndarray:
    """Run one E-step over all partitions, collecting only model-sized totals to the driver."""
    n_symbols, n_states = hmm.emissions.shape
    shape = (1 + n_states + n_symbols, n_states)
    state_cols = [f"state_{i}" for i in range(n_states)]
    packed_dtype = _packed_type(n_symbols)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            packed = batch[0].to_pylist()
            lengths = np.array([len(row) for row in packed]) // packed_dtype.itemsize
            for chunk in chunk_by_size(lengths, _SYMBOLS_PER_BATCH):
                symbols = np.frombuffer(b"".join(packed[chunk]), packed_dtype)
                counts += hmm.expected_counts(symbols, lengths[chunk])
        row_ids = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_ids, *counts[row_ids].T.astype(np.float32)], ["row", *state_cols]
        )

    schema = ", ".join(["row long", *(f"{name} float" for name in state_cols)])
    row_ids, *sums = (
        windows.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    counts = np.zeros(shape)
    counts[row_ids.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return counts


def _packed_type(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols).newbyteorder("<")


def _score_with_lexicon(hmm: Hmm, lexicon: Lexicon, texts: pa.Array) -> list:
    """Return partial scores that treat out-of-lexicon tokens as unseen, along with those tokens."""
    tokens = tokenize_texts(texts)
    symbols, counts = lexicon.look_up(tokens.vocabulary)
    is_unresolved = (counts == 0)[tokens.codes]

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values[tokens.codes], tokens.offsets[:-1])

    hmm_scores = hmm.log10_likelihoods(symbols[tokens.codes], tokens.counts)
    unresolved = tokens.vocabulary.take(tokens.codes[is_unresolved])
    return [
        tokens.counts,
        segment_sums(~is_unresolved, tokens.offsets),
        sum_per_text(np.log10(counts + 1)),
        hmm_scores + sum_per_text(lexicon.log10_within_class(symbols, counts)),
        list_array(unresolved, lengths_to_offsets(is_unresolved)[tokens.offsets]),
    ]
