"""Test the hidden Markov model against brute-force path enumeration and on held-out texts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    make_document_rows,
    read_rows,
    split_ascii_words,
    write_documents,
)
from wagepanel.llm import queries
from wagepanel.llm.hmm import Hmm
from wagepanel.llm.language_model import HmmSettings, score_texts, train_language_model
from wagepanel.operators.frames import create_local_df
from wagepanel.storage import read_table

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]
FLAT = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(seq) for seq in SEQUENCES])
SMALL_HMM = Hmm.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))


def enumerate_state_paths(hmm, symbols):
    """Yield each state path with the joint probability of that path and ``symbols``."""
    for states in product(range(len(hmm.start)), repeat=len(symbols)):
        transition_prob = math.prod(
            hmm.transitions[a, b] for a, b in zip(states, states[1:])
        )
        yield states, hmm.start[states[0]] * transition_prob * hmm.emissions[
            symbols, states
        ].prod()


def unigram_scores(rows):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
            [*split_ascii_words(ascii_lower(text)), None],
        )
        for doc_id, text, _ in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, held_out, tokens in docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), n_train_tokens, score


def test_forward_algorithm_matches_brute_force():
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(SMALL_HMM, seq)))
        for seq in SEQUENCES
    ]
    np.testing.assert_allclose(SMALL_HMM.log10_likelihoods(FLAT, LENGTHS), expected)


def test_expected_counts_match_brute_force():
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(SMALL_HMM, symbols))
        for states, p in enumerate_state_paths(SMALL_HMM, symbols):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, states * 2), p / likelihood)
    np.testing.assert_allclose(
        SMALL_HMM.expected_counts(FLAT, LENGTHS), expected, rtol=1e-5
    )


def test_each_em_iteration_increases_likelihood():
    hmm, log_likelihoods = SMALL_HMM, []
    for _ in range(6):
        log_likelihoods.append(hmm.log10_likelihoods(FLAT, LENGTHS).sum())
        hmm = Hmm.from_counts(hmm.expected_counts(FLAT, LENGTHS))
    assert (np.diff(log_likelihoods) > 0).all()


def test_query_matches_unigram_reference_and_scores_every_row(
    spark, corpus, sample_corpus
):
    scores = queries.hmm_scores(spark, corpus).collect()
    assert_same_rows([row[:6] for row in scores], unigram_scores(read_rows(corpus)))
    assert all(-math.inf < row.score < 0 for row in scores)
    if corpus == sample_corpus:
        assert (
            np.mean([row.score > row.base_score for row in scores if row.held_out])
            > 0.9
        )


def test_model_learns_word_order_and_probabilities_sum_to_one(spark, tmp_path):
    rng = random.Random(0)
    word_classes = [("the", "a"), ("cat", "dog", "hen"), ("sees", "bites")]
    texts = [
        " ".join(rng.choice(words) for words in word_classes * 8) + f" rare{i}"
        for i in range(300)
    ]
    docs = read_table(
        spark, write_documents(tmp_path, make_document_rows(texts)), "documents"
    )
    model = train_language_model(
        docs, settings=HmmSettings(iterations=12, smoothing=0.01)
    )
    eval_rows = [(1, "a dog bites the hen sees"), (2, "sees hen the bites dog a")]
    scored_df = score_texts(
        create_local_df(spark, eval_rows, "doc_id long, text string"), model
    )
    ordered_row, reversed_row = scored_df.orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.score > reversed_row.score + 1

    symbols, counts = model.lexicon.look_up(pa.array(model.vocabulary.toPandas().token))
    in_vocab_prob = (
        10 ** model.lexicon.log10_within_class(symbols, counts)
        @ model.hmm.emissions[symbols]
    )
    class_sizes = model.lexicon.class_sizes
    np.testing.assert_allclose(
        in_vocab_prob + (1 / class_sizes) @ model.hmm.emissions[: len(class_sizes)], 1
    )


def test_scores_are_independent_of_lexicon_size_and_partitioning(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    settings = HmmSettings(iterations=2, own_symbols=20)
    full_model = train_language_model(docs, settings=settings)
    capped_model = train_language_model(
        docs.repartition(5), settings=replace(settings, lexicon_tokens=50)
    )
    assert len(capped_model.lexicon.tokens) <= 50 < len(full_model.lexicon.tokens)
    full_df, capped_df = (
        score_texts(docs, model).orderBy("doc_id")
        for model in (full_model, capped_model)
    )
    np.testing.assert_allclose(full_df.toPandas(), capped_df.toPandas(), rtol=1e-5)


def test_scores_documents_with_empty_training_set(spark, tmp_path):
    held_out_id = next(i for i in range(99) if zlib.crc32(b"%d" % i) % 7 == 2)
    corpus_dir = write_documents(tmp_path, [(held_out_id, "never seen", None)])
    (row,) = queries.hmm_scores(spark, corpus_dir).collect()
    assert row == pytest.approx(
        (held_out_id, True, 3, 0, 0, 0.0, -3 * math.log10(1024))
    )
