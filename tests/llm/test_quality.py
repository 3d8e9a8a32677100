"""Test suffix arrays, maximal repeats and quality rules against reference implementations."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    read_rows,
    split_ascii_words,
    write_documents,
)
from wagepanel.llm import queries
from wagepanel.llm.quality import assess_quality, filter_quality_documents
from wagepanel.llm.suffix_array import lcp_array, find_maximal_repeats, suffix_array
from wagepanel.storage import read_table

sequences = st.lists(st.integers(0, 2), max_size=60).map(lambda symbols: [*symbols, 3])


def reference_quality_metrics(text):
    words = split_ascii_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


@given(sequences)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_starts = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_starts]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert lcp_array(np.array(symbols), suffix_starts).tolist() == [0, *lcp_lengths]


@given(sequences, st.integers(1, 4))
def test_repeats_are_maximal_and_cover_every_repeated_ngram(symbols, min_length):
    def find_occurrences(pattern):
        return [
            pos
            for pos in range(len(symbols))
            if symbols[pos : pos + len(pattern)] == pattern
        ]

    covered = set()
    for start, length in zip(*find_maximal_repeats(np.array(symbols), min_length)):
        occurrences = find_occurrences(symbols[start : start + length])
        assert len({symbols[pos - 1] for pos in occurrences}) > 1
        assert len({symbols[pos + length] for pos in occurrences}) > 1
        covered.update(range(start, start + length))
    repeat_starts = [
        pos
        for pos in range(len(symbols))
        if len(find_occurrences(symbols[pos : pos + min_length])) > 1
    ]
    assert covered == {pos + i for pos in repeat_starts for i in range(min_length)}


def test_repetition_quality_matches_brute_force(spark, corpus):
    result_df = queries.repetition_quality(spark, corpus)
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text, _ in read_rows(corpus)
    ]
    actual = collect_rows(result_df)
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row[7] != row[6] for row in actual)


def test_quality_thresholds_accept_boundary_values(spark, tmp_path):
    def repeat_with_filler(passage, n_filler_words):
        return (
            f"{passage} "
            + " ".join(f"w{i}" for i in range(n_filler_words))
            + f" {passage}"
        )

    long_words = " ".join(letter * 30 for letter in "abcde")
    cases = {
        generate_text(9, 1): (True, False, 0),
        generate_text(10, 1): (False, True, 0),
        repeat_with_filler("a b c d e", 40): (False, True, 5),
        repeat_with_filler("a b c d e", 39): (True, False, 5),
        repeat_with_filler(long_words, 40): (False, False, 5),
        repeat_with_filler(generate_text(200, 2), 2000): (False, True, 200),
        repeat_with_filler(generate_text(201, 2), 2000): (False, False, 201),
        "a " * 200_000: (True, False, 199_999),
    }
    docs = read_table(
        spark, write_documents(tmp_path, make_document_rows(list(cases))), "documents"
    )
    quality_df = assess_quality(docs).orderBy("doc_id")
    assert collect_rows(quality_df.select("base_failed", "kept", "longest_repeat")) == [
        *cases.values()
    ]
    assert_same_rows(
        collect_rows(filter_quality_documents(docs)),
        collect_rows(docs.filter("doc_id IN (1, 2, 5)")),
    )
