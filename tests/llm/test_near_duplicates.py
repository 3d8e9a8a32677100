"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    replace_random_words,
    make_document_rows,
    generate_text,
    read_rows,
    split_ascii_words,
    write_documents,
)
from tests.llm.graphs import reference_components
from wagepanel.llm import queries
from wagepanel.llm.components import connected_components
from wagepanel.llm.minhash import CirculantMinHash, MinHashSettings, shingle_sets
from wagepanel.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wagepanel.operators.frames import create_local_df
from wagepanel.storage import read_table


def shingles(text):
    words = split_ascii_words(ascii_lower(text))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicates(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text, _ in rows]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in doc_shingles
        if doc_id is not None and ngrams
    ]
    components = reference_components(
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b))
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    return [
        (i, len(ngrams), components.get(i, i), components.get(i, i) == i)
        for i, ngrams in doc_shingles
    ]


def test_minhash_near_dedup_matches_brute_force(spark, corpus):
    actual = collect_rows(queries.minhash_near_dedup(spark, corpus))
    assert_same_rows(actual, reference_near_duplicates(read_rows(corpus)))


def test_signatures_estimate_jaccard_and_similar_pairs_share_a_band():
    hasher = CirculantMinHash(MinHashSettings())
    estimates = []
    for seed in range(300):
        words = generate_text(204, seed).split()
        left, right = shingle_sets(
            pa.array([" ".join(words), " ".join(words[:154])]), 5
        )
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
        assert (hasher.bands(left) == hasher.bands(right)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(0.75 * 0.25 / 240)


def test_threshold_is_exact_and_grouping_is_transitive(spark, tmp_path):
    first = generate_text(104, 1).split()
    second = generate_text(104, 2).split()
    prefixes = [first[:61], first[:79], first, second[:78], second]
    data_dir = write_documents(
        tmp_path, make_document_rows([" ".join(words) for words in prefixes])
    )
    assert_same_rows(
        collect_rows(queries.minhash_near_dedup(spark, data_dir).drop("kept")),
        [(0, 57, 0), (1, 75, 0), (2, 100, 0), (3, 74, 3), (4, 100, 4)],
    )


def test_groups_split_across_tasks_match_brute_force(spark, tmp_path):
    original = generate_text(150, 1)
    passage = generate_text(90, 2)
    # The most heavily edited copies match only the original, or nothing at all.
    texts = [
        replace_random_words(original, 1 + seed % 7, seed) for seed in range(160)
    ] + [original] * 100
    texts += [
        f"{passage} {generate_text(10 + seed % 40, seed)}" for seed in range(100, 200)
    ]
    texts += [
        replace_random_words(text, 3, seed)
        for seed, text in enumerate(texts[-40:], start=200)
    ]
    random.Random(0).shuffle(texts)
    docs = read_table(
        spark, write_documents(tmp_path, make_document_rows(texts)), "documents"
    )
    groups_df = group_near_duplicates(docs, settings=MinHashSettings(block_texts=8))
    assert_same_rows(
        collect_rows(groups_df), reference_near_duplicates(make_document_rows(texts))
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, tmp_path):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 1, 0)),
        (9, text.title()),
        (None, text),
    ]
    rows += [
        (1, None),
        (2, None),
        (3, other_text),
        (3, generate_text(50, 3)),
        (4, other_text),
    ]
    docs = read_table(
        spark, write_documents(tmp_path, [(*row, None) for row in rows]), "documents"
    )
    expected_df = docs.filter("doc_id IS NULL OR doc_id IN (1, 2, 3, 5)").distinct()
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs)), collect_rows(expected_df)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    components_df = connected_components(
        create_local_df(spark, [*edges, (None, 1)], "a long, b long")
    )
    expected = [
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    ]
    assert_same_rows(collect_rows(components_df), expected)
