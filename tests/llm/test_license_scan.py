"""Test the license scan against a brute-force phrase search and on modified license notices."""

import re

import pytest

from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    make_document_rows,
    generate_text,
    read_rows,
    write_documents,
)
from wagepanel.errors import InputError
from wagepanel.llm import queries
from wagepanel.llm.license_scan import find_licenses
from wagepanel.llm.license_templates import LICENSE_NOTICES, Template
from wagepanel.storage import read_table

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
MIT = next(notice.wording for notice in LICENSE_NOTICES if notice.label == "mit")


def reference_license_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_matches_reference(spark, corpus_dir):
    actual = queries.license_scan(spark, corpus_dir).collect()
    expected = [
        (doc_id, *reference_license_scan(text))
        for doc_id, text, _ in read_rows(corpus_dir)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)


def test_query_matches_brute_force(spark, corpus):
    assert_matches_reference(spark, corpus)


def test_handles_adjacent_repeated_and_near_miss_phrases(spark, tmp_path):
    texts = [
        "CC-BY cc_by cc cc\nby by",
        "all rights",
        "reserved. général public license, general public licenses, cc\xa0by",
        "general GNU public license; ALL rights all rights...reserved",
        generate_text(50_000, 1) + " General Public License",
        "cc by " * 3000,
    ]
    rows = [*make_document_rows(texts), (0, texts[0], "web"), (None, "cc by", "web")]
    assert_matches_reference(spark, write_documents(tmp_path, rows))


def test_detects_notice_with_insertions_and_deletions(spark, tmp_path):
    modified_notice = MIT.replace("any person", "any natural or legal person").replace(
        " associated", ""
    )
    words = MIT.split()
    fragmented_notice = f" {generate_text(30, 3)} ".join(
        " ".join(words[start : start + 5]) for start in range(0, 29, 5)
    )
    texts = [
        f"{generate_text(20, 1)} {text} {generate_text(20, 2)}"
        for text in (MIT, modified_notice, fragmented_notice)
    ]
    texts += [" ".join(words[:14]), f"{MIT} {MIT}"]
    docs = read_table(
        spark, write_documents(tmp_path, make_document_rows(texts)), "documents"
    )
    scanned_df = find_licenses(docs)
    actual = [
        [
            (match.label, match.start, match.end, round(match.score, 2))
            for match in row.licenses
        ]
        for row in scanned_df.orderBy("doc_id").collect()
    ]
    repeated_matches = [("mit", 0, 29, 1.0), ("mit", 29, 58, 1.0)]
    assert actual == [
        [("mit", 20, 49, 1.0)],
        [("mit", 20, 51, 0.97)],
        [],
        [],
        repeated_matches,
    ]
    assert_same_rows(
        *(collect_rows(df.drop("n_words", "licenses")) for df in (scanned_df, docs))
    )


def test_rejects_template_without_words(spark, empty_corpus):
    with pytest.raises(InputError, match="a word each"):
        find_licenses(
            read_table(spark, empty_corpus, "documents"),
            templates=[Template("x", "--")],
        )
