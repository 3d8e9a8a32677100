"""Test that each corpus pipeline stage consumes the previous stage's output."""

from collections import Counter
from hashlib import sha256

import pandas as pd

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

# Fake credential for testing.
SECRET = "password: hunter2hunter2"


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(120, 100)
    text_with_secret = f"{generate_text(30, 101)} {SECRET} {generate_text(30, 102)}"
    repetitive = f"{original} {' '.join(original.split()[:20])}"
    rows = make_edge_case_rows(
        repetitive,
        original,
        replace_random_words(original, 1, 0),
        original,
        text_with_secret,
    )
    data_dir = write_documents(tmp_path / "data", rows)
    output_dir = tmp_path / "out"
    result = corpus_pipeline.run(spark, data_dir, str(output_dir)).toPandas()

    raw = pd.read_parquet(f"{data_dir}/documents.parquet")
    filtered, deduplicated, redacted, mixed = (
        pd.read_parquet(output_dir / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_output in (filtered, deduplicated, redacted, mixed):
        assert list(stage_output.columns) == list(raw.columns)
        assert (stage_output.kept == "kept").all() and (
            stage_output["a.b"] == "a.b"
        ).all()

    assert Counter(filtered.text)[original] == 2
    assert not {None, "", "one", "a " * 300, repetitive} & set(filtered.text)
    assert sorted(deduplicated.text) == sorted(
        set(filtered.text) - {replace_random_words(original, 1, 0)}
    )
    assert sorted(redacted.text) == sorted(
        deduplicated.text.str.replace(SECRET, "[REDACTED]")
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert set(mixed.text) <= set(redacted.text)
    assert max(Counter(mixed.text).values()) == 3
    digests = [sha256(text.encode()).hexdigest() for text in mixed.text]
    assert sorted(result.decoded_sha256) == sorted(digests)
    assert (result.n_tokens == result.token_ids.map(len)).all()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
