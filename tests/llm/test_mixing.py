"""Test source mixing for target sizes, partitioning independence and monotonicity in the budget."""

from collections import Counter

import pytest

from tests.checks import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import (
    generate_text,
    read_rows,
    split_ascii_words,
    write_documents,
)
from wagepanel.llm import queries
from wagepanel.llm.mixing import Mixture, mix_sources, plan_mixture, allocate_budget
from wagepanel.storage import read_table


@pytest.fixture
def many(spark):
    """Build a corpus skewed to one source and large enough to need boundary bucket refinement."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "if(id % 5 = 0, 'b', 'a') AS source",
    )


def assert_targets_are_met(plan_df):
    for _, source_pdf in plan_df.toPandas().groupby("source", dropna=False):
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.max())
            <= source_pdf["size"].max() / 2
        )
        assert (source_pdf.taken == source_pdf["size"] * source_pdf.copies).all()
        assert source_pdf.copies.max() <= min(3, source_pdf.copies.min() + 1)


def test_capped_source_shortfall_is_redistributed_by_weight():
    # Sources Z, a, é and null have weights 5, 2, 1 and 5. Z is capped at 30, then null at 540;
    # a and é split the remaining 430 by weight.
    targets = allocate_budget({"a": 410, None: 180, "é": 400, "Z": 10}, queries.MIXTURE)
    assert targets == pytest.approx({"Z": 30, "a": 860 / 3, "é": 430 / 3, None: 540})
    assert allocate_budget({"a": 5, "b": 95}, Mixture({"a": 1})) == {"a": 15, "b": 0}
    with pytest.raises(ValueError, match="negative"):
        allocate_budget({"a": 5}, Mixture({"a": -1}))


def test_query_computes_row_sizes_and_meets_targets(spark, corpus):
    rows, source_sizes = read_rows(corpus), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_ascii_words(text))
    targets = allocate_budget(source_sizes, queries.MIXTURE)
    expected = [
        (
            doc_id,
            len(split_ascii_words(text)),
            source_sizes[source],
            float(targets[source]),
        )
        for doc_id, text, source in rows
    ]
    plan_df = queries.source_mix(spark, corpus)
    assert_same_rows([row[:4] for row in collect_rows(plan_df)], expected)
    assert_targets_are_met(plan_df)


def test_larger_budget_selects_superset_of_smaller_budget(many):
    small_df, large_df = (
        plan_mixture(many, Mixture({"a": 1, "b": 1}, budget)) for budget in (0.3, 0.5)
    )
    assert_targets_are_met(small_df)
    joined_df = small_df.select("doc_id", small_df.copies.alias("before")).join(
        large_df, "doc_id"
    )
    assert joined_df.where("copies < before").isEmpty()
    assert "hashpartitioning" not in get_executed_plan(large_df)
    repartitioned_df = plan_mixture(many.repartition(7), Mixture({"a": 1, "b": 1}, 0.5))
    assert repartitioned_df.exceptAll(large_df).isEmpty()


def test_source_with_only_duplicate_rows_meets_target(spark, tmp_path):
    rows = [(1, "three words each", "a")] * 1000 + [
        (i, generate_text(6, i), "b") for i in range(2, 502)
    ]
    docs = read_table(spark, write_documents(tmp_path, rows), "documents")
    plan_df = plan_mixture(docs, Mixture({"a": 7, "b": 3}))
    assert_targets_are_met(plan_df)
    copy_counts_df = plan_df.where("source = 'a'").groupBy("copies").count()
    assert dict(copy_counts_df.collect()) == {1: 600, 2: 400}


def test_mixed_row_counts_match_planned_copies(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    mixed_df = mix_sources(docs, queries.MIXTURE)
    planned_copies_df = (
        plan_mixture(docs, queries.MIXTURE).groupBy("doc_id").sum("copies")
    )
    assert mixed_df.schema == docs.schema
    assert set(collect_rows(mixed_df)) <= set(collect_rows(docs))
    assert Counter(row[0] for row in collect_rows(mixed_df)) == Counter(
        dict(planned_copies_df.collect())
    )
