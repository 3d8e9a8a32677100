"""Samples and splits are unbiased, correctly sized, and independent of partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import panels
from tests.checks import (
    assert_same_rows,
    query_wage_earners,
    pandas_to_rows,
    collect_rows,
    run_sql,
)
from wagepanel.codebook import CODE_PREDICTORS, PERIOD, SALARY
from wagepanel.operators import sampling
from wagepanel.operators.forest import ForestParams
from wagepanel.operators.sampling import (
    sample_deterministically,
    split_train_validation,
)
from wagepanel.operators.selection import forest_contest, linear_contest
from wagepanel.plans import diagnostics, diagnostics_sql, exploration, features
from wagepanel.sources.prepared import load_population


def ks_statistic(sample, population):
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    sample, population = np.sort(sample), np.sort(population)
    cdfs = [
        np.searchsorted(data, population, "right") / len(data)
        for data in (sample, population)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_plot_sample_matches_population_distribution(spark, medium_panel):
    population = query_wage_earners(medium_panel, "training")
    sample = exploration.plot_sample(spark, medium_panel)
    sampled_rows = sample.collect()
    assert len(sampled_rows) == 5000
    assert Counter(map(tuple, sampled_rows)) <= Counter(
        pandas_to_rows(population, sample.columns)
    )
    for name in (SALARY, PERIOD):
        assert (
            ks_statistic([row[name] for row in sampled_rows], list(population[name]))
            < 0.03
        )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_plot_sample_returns_all_rows_for_small_population(spark, data_dir):
    sample = exploration.plot_sample(spark, data_dir)
    assert_same_rows(
        collect_rows(sample),
        pandas_to_rows(query_wage_earners(data_dir, "training"), sample.columns),
    )


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    # A third of the rows are identical, a third are duplicated in tens, and a third are unique.
    value = F.expr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 - id DIV 30 ELSE id END AS value"
    )
    df = spark.range(30_000).select(value)

    def draw_sample(df, **kwargs):
        return sorted(
            row.value for row in sample_deterministically(df, 3000, **kwargs).collect()
        )

    sample = draw_sample(df)
    assert len(sample) == 3000
    assert list(Counter(np.sign(sample)).values()) == pytest.approx([1000] * 3, abs=100)
    assert max(Counter(value for value in sample if value < 0).values()) < 10
    assert draw_sample(df.repartition(3)) == sample != draw_sample(df, seed=1)


def test_residual_sample_is_representative_per_model(spark, medium_panel):
    scored = run_sql(medium_panel, diagnostics_sql.RESIDUALS).df().round(6)
    sample = (
        diagnostics.residual_sample(spark, medium_panel, size=3000).toPandas().round(6)
    )
    assert dict(sample.groupby("modelo").size()) == dict.fromkeys(scored.modelo, 3000)
    assert Counter(pandas_to_rows(sample, sample)) <= Counter(
        pandas_to_rows(scored, sample)
    )
    for name, group in sample.groupby("modelo"):
        assert ks_statistic(group.residuo, scored.residuo[scored.modelo == name]) < 0.03


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_split_holds_out_20_percent_of_each_group(spark, data_dir):
    split = features.holdout_split(spark, data_dir)
    expected = pandas_to_rows(
        query_wage_earners(data_dir, "training"), split.columns[:-1]
    )
    assert_same_rows(collect_rows(split.drop("lado")), expected)
    unique_rows = split.toPandas().drop_duplicates(keep=False).assign(everybody=True)
    for name in ("everybody", PERIOD, "num_hogar", *CODE_PREDICTORS):
        held_out = (unique_rows.lado == "validation").groupby(unique_rows[name])
        for count, size in zip(held_out.sum(), held_out.size()):
            assert abs(count - size / 5) <= 3 * math.sqrt(size)


def test_train_validation_split_matches_published_holdout(spark, small_panel):
    published = (
        features.holdout_split(spark, small_panel)
        .where("lado = 'validation'")
        .drop("lado")
    )
    _, validation = split_train_validation(
        load_population(spark, small_panel, 2025).repartition(7)
    )
    assert_same_rows(
        collect_rows(validation.select(published.columns)), collect_rows(published)
    )


def test_split_is_unbiased_with_heavily_duplicated_rows(spark, tmp_path):
    wave = (
        panels.generate_worker_records(12_000, seed=1)
        + [panels.make_person_record()] * 6_000
    )
    data_dir = panels.write_panel(tmp_path, {"2025T1": wave})
    split = features.holdout_split(spark, data_dir).withColumn(
        "task", F.spark_partition_id()
    )
    split_pdf = split.toPandas()
    n_val = (split_pdf.lado == "validation").sum()
    assert len(split_pdf) == 18_000 and abs(n_val - 3_600) <= 3 * math.sqrt(18_000)
    assert split_pdf[split_pdf.num_hogar == 1].groupby("task").size().max() <= 3_000
    df = load_population(spark, data_dir, 2025)
    stump_grid = {"stump": ForestParams(num_trees=1, max_depth=1)}
    results = linear_contest(df.repartition(5)), forest_contest(
        df.repartition(3), stump_grid
    )
    for result in results:
        assert {metrics.n for metrics in result.accuracy.values()} == {n_val}
        assert result.n_train == 18_000 - n_val


def test_random_partners_are_a_permutation_of_input_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_ROWS_PER_CIRCLE", 500)
    df = spark.range(3000).selectExpr("greatest(id, 1000) AS value")
    pairs = sampling.with_random_partner(df, ["value"]).selectExpr(
        "value AS own", "partner.*"
    )
    original, permuted = np.transpose(collect_rows(pairs))
    assert (
        sorted(original)
        == sorted(permuted)
        == sorted(row.value for row in df.collect())
    )
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.06
