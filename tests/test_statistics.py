"""Check quantiles, densities and distinct counts against brute force, within their error bounds."""

import math

import numpy as np
import pytest

from tests.checks import assert_approx_quantile, query_wage_earners, run_sql
from wagepanel.codebook import CODE_PREDICTORS, MEASURES, PERIOD, SALARY
from wagepanel.operators import summaries
from wagepanel.operators.frames import create_local_df
from wagepanel.operators.quantiles import Ranking
from wagepanel.plans import diagnostics, diagnostics_sql, exploration, panel
from wagepanel.plans.common_sql import LOADED, build_query

parametrize_panels = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "empty"], indirect=True
)


def test_exact_quantiles_for_groups_spanning_many_slices(spark, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(size=3000),
        "heaped": np.concatenate([np.full(2000, 7.0), rng.integers(0, 30, 999)]),
        "single": np.array([-2.5]),
        None: np.array([-math.inf, 0.0, 1e300, math.inf]),
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    df = create_local_df(spark, records, "name string, value double")
    percentiles = {f"p{percent}": percent for percent in (0, 1, 7, 25, 50, 95, 100)}
    ranking = Ranking.of(df, ["name"], "value")
    assert ranking.counts.where("name = 'wide'").select("slice").distinct().count() > 4
    actual = ranking.quantiles(percentiles).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = np.sort(groups[row.name])
        expected = [
            values[max(-(-p * len(values) // 100), 1) - 1] for p in percentiles.values()
        ]
        assert (row.n, list(row[2:])) == (len(values), expected)


def test_merged_sketches_stay_within_error_bound_for_large_subtotals(
    spark, monkeypatch
):
    monkeypatch.setattr(summaries, "_TASKS_PER_MERGE", 3)
    df = spark.range(600_000, numPartitions=10).selectExpr(
        "string(id % 3 = 0) AS first",
        "string(id DIV 250000) AS second",
        "double(hash(id)) AS value",
    )
    pdf = df.toPandas()
    cube_df = summaries.approx_cube(
        df, ["first", "second"], "value", {"p25": 25, "p75": 75}
    )
    actual = cube_df.collect()
    assert len(actual) == 3 * 4
    for row in actual:
        group_pdf = pdf
        for name in ("first", "second"):
            group_pdf = (
                group_pdf
                if row[name] == "total"
                else group_pdf[group_pdf[name] == row[name]]
            )
        assert (row.n, row.media) == pytest.approx(
            (len(group_pdf), group_pdf.value.mean())
        )
        assert_approx_quantile(row.p25, group_pdf.value, 0.25, 1e-3)
        assert_approx_quantile(row.p75, group_pdf.value, 0.75, 1e-3)


@parametrize_panels
def test_population_summary_statistics(spark, data_dir):
    pdf = query_wage_earners(data_dir, "training").assign(total="total")
    breakdowns = [(name, "total") for name in MEASURES]
    breakdowns += [(SALARY, dimension) for dimension in (*CODE_PREDICTORS, PERIOD)]
    expected = {
        (m, d, group): values
        for m, d in breakdowns
        for group, values in pdf.groupby(d)[m]
    }
    actual = exploration.describe_population(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        values = expected[row[:3]]
        stddev = values.std() if len(values) > 1 else None
        percentage = 100 * len(values) / len(pdf)
        expected_stats = (
            len(values),
            percentage,
            values.mean(),
            stddev,
            values.min(),
            values.max(),
        )
        assert row[3:9] == pytest.approx(expected_stats)
        assert list(row[9:]) == sorted(row[9:])
        for quantile, probability in zip(row[9:], (0.25, 0.5, 0.75, 0.95), strict=True):
            assert_approx_quantile(quantile, values, probability, 1e-3)


@parametrize_panels
def test_salary_percentiles(spark, data_dir):
    salaries = query_wage_earners(data_dir, "test")[SALARY]
    actual = exploration.salary_percentiles_approx(spark, data_dir).collect()
    assert [row[:2] for row in actual] == [
        (p, len(salaries)) for p in (25, 50, 75, 90, 95, 99)
    ]
    for row in actual:
        if salaries.empty:
            assert row.valor is None
        else:
            assert_approx_quantile(row.valor, salaries, row.percentil / 100, 1e-3)


@parametrize_panels
def test_medians_by_group(spark, data_dir):
    pdf = query_wage_earners(data_dir, "training")
    actual = exploration.median_by_group(spark, data_dir).collect()
    for dimension in ("nivel_educativo", "categoria_ocupacional"):
        group_rows = [row for row in actual if row.variable == dimension]
        group_rows.sort(key=lambda row: (-row.mediana, row.codigo))
        assert [row.posicion for row in group_rows] == list(
            range(1, pdf[dimension].nunique() + 1)
        )
        for row in group_rows:
            salaries = pdf[SALARY][pdf[dimension] == row.codigo]
            assert (row.n, row.media) == pytest.approx((len(salaries), salaries.mean()))
            assert_approx_quantile(row.mediana, salaries, 0.5, 1e-4)


@parametrize_panels
def test_medians_by_period(spark, data_dir):
    salaries = query_wage_earners(data_dir, "training").groupby(PERIOD)[SALARY]
    actual = exploration.median_by_period(spark, data_dir).collect()
    assert {row[PERIOD]: row.n for row in actual} == dict(salaries.size())
    for row in actual:
        assert_approx_quantile(
            row.mediana_salario, salaries.get_group(row[PERIOD]), 0.5, 1e-4
        )


@parametrize_panels
def test_tail_bias_for_top_earners(spark, data_dir):
    scored_by_model = (
        run_sql(data_dir, diagnostics_sql.RESIDUALS).df().groupby("modelo")
    )
    actual = diagnostics.tail_bias(spark, data_dir).collect()
    assert {row.modelo: row.n for row in actual} == dict(scored_by_model.size())
    for row in actual:
        model_pdf = scored_by_model.get_group(row.modelo)
        assert_approx_quantile(row.umbral, model_pdf[SALARY], 0.95, 1e-3)
        residuals = model_pdf.residuo[model_pdf[SALARY] >= row.umbral]
        assert row[3:] == pytest.approx(
            (len(residuals), residuals.mean(), residuals.abs().mean())
        )


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_salary_density_matches_exact_gaussian_kde(spark, data_dir):
    salaries = query_wage_earners(data_dir, "training")[SALARY].to_numpy()
    bandwidth = salaries.std(ddof=1) * len(salaries) ** -0.2
    grid = np.linspace(salaries.min(), salaries.max(), 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - salaries) / bandwidth) ** 2)
    density = kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))
    actual = exploration.salary_density(spark, data_dir).orderBy("punto").toPandas()
    assert list(actual.punto) == list(range(200))
    np.testing.assert_allclose(actual.salario, grid)
    np.testing.assert_allclose(actual.ancho_banda, bandwidth)
    np.testing.assert_allclose(
        actual.densidad, density, rtol=0, atol=3e-4 * density.max()
    )


@pytest.mark.parametrize("data_dir", ["constant", "empty"], indirect=True)
def test_salary_density_is_empty_without_variance(spark, data_dir):
    assert exploration.salary_density(spark, data_dir).collect() == []


@parametrize_panels
def test_approx_distinct_household_and_person_counts(spark, data_dir):
    pdf = run_sql(data_dir, build_query(LOADED, " FROM loaded")).df()
    actual = panel.distinct_persons_approx(spark, data_dir).collect()
    assert len(actual) == 7
    for row in actual:
        scope_pdf = pdf.loc[
            [row.ambito in ("total", period[:4], period) for period in pdf[PERIOD]]
        ]
        persons = scope_pdf[["num_hogar", "num_persona"]].dropna().drop_duplicates()
        assert row.n_registros == len(scope_pdf)
        assert row[2:] == pytest.approx(
            (scope_pdf.num_hogar.nunique(), len(persons)), rel=0.05, abs=2
        )
