"""Linear models fitted from aggregated moments match those fitted on row-level data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests import panels
from tests.checks import (
    assert_same_rows,
    query_wage_earners,
    pandas_to_rows,
    collect_rows,
)
from tests.regression import accuracy, build_design_matrix, ridge_predictions
from wagepanel.codebook import CODE_PREDICTORS, NUMERIC_PREDICTORS, PERIOD, SALARY
from wagepanel.errors import NotConvergedError, NoTrainingRowsError
from wagepanel.operators.features import Predictors
from wagepanel.operators.linear import LeastSquares, Penalty
from wagepanel.operators.selection import PENALTIES, Winner
from wagepanel.plans import features, training
from wagepanel.sources.prepared import load_population

parametrize_panels = pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "constant"], indirect=True
)


def assert_optimal(train, coefficients, penalty):
    """Assert the elastic net optimality (KKT) conditions and return the objective value."""
    matrix = build_design_matrix(train)
    salary = train[SALARY]
    assert set(coefficients) == {"intercepto", *matrix}
    slopes = pd.Series(coefficients)[matrix.columns]
    residual = salary - coefficients["intercepto"] - matrix @ slopes
    varying = matrix.columns[matrix.nunique() > 1]
    assert not slopes.drop(varying).any()
    assert residual.mean() == pytest.approx(0, abs=1e-6)

    stddevs = matrix[varying].std(ddof=0)
    scaled = slopes[varying] * stddevs
    l1 = penalty.reg_param * penalty.elastic_net_param
    l2 = (penalty.reg_param - l1) / salary.std(ddof=0) if len(varying) else 0
    neg_grad = residual @ matrix[varying] / len(train) / stddevs - l2 * scaled
    assert (neg_grad[scaled == 0].abs() <= l1 + 1e-5).all()
    np.testing.assert_allclose(
        neg_grad[scaled != 0], l1 * np.sign(scaled[scaled != 0]), atol=1e-5
    )
    return (
        (residual**2).mean() / 2 + l1 * scaled.abs().sum() + l2 * (scaled**2).sum() / 2
    )


@parametrize_panels
def test_ridge_predictions(spark, data_dir):
    test = query_wage_earners(data_dir, "test")
    expected = test.assign(
        prediction=ridge_predictions(query_wage_earners(data_dir, "training"), test)
    )
    result = training.ridge_regression(spark, data_dir)
    assert_same_rows(collect_rows(result), pandas_to_rows(expected, result.columns))


@parametrize_panels
def test_coefficients_minimise_each_penalised_objective(spark, data_dir):
    train = query_wage_earners(data_dir, "training")
    result = training.penalised_coefficients(spark, data_dir)
    for config, penalty in PENALTIES.items():
        terms = result.where(result.config == config).select("termino", "coeficiente")
        assert_optimal(train, dict(terms.collect()), penalty)


@parametrize_panels
def test_lasso_path(spark, data_dir):
    train = query_wage_earners(data_dir, "training")
    path = training.lasso_path(spark, data_dir).toPandas()
    assert set(path.reg_param) == {1, 10, 100, 1000}
    for reg_param, fit in path.groupby("reg_param"):
        coefficients = dict(zip(fit.termino, fit.coeficiente))
        objective = assert_optimal(train, coefficients, Penalty(reg_param, 1))
        np.testing.assert_allclose(fit.objetivo, objective, atol=1e-9)


@pytest.mark.parametrize("penalty", [Penalty(0.1, 0.0), Penalty(50.0, 0.5)])
def test_predictions_match_spark_ml(spark, small_panel, penalty):
    df = load_population(spark, small_panel, 2025)
    index_cols, vector_cols = (
        [f"{name}_{step}" for name in CODE_PREDICTORS] for step in ("i", "v")
    )
    stages = [
        StringIndexer(
            inputCols=list(CODE_PREDICTORS), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*NUMERIC_PREDICTORS, *vector_cols], outputCol="features"
        ),
        LinearRegression(
            labelCol=SALARY,
            regParam=penalty.reg_param,
            elasticNetParam=penalty.elastic_net_param,
            tol=1e-14,
            maxIter=1000,
        ),
    ]
    reference = (
        Pipeline(stages=stages)
        .fit(df)
        .transform(load_population(spark, small_panel, 2026))
    )
    predictions = LeastSquares.of(df).fit(penalty).predict(reference, "ours")
    assert predictions.selectExpr("max(abs(ours - prediction))").first()[0] < 0.01


@pytest.mark.parametrize(
    "predictors", [Predictors(("factor",), ()), Predictors((), (PERIOD,))]
)
def test_supports_custom_predictors(spark, tmp_path, predictors):
    waves = {
        "2025T1": panels.generate_worker_records(30, seed=1),
        "2025T2": panels.generate_worker_records(30, seed=2),
    }
    df = load_population(spark, panels.write_panel(tmp_path, waves))
    scored = LeastSquares.of(df, predictors).fit(Penalty(0, 0)).predict(df).toPandas()
    if predictors.codes:
        expected = scored.groupby(PERIOD)[SALARY].transform("mean")
    else:
        expected = np.polyval(
            np.polyfit(scored.factor, scored[SALARY], 1), scored.factor
        )
    np.testing.assert_allclose(scored.prediction, expected)


@pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "constant", "empty"], indirect=True
)
def test_backtest_trains_on_earlier_quarters_only(spark, data_dir):
    population = query_wage_earners(data_dir)
    expected = []
    for period, test in population.groupby(PERIOD):
        if len(train := population[population[PERIOD] < period]):
            metrics = accuracy(test, ridge_predictions(train, test))
            expected.append((period, len(train), len(test), *metrics))
    assert_same_rows(collect_rows(training.rolling_backtest(spark, data_dir)), expected)


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_saves_model_with_lowest_validation_rmse(spark, data_dir, tmp_path):
    split = features.holdout_split(spark, data_dir)
    subsets = dict(list(split.toPandas().groupby("lado")))
    train = subsets["train"]
    validation = subsets["validation"]
    results = training.train_linear_models(spark, data_dir, str(tmp_path)).collect()
    by_config = {row.config: row for row in results}
    assert {(row.n_train, row.n_val) for row in results} == {
        (len(train), len(validation))
    }
    ridge_metrics = accuracy(validation, ridge_predictions(train, validation))
    assert by_config["lr_ridge"][5:8] == pytest.approx(ridge_metrics)
    assert by_config["baseline_mean"][5:8] == pytest.approx(
        accuracy(validation, train[SALARY].mean())
    )

    best = min(PENALTIES, key=lambda config: by_config[config].rmse)
    assert [row.config for row in results if row.is_best] == [best]
    saved = Winner.load(spark, str(tmp_path / "models"), "linear")
    rescored = saved.model.predict(split.where("lado = 'validation'")).toPandas()
    assert saved.config == best
    assert accuracy(rescored, rescored.prediction) == pytest.approx(
        by_config[best][5:8]
    )


def test_empty_training_data_raises(spark, empty_panel):
    with pytest.raises(NoTrainingRowsError):
        training.train_linear_models(spark, empty_panel)


def test_non_convergence_raises(spark, small_panel, monkeypatch):
    monkeypatch.setattr("wagepanel.operators.linear._MAX_STEPS", 3)
    with pytest.raises(NotConvergedError, match="3 steps"):
        training.lasso_path(spark, small_panel)
