"""Check cross-validation and permutation importance against locally computed reference metrics."""

import numpy as np
import pytest

from tests import panels
from tests.checks import assert_same_rows, query_wage_earners, collect_rows
from tests.regression import accuracy, ridge_predictions
from wagepanel.codebook import PREDICTORS, SALARY
from wagepanel.plans import validation


def test_cross_validation_holds_out_folds_by_household(spark, tmp_path):
    # These household IDs map to folds 3, 3, 0 and 0.
    household_ids = [-2, 8, None, 5]
    wave = [
        {**row, "num_hogar": household_ids[i % 4]}
        for i, row in enumerate(panels.generate_worker_records(120, 1))
    ]
    data_dir = panels.write_panel(tmp_path, {"2025T1": wave + wave[:9]})
    pdf = query_wage_earners(data_dir, "training")
    expected = []
    folds = pdf.num_hogar.fillna(0).astype(int) % 5
    for fold in (0, 3):
        train = pdf[folds != fold]
        holdout = pdf[folds == fold]
        predictions = {
            "baseline": train[SALARY].mean(),
            "linear": ridge_predictions(train, holdout),
        }
        for name, predicted in predictions.items():
            expected.append(
                (name, fold, len(train), len(holdout), *accuracy(holdout, predicted))
            )
    actual = collect_rows(validation.cross_validate_models(spark, data_dir))
    forest_rows = [row for row in actual if row[0] == "forest"]
    assert_same_rows([row for row in actual if row not in forest_rows], expected)
    assert [row[1:4] for row in forest_rows] == [row[1:4] for row in expected[::2]]
    assert all(row[-1] > 0.3 for row in forest_rows)


def test_permutation_importance_approximates_cross_join_rmse(spark, tmp_path):
    test_wave = [
        {**row, "dominio": 1} for row in panels.generate_worker_records(400, seed=2)
    ]
    data_dir = panels.write_panel(
        tmp_path,
        {"2025T1": panels.generate_worker_records(150, 1), "2026T1": test_wave * 2},
    )
    train = query_wage_earners(data_dir, "training")
    test = query_wage_earners(data_dir, "test")
    actual = validation.predictor_importance(spark, data_dir).toPandas()
    linear = actual[actual.modelo == "linear"].set_index("variable")
    np.testing.assert_allclose(
        linear.rmse, accuracy(test, ridge_predictions(train, test))[1]
    )
    for name in PREDICTORS:
        proportions = test[name].value_counts(normalize=True).reset_index()
        cross_joined = (
            test[[SALARY, *PREDICTORS]]
            .drop(columns=name)
            .merge(proportions, how="cross")
        )
        squared_errors = (
            cross_joined[SALARY] - ridge_predictions(train, cross_joined)
        ) ** 2
        expected = np.sqrt(np.average(squared_errors, weights=cross_joined.proportion))
        assert linear.rmse_mezclado[name] == pytest.approx(
            expected, rel=4 / np.sqrt(len(test))
        )
    for _, model_pdf in actual.groupby("modelo"):
        ranked = model_pdf.sort_values(
            ["importancia", "variable"], ascending=[False, True]
        )
        assert list(ranked.posicion) == [1, 2, 3, 4, 5, 6] and set(ranked.n) == {
            len(test)
        }
        assert ranked.variable.iloc[0] == "nivel_educativo"
        assert list(model_pdf.importancia[model_pdf.variable == "dominio"]) == [0]


def test_returns_no_metrics_when_train_or_test_split_is_empty(
    spark, constant_panel, tmp_path
):
    assert validation.cross_validate_models(spark, constant_panel).collect() == []
    for period in ("2025T1", "2026T1"):
        data_dir = panels.write_panel(
            tmp_path / period, {period: panels.generate_worker_records(5, seed=1)}
        )
        assert validation.predictor_importance(spark, data_dir).collect() == []
