"""Random forests outperform ridge on test data, survive save and reload, and are deterministic."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from tests import panels
from tests.checks import (
    assert_same_rows,
    query_wage_earners,
    get_executed_plan,
    pandas_to_rows,
    collect_rows,
)
from tests.regression import accuracy, ridge_predictions
from wagepanel.codebook import CODE_PREDICTORS, NUMERIC_PREDICTORS, PREDICTORS, SALARY
from wagepanel.errors import MissingTableError, NoTrainingRowsError
from wagepanel.operators.features import Predictors
from wagepanel.operators.forest import Forest, ForestParams, fit_forests
from wagepanel.plans import diagnostics, training
from wagepanel.sources.prepared import load_population

SMALL_FOREST_GRID = {"copse": ForestParams(num_trees=10, max_depth=6)}


def test_forest_outperforms_ridge_on_test_year(spark, medium_panel):
    train = query_wage_earners(medium_panel, "training")
    test = query_wage_earners(medium_panel, "test")
    scored = training.random_forest_regression(spark, medium_panel).toPandas()
    columns = scored.columns[:-1]
    assert_same_rows(pandas_to_rows(scored, columns), pandas_to_rows(test, columns))
    assert scored.prediction.between(train[SALARY].min(), train[SALARY].max()).all()
    assert scored.groupby(list(PREDICTORS)).prediction.nunique().max() == 1
    assert (
        accuracy(scored, scored.prediction)[1]
        < accuracy(test, ridge_predictions(train, test))[1]
    )


@pytest.mark.parametrize("data_dir", ["awkward", "constant"], indirect=True)
def test_reloaded_models_match_original_predictions(spark, data_dir):
    train = query_wage_earners(data_dir, "training")
    test = query_wage_earners(data_dir, "test")
    scored = training.model_save_reload(spark, data_dir).toPandas()
    assert scored.pred_forest.equals(scored.pred_forest_original)
    assert (
        scored.pred_forest.round(6)
        .between(train[SALARY].min(), train[SALARY].max())
        .all()
    )
    np.testing.assert_allclose(
        sorted(scored.pred_linear), sorted(ridge_predictions(train, test))
    )


def test_final_refit_saves_refitted_best_models(spark, awkward_panel, tmp_path):
    results = training.final_refit(spark, awkward_panel, str(tmp_path)).collect()
    scored = diagnostics.score_with_winners(
        spark, awkward_panel, str(tmp_path / "models")
    )
    by_family = scored.toPandas().groupby("modelo")
    sizes = len(query_wage_earners(awkward_panel, "training")), len(
        query_wage_earners(awkward_panel, "test")
    )
    assert [row.modelo for row in results] == ["linear", "forest"]
    for row in results:
        group = by_family.get_group(row.modelo)
        assert row[2:] == pytest.approx((*sizes, *accuracy(group, group.prediction)))
        np.testing.assert_allclose(group.residuo, group[SALARY] - group.prediction)


def test_forest_is_independent_of_partitioning(spark, small_panel, configure):
    df = load_population(spark, small_panel, 2025).select(SALARY, *PREDICTORS)
    first, _ = fit_forests(df, SMALL_FOREST_GRID)
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    second, _ = fit_forests(df.repartition(7), SMALL_FOREST_GRID)
    assert_same_rows(
        *(collect_rows(forests["copse"].predict(df)) for forests in (first, second))
    )


def test_forest_matches_spark_ml_within_seed_variation(spark, medium_panel):
    df = load_population(spark, medium_panel, 2025).select(SALARY, *PREDICTORS)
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
        RandomForestRegressor(
            labelCol=SALARY, predictionCol="plain", numTrees=60, seed=1
        ),
        RandomForestRegressor(
            labelCol=SALARY, predictionCol="reseeded", numTrees=60, seed=2
        ),
    ]
    forests, n_train = fit_forests(
        df, {"ours": ForestParams(num_trees=60, max_depth=5)}
    )
    scored = forests["ours"].predict(load_population(spark, medium_panel, 2026), "ours")
    assert n_train > 10_000 and "Exchange" not in get_executed_plan(scored)
    predictions = Pipeline(stages=stages).fit(df).transform(scored)
    diffs = predictions.selectExpr(
        "avg(abs(ours - plain))", "avg(abs(reseeded - plain))"
    ).first()
    assert diffs[0] < 2 * diffs[1]


@pytest.mark.parametrize(
    "predictors", [Predictors(("edad",), ()), Predictors((), ("dominio",))]
)
def test_forest_weights_duplicate_rows_by_frequency(spark, tmp_path, predictors):
    young = {"p02a03": 20, "dominio": 1}
    old = {"p02a03": 60, "dominio": 2}
    wave = [panels.make_person_record(**young, p05d01=1000)] * 3 + [
        panels.make_person_record(**young, p05d01=5000)
    ]
    wave += [panels.make_person_record(**old, p05d01=9000)]
    df = load_population(spark, panels.write_panel(tmp_path, {"2025T1": wave * 5000}))
    forests, n_train = fit_forests(df, SMALL_FOREST_GRID, predictors)
    predictions = forests["copse"].predict(df).select("edad", "prediction").distinct()
    assert n_train == 25_000
    # Bootstrapping duplicates independently gives a standard error of 4 for the mean of ten trees.
    assert dict(collect_rows(predictions)) == {
        20: pytest.approx(2000, abs=16),
        60: 9000,
    }


def test_missing_training_rows_or_saved_models_raise(spark, empty_panel, tmp_path):
    with pytest.raises(NoTrainingRowsError):
        training.train_forest_models(spark, empty_panel)
    with pytest.raises(MissingTableError, match="holds no saved"):
        training.evaluate_out_of_time(spark, empty_panel, models_dir=str(tmp_path))


def test_forest_load_rejects_incompatible_format(spark, tmp_path):
    Pipeline(stages=[]).fit(spark.range(1)).save(str(tmp_path / "forest"))
    with pytest.raises(MissingTableError, match="no saved forest of this version"):
        Forest.load(spark, str(tmp_path / "forest"))
