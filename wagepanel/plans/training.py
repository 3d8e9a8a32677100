"""Jobs that fit, select, save and evaluate salary models. The test year is never used to train."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import (
    PERIOD,
    PERIODS,
    PERSON_KEY,
    PREDICTORS,
    SALARY,
    TEST_YEAR,
    TRAINING_YEAR,
)
from wagepanel.functions.expressions import look_up
from wagepanel.operators import residuals
from wagepanel.operators.forest import fit_forests
from wagepanel.operators.frames import create_local_df, compute_report
from wagepanel.operators.linear import LeastSquares, Penalty, compute_cell_moments
from wagepanel.operators.quantiles import compute_global_quantiles
from wagepanel.operators.sampling import split_train_validation
from wagepanel.operators.selection import (
    MODEL_SELECTORS,
    FAMILIES,
    FOREST_PARAMS,
    LARGE_FOREST,
    PENALTIES,
    RIDGE,
    SMALL_FOREST,
    SelectionResult,
    Winner,
    forest_contest,
    linear_contest,
)
from wagepanel.session import run_concurrently
from wagepanel.sources.prepared import load_population, load_training_table
from wagepanel.storage import join_path, resolve_output_folder

__all__ = [
    "train_linear_models",
    "train_forest_models",
    "evaluate_out_of_time",
    "final_refit",
    "baseline_models",
    "ridge_regression",
    "random_forest_regression",
    "model_save_reload",
    "penalised_coefficients",
    "lasso_path",
    "rolling_backtest",
]

_METRIC_COLUMNS = ("mae", "rmse", "r2")


def train_linear_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare ridge, elastic net and lasso with a mean baseline on held-out rows; save the best."""
    selection = linear_contest(load_population(spark, data_dir, TRAINING_YEAR))
    selection.winner.save(spark, models_path(spark, output_dir))
    return _build_leaderboard(
        spark, selection, PENALTIES, "reg_param double, elastic_net_param double"
    )


def train_forest_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a small and a large random forest on held-out rows, and save the better model."""
    selection = forest_contest(load_population(spark, data_dir, TRAINING_YEAR))
    selection.winner.save(spark, models_path(spark, output_dir))
    return _build_leaderboard(
        spark, selection, FOREST_PARAMS, "num_trees int, max_depth int"
    )


def evaluate_out_of_time(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Evaluate the best model of each family on the test year.

    Models are loaded from ``models_dir`` if given; otherwise model selection is rerun.
    """
    return _evaluate_on_test_set(
        spark, data_dir, load_or_select_best(spark, data_dir, models_dir)
    )


def final_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit each family's best configuration on the full training year, then save and evaluate."""
    train_df = load_training_table(spark, data_dir)
    best_models = _select_best_models(train_df)
    refitted_models, n_train = _fit_models(
        train_df, best_models["linear"].config, best_models["forest"].config
    )
    _save_models(spark, refitted_models, models_path(spark, output_dir))
    return _evaluate_on_test_set(spark, data_dir, refitted_models).select(
        "modelo", "config", *_sample_size_columns(F.lit(n_train)), *_METRIC_COLUMNS
    )


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for baselines that always predict the training mean or median."""
    train_stats = compute_global_quantiles(
        load_population(spark, data_dir, TRAINING_YEAR), SALARY, [50]
    )
    baselines = {"media": train_stats.mean, "mediana": train_stats.quantiles[50]}
    predictions = {
        name: F.lit(value).cast("double") for name, value in baselines.items()
    }
    prediction_col = look_up("modelo", predictions).alias("prediction")
    metrics_df = compute_report(
        load_population(spark, data_dir, TEST_YEAR),
        residuals.regression_metric_structs(predictions),
    )
    return metrics_df.select(
        "modelo",
        prediction_col,
        *_sample_size_columns(F.lit(train_stats.n)),
        *_METRIC_COLUMNS,
    )


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on the training year and predict each test-year record's salary."""
    model = LeastSquares.of(load_population(spark, data_dir, TRAINING_YEAR)).fit(
        PENALTIES[RIDGE]
    )
    return model.predict(_load_test_records(spark, data_dir))


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a large random forest on the training year and predict each test-year record's salary."""
    train_df = load_training_table(spark, data_dir, keys=())
    forests, _ = fit_forests(train_df, {LARGE_FOREST: FOREST_PARAMS[LARGE_FOREST]})
    return forests[LARGE_FOREST].predict(_load_test_records(spark, data_dir))


def model_save_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a ridge model and a forest, then score the test year with the reloaded models.

    The original forest's predictions are included to show that the round trip is lossless.
    """
    fitted_models, _ = _fit_models(
        load_training_table(spark, data_dir, keys=()), RIDGE, SMALL_FOREST
    )
    models_dir = models_path(spark, output_dir)
    _save_models(spark, fitted_models, models_dir)
    reloaded_models = load_or_select_best(spark, data_dir, models_dir)
    models = {
        f"pred_{family}": reloaded.model for family, reloaded in reloaded_models.items()
    }
    models["pred_forest_original"] = fitted_models["forest"].model
    test_df = _load_test_records(spark, data_dir)
    for column, model in models.items():
        test_df = model.predict(test_df, column)
    return test_df.drop(*PREDICTORS)


def penalised_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of each linear configuration, fitted on the full training year."""
    problem = LeastSquares.of(load_population(spark, data_dir, TRAINING_YEAR))
    coefficient_rows = [
        (config, *term)
        for config, penalty in PENALTIES.items()
        for term in problem.fit(penalty).coefficients.items()
    ]
    return create_local_df(
        spark, coefficient_rows, "config string, termino string, coeficiente double"
    )


def lasso_path(
    spark: SparkSession, data_dir: str, strengths: Sequence[int] = (1, 10, 100, 1000)
) -> DataFrame:
    """Return the lasso coefficients and objective value for each regularisation strength."""
    problem = LeastSquares.of(load_population(spark, data_dir, TRAINING_YEAR))
    coefficient_rows = []
    for strength in strengths:
        penalty = Penalty(strength, elastic_net_param=1.0)
        equation = problem.fit(penalty)
        objective = problem.objective(equation, penalty)
        coefficient_rows += [
            (strength, *term, objective) for term in equation.coefficients.items()
        ]
    schema = "reg_param int, termino string, coeficiente double, objetivo double"
    return create_local_df(spark, coefficient_rows, schema)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge model on each quarter, training on all earlier quarters.

    One pass fits all models and a second evaluates them, regardless of the number of quarters.
    """
    population_df = load_population(spark, data_dir)
    cell_moments = compute_cell_moments(population_df, by=[PERIOD])
    predictions, n_train = {}, {}
    for index, period in enumerate(PERIODS):
        if train_moments := [
            cell for cell in cell_moments if cell[PERIOD] in PERIODS[:index]
        ]:
            problem = LeastSquares(train_moments)
            predictions[period] = problem.fit(PENALTIES[RIDGE]).prediction()
            n_train[period] = problem.n
    return (
        population_df.filter(F.col(PERIOD).isin(list(predictions)))
        .withColumn("prediction", look_up(PERIOD, predictions).cast("double"))
        .groupBy(PERIOD)
        .agg(
            F.inline(residuals.regression_metric_structs({RIDGE: F.col("prediction")}))
        )
        .select(
            PERIOD, *_sample_size_columns(look_up(PERIOD, n_train)), *_METRIC_COLUMNS
        )
    )


def load_or_select_best(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> dict[str, Winner]:
    """Load each family's best model from ``models_dir`` if given; otherwise run model selection."""
    if models_dir is None:
        return _select_best_models(load_population(spark, data_dir, TRAINING_YEAR))
    return run_concurrently(
        spark, lambda family: Winner.load(spark, models_dir, family), FAMILIES
    )


def get_best_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> dict[str, residuals.SalaryModel]:
    """Return the underlying models from ``load_or_select_best``, ready for scoring."""
    return {
        family: best.model
        for family, best in load_or_select_best(spark, data_dir, models_dir).items()
    }


def models_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return the models directory for jobs that write to ``output_dir``."""
    return join_path(resolve_output_folder(spark, output_dir, "training"), "models")


def _select_best_models(rows: DataFrame) -> dict[str, Winner]:
    split = split_train_validation(rows)
    return run_concurrently(
        rows.sparkSession,
        lambda family: MODEL_SELECTORS[family](split).winner,
        FAMILIES,
    )


def _fit_models(
    rows: DataFrame, linear: str, forest: str
) -> tuple[dict[str, Winner], int]:
    """Fit the two named configurations on all of ``rows``; return the models and the row count."""
    equation = LeastSquares.of(rows).fit(PENALTIES[linear])
    forests, n_train = fit_forests(rows, {forest: FOREST_PARAMS[forest]})
    fitted_models = Winner("linear", linear, equation), Winner(
        "forest", forest, forests[forest]
    )
    return {fitted.family: fitted for fitted in fitted_models}, n_train


def _save_models(
    spark: SparkSession, chosen: Mapping[str, Winner], models_dir: str
) -> None:
    run_concurrently(
        spark, lambda family: chosen[family].save(spark, models_dir), chosen
    )


def _load_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_population(spark, data_dir, TEST_YEAR).select(
        *PERSON_KEY, SALARY, *PREDICTORS
    )


def _evaluate_on_test_set(
    spark: SparkSession, data_dir: str, chosen: Mapping[str, Winner]
) -> DataFrame:
    config_col = look_up(
        "modelo", {family: best.config for family, best in chosen.items()}
    )
    models = {family: best.model for family, best in chosen.items()}
    metrics_df = residuals.evaluate(_load_test_records(spark, data_dir), models)
    return metrics_df.select(
        "modelo", config_col.alias("config"), "n", *_METRIC_COLUMNS
    )


def _sample_size_columns(n_train: Column) -> tuple[Column, Column]:
    return n_train.cast("bigint").alias("n_train"), F.col("n").alias("n_test")


def _build_leaderboard(
    spark: SparkSession,
    contest: SelectionResult,
    configs: Mapping[str, object],
    parameters: str,
) -> DataFrame:
    """Return one row per candidate model. Baselines have no configuration and null parameters."""
    rows = [
        (
            name,
            *(astuple(configs[name]) if name in configs else (None, None)),
            contest.n_train,
            *(metrics[column] for column in ("n", *_METRIC_COLUMNS)),
            name == contest.winner.config,
        )
        for name, metrics in contest.accuracy.items()
    ]
    metrics_schema = "n_train bigint, n_val bigint, mae double, rmse double, r2 double, is_best boolean"
    return create_local_df(
        spark, rows, f"config string, {parameters}, {metrics_schema}"
    )
