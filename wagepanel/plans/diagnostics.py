"""Jobs that analyse the salary models' prediction errors and bias on the test year.

The first two evaluate the best trained models. The others evaluate the stored equations, or the
saved best models when given a ``models_dir``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagepanel.codebook import PERSON_KEY, PREDICTORS, SALARY, TEST_YEAR
from wagepanel.operators import residuals
from wagepanel.operators.quantiles import compute_global_quantiles
from wagepanel.operators.sampling import sample_deterministically
from wagepanel.operators.summaries import percentile_table
from wagepanel.plans.exploration import PLOT_SAMPLE_SIZE, SALARY_PERCENTILES
from wagepanel.plans.segmentation import with_standard_segment
from wagepanel.plans.training import get_best_models
from wagepanel.session import run_concurrently
from wagepanel.sources.lookups import read_equations
from wagepanel.sources.prepared import load_population
from wagepanel.storage import (
    checkpoint_to_storage,
    resolve_output_folder,
    staged,
    write_report,
)

__all__ = [
    "analyse_model_errors",
    "score_with_winners",
    "score_residuals",
    "regression_metrics",
    "error_by_group",
    "tail_bias",
    "error_by_salary_band",
    "error_by_segment",
    "actual_vs_predicted_bins",
    "residual_bins",
    "residual_sample",
]

ERROR_DIMENSIONS = ("nivel_educativo", "dominio")
TAIL_PERCENTILE = 95
BIN_WIDTH = 500.0

_PLOT_COLUMNS = ("modelo", SALARY, "prediction", "residuo")
_RESIDUAL_COLUMNS = ("modelo", *PERSON_KEY, SALARY, "prediction", "residuo")


def analyse_model_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return errors by education and area for the two best models (from ``models_dir`` or trained).

    Also writes a plot sample, the salary percentiles and the upper-tail bias to ``reports``.
    """
    models = get_best_models(spark, data_dir, models_dir)
    test_df = load_population(spark, data_dir, TEST_YEAR).select(SALARY, *PREDICTORS)
    predictions_df, prediction_cols = residuals.predict_all(test_df, models)
    predictions_df = staged(predictions_df)
    scored_df = residuals.stack(predictions_df, prediction_cols)
    sample_df = residuals.stack(
        sample_deterministically(predictions_df, PLOT_SAMPLE_SIZE), prediction_cols
    )
    percentiles_df = checkpoint_to_storage(
        percentile_table(predictions_df, SALARY, SALARY_PERCENTILES)
    )
    threshold = (
        percentiles_df.filter(F.col("percentil") == TAIL_PERCENTILE).first().valor
    )
    reports = {
        "residual_sample": sample_df.select(*_PLOT_COLUMNS),
        "salary_percentiles": percentiles_df,
        "tail_bias": residuals.errors_in_tail(scored_df, threshold),
    }
    output_dir = resolve_output_folder(spark, output_dir, "errors")
    run_concurrently(
        spark, lambda name: write_report(reports[name], output_dir, name), reports
    )
    return residuals.errors_by_code(scored_df, ERROR_DIMENSIONS).drop("posicion")


def score_with_winners(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return test-year predictions and residuals for the two best models, loaded or trained."""
    models = get_best_models(spark, data_dir, models_dir)
    return residuals.score(load_population(spark, data_dir, TEST_YEAR), models).select(
        *_RESIDUAL_COLUMNS
    )


def score_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and residual for each test-year record and stored equation."""
    return _score_with_best_models(spark, data_dir).select(*_RESIDUAL_COLUMNS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each stored equation and flag the one with the lowest RMSE."""
    test_df = load_population(spark, data_dir, TEST_YEAR)
    metrics_df = residuals.evaluate(test_df, read_equations(spark, data_dir)).filter(
        "n > 0"
    )
    rmse_rank = F.row_number().over(Window.partitionBy("n").orderBy("rmse", "modelo"))
    return metrics_df.withColumn("is_best", rmse_rank == 1)


def error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored equation's MAE and mean error by education level and by area."""
    errors_df = residuals.errors_by_code(
        _score_with_best_models(spark, data_dir), ERROR_DIMENSIONS
    )
    return errors_df.orderBy("modelo", "dimension", "posicion")


def tail_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each stored equation underestimates the top 5% of test-year salaries."""
    test_df = load_population(spark, data_dir, TEST_YEAR)
    threshold = percentile_table(test_df, SALARY, [TAIL_PERCENTILE]).first().valor
    scored_df = residuals.score(test_df, read_equations(spark, data_dir))
    return residuals.errors_in_tail(scored_df, threshold)


def error_by_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored equation's errors by salary band, using exact percentiles as bounds."""
    test_df = load_population(spark, data_dir, TEST_YEAR)
    cut_points = compute_global_quantiles(test_df, SALARY, SALARY_PERCENTILES).quantiles
    scored_df = residuals.score(test_df, read_equations(spark, data_dir))
    return residuals.errors_by_band(scored_df, cut_points).select(
        "modelo",
        "banda",
        "salario_desde",
        "n",
        "mae",
        "error_medio",
        "pct_subestimados",
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored equation's errors by standard worker segment."""
    segmented_df = with_standard_segment(
        load_population(spark, data_dir, TEST_YEAR), data_dir
    )
    assigned_df = segmented_df.filter(F.col("esquema").isNotNull())
    scored_df = residuals.score(assigned_df, read_equations(spark, data_dir))
    errors_df = residuals.summarise_errors(
        scored_df, ["segmento"], F.avg(SALARY).alias("salario_medio")
    )
    return errors_df.select(
        "modelo", "segmento", "n", "salario_medio", "mae", "error_medio"
    )


def actual_vs_predicted_bins(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Bin all test-year records by actual and predicted salary for each model's heat map."""
    return residuals.prediction_grid(
        _score_with_best_models(spark, data_dir, models_dir), BIN_WIDTH
    )


def residual_bins(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Summarise each model's residual distribution by prediction bin."""
    return residuals.residual_spread(
        _score_with_best_models(spark, data_dir, models_dir), BIN_WIDTH
    )


def residual_sample(
    spark: SparkSession, data_dir: str, size: int = PLOT_SAMPLE_SIZE
) -> DataFrame:
    """Score the same deterministic sample with every stored equation, for scatter plots."""
    test_df = load_population(spark, data_dir, TEST_YEAR).select(SALARY, *PREDICTORS)
    scored_df = residuals.score(
        sample_deterministically(test_df, size), read_equations(spark, data_dir)
    )
    return scored_df.select(*_PLOT_COLUMNS)


def _score_with_best_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    test_df = load_population(spark, data_dir, TEST_YEAR)
    if models_dir is None:
        return residuals.score(test_df, read_equations(spark, data_dir))
    return residuals.score(test_df, get_best_models(spark, data_dir, models_dir))
