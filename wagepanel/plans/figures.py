"""Jobs that store the small tables behind the study's figures, among its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import PERIOD, PREDICTORS, SALARY, TEST_YEAR
from wagepanel.operators import residuals
from wagepanel.operators.frames import union_by_name
from wagepanel.plans import exploration
from wagepanel.plans.diagnostics import BIN_WIDTH
from wagepanel.plans.training import get_best_models
from wagepanel.session import run_concurrently
from wagepanel.sources.prepared import load_population
from wagepanel.storage import resolve_output_folder, staged, write_report

__all__ = ["store_exploration_figures", "winner_plot_tables"]

# For the job behind each figure: its series, point, place on the salary axis and value, as SQL.
_EXPLORATION_FIGURES = {
    exploration.category_distribution: ("variable", "codigo", "NULL", "n"),
    exploration.salary_histogram: ("escala", "tramo", "desde", "n"),
    exploration.salary_density: ("'lineal'", "punto", "salario", "densidad"),
    exploration.median_by_group: ("variable", "codigo", "NULL", "mediana"),
    exploration.median_by_period: (f"'{PERIOD}'", PERIOD, "NULL", "mediana_salario"),
    exploration.correlation_matrix: ("variable_x", "variable_y", "NULL", "r"),
}
_POINT_TYPES = {
    "serie": "string",
    "punto": "string",
    "salario": "double",
    "valor": "double",
}

_WINNER_FIGURES = {
    "actual_vs_predicted_bins": residuals.prediction_grid,
    "residual_bins": residuals.residual_spread,
}

EXPLORATION_REPORTS = tuple(job.__name__ for job in _EXPLORATION_FIGURES)
WINNER_REPORTS = tuple(_WINNER_FIGURES)


def store_exploration_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the six tables of the exploration figures, and return all their points in one list."""
    output_dir = resolve_output_folder(spark, output_dir, "figures")

    def store(job) -> DataFrame:
        stored = write_report(job(spark, data_dir), output_dir, job.__name__)
        columns = zip(_EXPLORATION_FIGURES[job], _POINT_TYPES.items())
        points = (F.expr(sql).cast(kind).alias(name) for sql, (name, kind) in columns)
        return stored.select(F.lit(job.__name__).alias("figura"), *points)

    return union_by_name(run_concurrently(spark, store, _EXPLORATION_FIGURES).values())


def winner_plot_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Store both winners' grid of actual against predicted salary, and their residual bands.

    The winners come from ``models_dir`` or are trained, and score every test-year record once. The
    result is the grid, each cell with the residual figures of its bin of predictions.
    """
    models = get_best_models(spark, data_dir, models_dir)
    rows = load_population(spark, data_dir, TEST_YEAR).select(SALARY, *PREDICTORS)
    scored = staged(residuals.score(rows, models).drop(*PREDICTORS))
    output_dir = resolve_output_folder(spark, output_dir, "figures")

    def store(name: str) -> DataFrame:
        return write_report(_WINNER_FIGURES[name](scored, BIN_WIDTH), output_dir, name)

    grid, bands = run_concurrently(spark, store, _WINNER_FIGURES).values()
    cells = grid.join(
        bands.withColumnRenamed("n", "n_tramo"), ["modelo", "predicho_desde"]
    )
    return cells.select(*grid.columns, "n_tramo", "error_medio", "p10", "p90")
