"""Multi-model scoring and residual analysis.

A residual is the salary minus the prediction: it is positive where a model underestimates.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagepanel.codebook import SALARY
from wagepanel.functions.expressions import bin_start, has_multiple_values, percent
from wagepanel.operators.frames import row_number_in_group, compute_report
from wagepanel.operators.quantiles import Ranking, counts_near_quantiles


class SalaryModel(Protocol):
    """The common interface of wage equations and forest models."""

    def predict(self, df: DataFrame, column: str = "prediction") -> DataFrame:
        """Return ``df`` with the predicted salary in ``column``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its encoding, overwriting any existing model."""


def predict_all(
    df: DataFrame, models: Mapping[str, SalaryModel]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with a prediction column per model, and those columns keyed by model name."""
    predictions = {}
    for index, (name, model) in enumerate(models.items()):
        df = model.predict(df, f"prediction_{index}")
        predictions[name] = F.col(f"prediction_{index}")
    return df, predictions


def stack(predicted_df: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Unpivot the prediction columns into ``modelo`` and ``prediction``, and add ``residuo``."""
    pairs = F.array(
        *(
            F.struct(F.lit(name), value.alias("prediction"))
            for name, value in predictions.items()
        )
    )
    typed_pairs = pairs.cast("array<struct<modelo: string, prediction: double>>")
    return (
        predicted_df.select("*", F.inline(typed_pairs))
        .drop(*predictions.values())
        .withColumn("residuo", F.col(SALARY) - F.col("prediction"))
    )


def score(df: DataFrame, models: Mapping[str, SalaryModel]) -> DataFrame:
    """Score each batch or streaming row per ``modelo``, adding ``prediction`` and ``residuo``."""
    return stack(*predict_all(df, models))


def evaluate(df: DataFrame, models: Mapping[str, SalaryModel]) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` for each ``modelo`` in a single pass."""
    predicted_df, predictions = predict_all(df, models)
    return compute_report(predicted_df, regression_metric_structs(predictions))


def regression_metric_structs(predictions: Mapping[str, Column]) -> Column:
    """Aggregate to one metrics struct per model. ``r2`` is null if all salaries are equal."""

    def build_metrics(name: str) -> Column:
        residual = F.col(SALARY) - predictions[name]
        mse = F.avg(residual * residual)
        r2 = F.when(
            has_multiple_values(SALARY), 1 - F.try_divide(mse, F.var_pop(SALARY))
        )
        return F.struct(
            F.lit(name), F.count("*"), F.avg(F.abs(residual)), F.sqrt(mse), r2
        )

    fields = "modelo: string, n: bigint, mae: double, rmse: double, r2: double"
    return F.array(*map(build_metrics, predictions)).cast(f"array<struct<{fields}>>")


def summarise_errors(
    scored: DataFrame, group_cols: Sequence[str | Column], *aggs: Column
) -> DataFrame:
    """Compute ``n``, ``mae`` and the mean residual (``error_medio``) per model and group."""
    return scored.groupBy("modelo", *group_cols).agg(
        F.count("*").alias("n"),
        F.avg(F.abs("residuo")).alias("mae"),
        F.avg("residuo").alias("error_medio"),
        *aggs,
    )


def errors_by_code(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Summarise errors per model, dimension and category code, ranked by group size."""
    unpivoted_df = scored.unpivot(
        ["modelo", "residuo"], dimensions, "dimension", "grupo"
    )
    return summarise_errors(unpivoted_df, ["dimension", "grupo"]).withColumn(
        "posicion", row_number_in_group(["modelo", "dimension"], [F.desc("n"), "grupo"])
    )


def errors_in_tail(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Summarise each model's errors for salaries at or above ``threshold``."""
    threshold_lit = F.lit(threshold).cast("double")
    tail_residual = F.when(F.col(SALARY) >= threshold_lit, F.col("residuo"))
    return scored.groupBy("modelo").agg(
        F.count("*").alias("n"),
        threshold_lit.alias("umbral"),
        F.count(tail_residual).alias("n_cola"),
        F.avg(tail_residual).alias("error_medio"),
        F.avg(F.abs(tail_residual)).alias("mae"),
    )


def errors_by_band(
    scored: DataFrame, cut_points: Mapping[int, float | None]
) -> DataFrame:
    """Summarise errors per model and ``banda``, the highest band the salary reaches, or else 0."""
    band_cases = (
        F.when(F.col(SALARY) >= cut_points[band], band)
        for band in sorted(cut_points, reverse=True)
    )
    return summarise_errors(
        scored,
        [F.coalesce(*band_cases, F.lit(0)).alias("banda")],
        F.min(SALARY).alias("salario_desde"),
        percent(F.count_if(F.col("residuo") > 0), F.count("*")).alias(
            "pct_subestimados"
        ),
    )


def prediction_grid(scored: DataFrame, width: float) -> DataFrame:
    """Build a 2D histogram of actual against predicted salary, with shared axis limits."""
    model_window = Window.partitionBy("modelo")
    return scored.groupBy(
        "modelo",
        bin_start(F.col(SALARY), width).alias("real_desde"),
        bin_start(F.col("prediction"), width).alias("predicho_desde"),
    ).agg(
        F.count("*").alias("n"),
        F.min(F.min(F.least(SALARY, "prediction")))
        .over(model_window)
        .alias("limite_min"),
        F.max(F.max(F.greatest(SALARY, "prediction")))
        .over(model_window)
        .alias("limite_max"),
    )


def residual_spread(scored: DataFrame, width: float) -> DataFrame:
    """Compute the mean and exact p10 and p90 of residuals per model and predicted salary bin."""
    group_cols = ["modelo", "predicho_desde"]
    binned_df = scored.withColumn(
        "predicho_desde", bin_start(F.col("prediction"), width)
    )
    deciles = {"p10": 10, "p90": 90}
    residual_sum = F.sum("residuo").alias("suma")
    counts_df = counts_near_quantiles(
        binned_df, group_cols, "residuo", deciles.values(), residual_sum
    )
    summary_df = Ranking(counts_df, group_cols, "residuo").quantiles(
        deciles, {"suma": F.col("suma")}
    )
    mean_error = (F.col("suma") / F.col("n")).alias("error_medio")
    return summary_df.select(*group_cols, "n", mean_error, "p10", "p90")
