"""Hyperparameter selection for each model family, and persistence of the best models."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from wagepanel.errors import MissingTableError
from wagepanel.operators.equations import INTERCEPT, WageEquation
from wagepanel.operators.features import ALL_PREDICTORS, Predictors
from wagepanel.operators.forest import Forest, ForestParams, fit_forests
from wagepanel.operators.frames import create_local_df
from wagepanel.operators.linear import LeastSquares, Penalty
from wagepanel.operators.residuals import SalaryModel, evaluate
from wagepanel.operators.sampling import DataSplit, split_train_validation
from wagepanel.storage import join_path, is_complete, write_table

RIDGE = "lr_ridge"
SMALL_FOREST = "rf_50_8"
LARGE_FOREST = "rf_100_10"

# Candidate configurations for each family. Ties go to the one listed first.
PENALTIES = {
    RIDGE: Penalty(0.1, 0.0),
    "lr_elasticnet": Penalty(0.1, 0.5),
    "lr_lasso": Penalty(0.05, 1.0),
}
FOREST_PARAMS = {
    SMALL_FOREST: ForestParams(50, 8),
    LARGE_FOREST: ForestParams(100, 10),
}

BASELINE = "baseline_mean"

_LOADERS: Mapping[str, Callable[[SparkSession, str], SalaryModel]] = {
    "linear": WageEquation.load,
    "forest": Forest.load,
}
FAMILIES = tuple(_LOADERS)


@dataclass(frozen=True)
class Winner:
    """A family's best configuration and its fitted model."""

    family: str
    config: str
    model: SalaryModel

    def save(self, spark: SparkSession, models_dir: str) -> None:
        """Save the model under its family in ``models_dir``, overwriting any existing model."""
        self.model.save(spark, join_path(models_dir, self.family))
        metadata_df = create_local_df(spark, [[self.config]], "config string")
        write_table(metadata_df, model_metadata_path(models_dir, self.family))

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str, family: str) -> "Winner":
        """Load the family's saved model from ``models_dir``; no training data is required."""
        metadata_path = model_metadata_path(models_dir, family)
        if not is_complete(spark, metadata_path):
            raise MissingTableError(f"{models_dir} holds no saved {family} model")
        config = (
            spark.read.schema("config string").parquet(metadata_path).first().config
        )
        return cls(
            family, config, _LOADERS[family](spark, join_path(models_dir, family))
        )


@dataclass(frozen=True)
class SelectionResult:
    """Validation metrics for each of a family's configurations, and the best model."""

    n_train: int
    accuracy: Mapping[str, Row]
    winner: Winner


def model_metadata_path(models_dir: str, family: str) -> str:
    """Return the path of the one-row table that holds a saved model's configuration name.

    The table is inside the model directory and is written last, so it also marks a complete save.
    """
    return join_path(models_dir, family, "_card", "config")


def linear_contest(
    rows: DataFrame | DataSplit,
    penalties: Mapping[str, Penalty] = PENALTIES,
    predictors: Predictors = ALL_PREDICTORS,
) -> SelectionResult:
    """Select a penalty by validation RMSE. A training-mean baseline is scored but never chosen."""
    train_df, validation_df = _ensure_split(rows, predictors)
    problem = LeastSquares.of(train_df, predictors)
    models = {name: problem.fit(penalty) for name, penalty in penalties.items()}
    baseline = {BASELINE: WageEquation({INTERCEPT: problem.mean_salary})}
    return _select_best_model("linear", problem.n, validation_df, models, baseline)


def forest_contest(
    rows: DataFrame | DataSplit,
    shapes: Mapping[str, ForestParams] = FOREST_PARAMS,
    predictors: Predictors = ALL_PREDICTORS,
) -> SelectionResult:
    """Select forest hyperparameters on the same validation set as the linear models."""
    train_df, validation_df = _ensure_split(rows, predictors)
    models, n_train = fit_forests(train_df, shapes, predictors)
    return _select_best_model("forest", n_train, validation_df, models, {})


MODEL_SELECTORS = {"linear": linear_contest, "forest": forest_contest}


def _ensure_split(rows: DataFrame | DataSplit, predictors: Predictors) -> DataSplit:
    """Split ``rows`` into train and validation sets, unless given a split shared by families."""
    if isinstance(rows, DataSplit):
        return rows
    return split_train_validation(rows, predictors.numeric + predictors.codes)


def _select_best_model(
    family: str,
    n_train: int,
    validation_df: DataFrame,
    candidates: Mapping[str, SalaryModel],
    baselines: Mapping[str, SalaryModel],
) -> SelectionResult:
    metric_rows = evaluate(validation_df, {**candidates, **baselines}).collect()
    metrics = {row.modelo: row for row in metric_rows}
    rmse_by_model = {
        row.modelo: math.inf if row.rmse is None else row.rmse for row in metric_rows
    }
    best_config = min(candidates, key=rmse_by_model.get)
    return SelectionResult(
        n_train, metrics, Winner(family, best_config, candidates[best_config])
    )
