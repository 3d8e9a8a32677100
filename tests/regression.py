"""Reference regression on row-level pandas data, used to validate the models."""

import numpy as np
import pandas as pd

from wagepanel.codebook import CODE_PREDICTORS, PREDICTORS, SALARY


def build_design_matrix(df: pd.DataFrame) -> pd.DataFrame:
    """Return the numeric predictors and a one-hot column like ``dominio=2`` per observed code."""
    predictors = df[list(PREDICTORS)]
    return pd.get_dummies(
        predictors, columns=list(CODE_PREDICTORS), prefix_sep="=", dtype=float
    )


def ridge_predictions(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.Series:
    """Fit a ridge model with penalty 0.1 on standardised features and predict on ``test_df``."""
    features = build_design_matrix(train_df)
    salary = train_df[SALARY]
    if salary.nunique() == 1:
        return pd.Series(salary.iloc[0], test_df.index)
    features = features.loc[:, features.nunique() > 1]
    means = features.mean()
    stddevs = features.std(ddof=0)
    scaled = (features - means) / stddevs
    penalty = len(train_df) * 0.1 / salary.std(ddof=0) * np.eye(len(means))
    coefficients = np.linalg.solve(
        scaled.T @ scaled + penalty, scaled.T @ (salary - salary.mean())
    )
    test_features = build_design_matrix(test_df).reindex(
        columns=features.columns, fill_value=0.0
    )
    return salary.mean() + (test_features - means) / stddevs @ coefficients


def accuracy(df: pd.DataFrame, predictions: pd.Series | float) -> tuple:
    """Return MAE, RMSE and R squared. R squared is None if the salaries do not vary."""
    residual = df[SALARY] - predictions
    salary = df[SALARY]
    mse = float((residual**2).mean())
    r2 = float(1 - mse / salary.var(ddof=0)) if salary.nunique() > 1 else None
    return float(residual.abs().mean()), mse**0.5, r2
