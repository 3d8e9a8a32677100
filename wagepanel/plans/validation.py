"""Cross-validation and permutation importance jobs for the salary models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import PREDICTORS, SALARY, TEST_YEAR
from wagepanel.operators import residuals
from wagepanel.operators.equations import INTERCEPT, WageEquation
from wagepanel.operators.forest import fit_forests
from wagepanel.operators.frames import create_local_df, row_number_in_group
from wagepanel.operators.linear import LeastSquares, compute_cell_moments
from wagepanel.operators.sampling import with_random_partner
from wagepanel.operators.selection import FOREST_PARAMS, LARGE_FOREST, PENALTIES, RIDGE
from wagepanel.sources.prepared import load_population, load_training_table

__all__ = ["cross_validate_models", "predictor_importance"]

_FOLD_SCHEMA = "modelo string, pliegue int, n_train bigint, n_val bigint, mae double, rmse double, r2 double"
_IMPORTANCE_SCHEMA = (
    "modelo string, variable string, n bigint, rmse double, rmse_mezclado double,"
    " importancia double, posicion int"
)


def cross_validate_models(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the mean baseline, ridge model and forest with folds grouped by household.

    Panel members recur across quarters, so a row-level split would leak data and favour models that
    memorise them. Folds are assigned by household number; rows without one go to fold 0. A fold is
    skipped if it is empty or contains every row. One pass fits the linear models for all folds.
    """
    fold_col = F.coalesce(F.pmod("num_hogar", F.lit(folds)), F.lit(0)).cast("int")
    df = load_training_table(spark, data_dir).withColumn("pliegue", fold_col)
    cell_moments = compute_cell_moments(df, by=["pliegue"])
    metric_rows = []
    for fold_id in sorted({cell.pliegue for cell in cell_moments}):
        if train_moments := [cell for cell in cell_moments if cell.pliegue != fold_id]:
            problem = LeastSquares(train_moments)
            models = {"baseline": WageEquation({INTERCEPT: problem.mean_salary})}
            models |= _fit_ridge_and_forest(
                problem, df.filter(F.col("pliegue") != fold_id)
            )
            scores = residuals.evaluate(
                df.filter(F.col("pliegue") == fold_id), models
            ).collect()
            metric_rows += [
                (name, fold_id, problem.n, *metrics) for name, *metrics in scores
            ]
    return create_local_df(spark, metric_rows, _FOLD_SCHEMA)


def predictor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance (increase in test RMSE) for the ridge model and the forest.

    Each test record is scored unchanged, then once per predictor with that value taken from another
    random record. The result is empty unless both years have wage earners.
    """
    train_df = load_training_table(spark, data_dir)
    test_df = load_population(spark, data_dir, TEST_YEAR)
    cell_moments = compute_cell_moments(train_df)
    if not cell_moments or test_df.isEmpty():
        return create_local_df(spark, [], _IMPORTANCE_SCHEMA)
    models = _fit_ridge_and_forest(LeastSquares(cell_moments), train_df)
    df = with_random_partner(test_df, [SALARY, *PREDICTORS])
    for name, model in models.items():
        df = model.predict(df, f"{name}_before")
    permutations = F.inline(F.array(*map(_permuted_features, PREDICTORS)))
    df = df.select(SALARY, *(f"{name}_before" for name in models), permutations)
    for name, model in models.items():
        df = model.predict(df, f"{name}_after")
    return (
        df.groupBy("variable")
        .agg(F.inline(F.array(*map(_permutation_rmse, models))))
        .select("modelo", "variable", "n", "rmse", "rmse_mezclado")
        .withColumn("importancia", F.col("rmse_mezclado") - F.col("rmse"))
        .withColumn(
            "posicion",
            row_number_in_group(["modelo"], [F.desc("importancia"), "variable"]),
        )
    )


def _fit_ridge_and_forest(
    problem: LeastSquares, rows: DataFrame
) -> dict[str, residuals.SalaryModel]:
    forests, _ = fit_forests(rows, {"forest": FOREST_PARAMS[LARGE_FOREST]})
    return {"linear": problem.fit(PENALTIES[RIDGE]), **forests}


def _permuted_features(shuffled: str) -> Column:
    feature_cols = (
        F.col(f"partner.{name}" if name == shuffled else name) for name in PREDICTORS
    )
    return F.struct(F.lit(shuffled).alias("variable"), *feature_cols)


def _permutation_rmse(model: str) -> Column:
    original_rmse, permuted_rmse = (
        F.sqrt(F.avg((F.col(SALARY) - F.col(f"{model}_{suffix}")) ** 2))
        for suffix in ("before", "after")
    )
    return F.struct(
        F.lit(model).alias("modelo"),
        F.count("*").alias("n"),
        original_rmse.alias("rmse"),
        permuted_rmse.alias("rmse_mezclado"),
    )
