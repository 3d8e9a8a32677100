"""Feature engineering jobs for wage earner records: scaling, encoding and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import (
    CODE_PREDICTORS,
    NUMERIC_PREDICTORS,
    PERIOD,
    PERSON_KEY,
    SALARY,
    TEST_YEAR,
    TRAINING_YEAR,
    YEARS,
)
from wagepanel.operators.features import fit_encoding, fit_scales, build_category_index
from wagepanel.operators.panel import flag_split_overlap
from wagepanel.operators.sampling import with_split_label
from wagepanel.sources.lookups import get_test_periods
from wagepanel.sources.prepared import load_population

__all__ = [
    "standardise_features",
    "category_index",
    "encode_features",
    "holdout_split",
    "temporal_split",
]


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add z-scores that put training-year age, tenure, hours and salary on a common scale."""
    columns = (*NUMERIC_PREDICTORS, SALARY)
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    scalers = fit_scales(train_df, columns)
    z_scores = (
        scaler.standardise(name).alias(f"z_{name}") for name, scaler in scalers.items()
    )
    return train_df.select(*PERSON_KEY, *columns, *z_scores)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index category codes by training-year frequency, with training and test counts per code."""
    samples = {f"n_{year}": load_population(spark, data_dir, year) for year in YEARS}
    return build_category_index(samples, CODE_PREDICTORS)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test-year feature vectors using the encoding fitted on the training year."""
    encoding = fit_encoding(
        load_population(spark, data_dir, TRAINING_YEAR), CODE_PREDICTORS
    )
    return load_population(spark, data_dir, TEST_YEAR).select(
        *PERSON_KEY,
        SALARY,
        *(encoding.index(name).alias(f"{name}_idx") for name in CODE_PREDICTORS),
        F.array(*NUMERIC_PREDICTORS, *encoding.indicators()).alias("features"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each training-year record with the holdout split used by the training jobs."""
    return with_split_label(load_population(spark, data_dir, TRAINING_YEAR))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label records as train or test using the period registry, and flag people in both splits."""
    is_test = F.col(PERIOD).isin(get_test_periods(spark, data_dir))
    split_label = F.when(is_test, "test").otherwise("train")
    split_df = load_population(spark, data_dir).select(
        *PERSON_KEY, SALARY, split_label.alias("lado")
    )
    return flag_split_overlap(split_df, is_test)
