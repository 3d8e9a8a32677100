"""Jobs that compute descriptive statistics for wage earners and the data for the study's plots.

Statistics are unweighted and include duplicate records unless noted otherwise. ``data_dir`` may
contain raw waves or prepared tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import (
    CODE_PREDICTORS,
    MEASURES,
    PERIOD,
    PERSON,
    PERSON_KEY,
    PREDICTORS,
    SALARY,
    TEST_YEAR,
    TRAINING_YEAR,
    YEARS,
)
from wagepanel.operators import distributions, summaries
from wagepanel.operators.features import with_labels
from wagepanel.operators.frames import top_n_per_group
from wagepanel.operators.sampling import sample_deterministically
from wagepanel.sources.lookups import code_labels
from wagepanel.sources.prepared import load_population

__all__ = [
    "describe_population",
    "numeric_summary",
    "salary_percentiles_approx",
    "correlation_matrix",
    "category_distribution",
    "median_by_group",
    "median_by_period",
    "mean_median_gap",
    "salary_quantile_table",
    "weighted_salary_estimates",
    "salary_histogram",
    "salary_density",
    "wave_drift",
    "plot_sample",
    "top_salaries",
    "decode_labels",
]

SALARY_PERCENTILES = (25, 50, 75, 90, 95, 99)
PLOT_SAMPLE_SIZE = 5000


def describe_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training year's measures overall, and salary by category and quarter."""
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    return summaries.describe(train_df, MEASURES, {SALARY: (*CODE_PREDICTORS, PERIOD)})


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training year's measures with exact quantiles, for publication."""
    return summaries.compute_exact_summary(
        load_population(spark, data_dir, TRAINING_YEAR), MEASURES
    ).select(
        "variable",
        "n",
        "media",
        "mediana",
        "std",
        "minimo",
        "maximo",
        "p25",
        "p75",
        "p95",
    )


def salary_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the test year's salary percentiles with a relative rank error of at most 0.1%."""
    test_df = load_population(spark, data_dir, TEST_YEAR)
    return summaries.percentile_table(test_df, SALARY, SALARY_PERCENTILES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between salary, age, tenure and hours in the training year."""
    return summaries.compute_correlations(
        load_population(spark, data_dir, TRAINING_YEAR), MEASURES
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-year frequencies of education level, occupational category and area."""
    shares_df = summaries.category_shares(
        load_population(spark, data_dir, TRAINING_YEAR), CODE_PREDICTORS
    )
    return shares_df.orderBy("variable", "posicion")


def median_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank education levels and occupational categories by training-year median salary."""
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    medians_df = summaries.ranked_medians(
        train_df, ["nivel_educativo", "categoria_ocupacional"], SALARY
    )
    return medians_df.orderBy("variable", "posicion")


def median_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size and approximate median salary for each training-year quarter."""
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    medians_df = summaries.approx_medians(train_df, [PERIOD], SALARY)
    return medians_df.select(
        PERIOD, "n", F.col("mediana").alias("mediana_salario")
    ).orderBy(PERIOD)


def mean_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between mean and exact median salary, per area and overall."""
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    return (
        summaries.exact_cube(train_df, ["dominio"], SALARY, {"mediana": 50})
        .withColumn("brecha", F.col("media") - F.col("mediana"))
        .withColumn("pct_brecha", 100 * F.col("brecha") / F.col("mediana"))
    )


def salary_quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of approximate salary quartiles by quarter, area, education and job category."""
    return summaries.approx_cube(
        load_population(spark, data_dir, TRAINING_YEAR),
        [PERIOD, "dominio", "nivel_educativo", "categoria_ocupacional"],
        SALARY,
        {"p25": 25, "mediana": 50, "p75": 75},
    )


def weighted_salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wage earner counts and salaries by quarter and area using sampling weights."""
    population_df = load_population(spark, data_dir)
    return summaries.compute_weighted_estimates(
        population_df, [PERIOD], ["dominio"], SALARY, "factor"
    )


def salary_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of training-year salaries on linear and log scales."""
    return distributions.compute_histograms(
        load_population(spark, data_dir, TRAINING_YEAR), SALARY, bins
    )


def salary_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate to overlay on the salary histogram."""
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    return distributions.estimate_kernel_density(
        train_df, SALARY, points
    ).withColumnRenamed("valor", "salario")


def wave_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in salary and each predictor between the training and test years."""
    samples = {f"n_{year}": load_population(spark, data_dir, year) for year in YEARS}
    return distributions.compute_drift(samples, MEASURES, CODE_PREDICTORS)


def plot_sample(
    spark: SparkSession, data_dir: str, size: int = PLOT_SAMPLE_SIZE
) -> DataFrame:
    """Return a small, reproducible random sample of the training year for scatter plots."""
    train_df = load_population(spark, data_dir, TRAINING_YEAR)
    return sample_deterministically(train_df.select(*PERSON_KEY, *MEASURES), size)


def top_salaries(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each quarter's highest salaries, to help find outliers that skew the mean."""
    tie_breakers = (F.asc_nulls_last(name) for name in (*PERSON, *PREDICTORS))
    top_earners_df = top_n_per_group(
        load_population(spark, data_dir),
        [PERIOD],
        [F.desc(SALARY), *tie_breakers],
        count,
    )
    return top_earners_df.select(PERIOD, "posicion", *PERSON, SALARY, *PREDICTORS)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wage earners with labels for education level, occupational category and area."""
    population_df = load_population(spark, data_dir).select(
        *PERSON_KEY, SALARY, *CODE_PREDICTORS
    )
    return with_labels(population_df, code_labels(spark, data_dir))
