"""Longitudinal jobs on the rotating panel, which interviews the same people in several quarters."""

from pyspark.sql import DataFrame, SparkSession

from wagepanel.codebook import PERIODS, TOTAL, TRAINING_YEAR, get_periods_for_years
from wagepanel.operators import panel
from wagepanel.sources.prepared import load_population
from wagepanel.sources.waves import load_pooled_waves, loaded_waves

__all__ = [
    "panel_depth",
    "panel_transitions",
    "panel_salary_change",
    "distinct_persons_approx",
]


def panel_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people interviewed in each combination of quarters."""
    return panel.attendance_patterns(load_pooled_waves(spark, data_dir), PERIODS)


def panel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarterly transitions between wage employment, other employment and non-employment."""
    return panel.transitions(load_pooled_waves(spark, data_dir), PERIODS)


def panel_salary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise within-person salary changes between consecutive quarters."""
    return panel.compute_salary_changes(load_population(spark, data_dir), PERIODS)


def distinct_persons_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households and people per quarter, for the training year and overall."""
    periods_by_scope = {period: [period] for period in PERIODS}
    periods_by_scope |= {
        str(TRAINING_YEAR): get_periods_for_years(TRAINING_YEAR),
        TOTAL: PERIODS,
    }
    return panel.estimate_distinct_units(
        loaded_waves(spark, data_dir), periods_by_scope
    )
