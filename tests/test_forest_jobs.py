"""Test that random forest jobs do not rescan the training data for each tree level."""

import pytest

from tests.checks import rows_moved
from wagepanel.plans import diagnostics, figures, ingest, training, validation
from wagepanel.sources.prepared import load_population

# Combined scan budget for splitting, binning, sampling, the linear fit and scoring.
READS_PER_FOREST = 16


@pytest.fixture(scope="module")
def reads_per_row(spark, small_panel, tmp_path_factory):
    """Return a helper that runs a job on prepared tables and reports rows read per training row."""
    prepared_dir = str(tmp_path_factory.mktemp("prepared"))
    ingest.prepare_population(spark, small_panel, prepared_dir)
    n_training_rows = load_population(spark, prepared_dir, 2025).count()

    def measure(job):
        with rows_moved(spark) as row_counts:
            job(spark, prepared_dir).collect()
        return row_counts["read"] / n_training_rows

    return measure


def test_cross_validation_within_scan_budget(reads_per_row):
    assert reads_per_row(validation.cross_validate_models) < 4 * READS_PER_FOREST


def test_forest_training_within_scan_budget(reads_per_row):
    assert reads_per_row(training.train_forest_models) < READS_PER_FOREST


def test_best_model_scoring_within_scan_budget(reads_per_row):
    assert reads_per_row(diagnostics.score_with_winners) < READS_PER_FOREST


def test_random_forest_regression_within_scan_budget(reads_per_row):
    assert reads_per_row(training.random_forest_regression) < READS_PER_FOREST


def test_predictor_importance_within_scan_budget(reads_per_row):
    assert reads_per_row(validation.predictor_importance) < READS_PER_FOREST


def test_out_of_time_evaluation_within_scan_budget(reads_per_row):
    assert reads_per_row(training.evaluate_out_of_time) < READS_PER_FOREST


def test_error_analysis_within_scan_budget(reads_per_row):
    assert reads_per_row(diagnostics.analyse_model_errors) < READS_PER_FOREST


def test_best_model_plot_tables_within_scan_budget(reads_per_row):
    assert reads_per_row(figures.winner_plot_tables) < READS_PER_FOREST


def test_model_save_reload_within_scan_budget(reads_per_row):
    assert reads_per_row(training.model_save_reload) < READS_PER_FOREST
