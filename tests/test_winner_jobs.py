"""Check that jobs training both model families avoid redundant record-level processing."""

import pytest

from tests.checks import get_executed_plan
from wagepanel import storage
from wagepanel.codebook import PERSON_KEY
from wagepanel.plans import diagnostics, training


@pytest.fixture
def record_tables(monkeypatch):
    """Capture the columns of each record-level staging table written during the test."""
    written_columns = []
    write_table = storage.write_table

    def write_table_spy(df, path):
        if set(PERSON_KEY) <= set(df.columns):
            written_columns.append(df.columns)
        return write_table(df, path)

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    return written_columns


def test_model_families_share_train_validation_split(
    spark, constant_panel, record_tables
):
    diagnostics.score_with_winners(spark, constant_panel)
    assert sum("lado" in columns for columns in record_tables) == 1


def test_raw_waves_are_split_without_intermediate_table(
    spark, constant_panel, record_tables
):
    training.evaluate_out_of_time(spark, constant_panel)
    assert len(record_tables) == 1


def test_error_analysis_writes_training_data_once(spark, constant_panel, record_tables):
    diagnostics.analyse_model_errors(spark, constant_panel)
    assert len(record_tables) == 1


@pytest.mark.parametrize(
    "job", [training.model_save_reload, training.random_forest_regression]
)
def test_full_year_fit_does_not_write_person_keys(
    spark, constant_panel, record_tables, job
):
    assert job(spark, constant_panel).select(*PERSON_KEY).count() == 7
    assert not record_tables


def test_reloaded_forests_score_without_sort_or_shuffle(spark, constant_panel):
    plan = get_executed_plan(training.model_save_reload(spark, constant_panel))
    assert "sort_array" not in plan and "Exchange" not in plan
