"""End-to-end tests of the study pipeline: outputs, model quality and resuming interrupted runs."""

import logging
import shutil

import pandas as pd
import pytest

from tests import panels
from tests.checks import (
    assert_matches_sql,
    assert_approx_quantile,
    assert_same_rows,
    query_wage_earners,
    pandas_to_rows,
    collect_rows,
    run_sql,
)
from tests.regression import accuracy, ridge_predictions
from wagepanel.codebook import SALARY
from wagepanel.errors import MissingTableError, NoTrainingRowsError
from wagepanel.operators.residuals import score
from wagepanel.plans import (
    diagnostics,
    exploration_sql,
    figures,
    ingest_sql,
    segmentation,
    training,
)
from wagepanel.plans.study import run_full_study
from wagepanel.sources.prepared import load_population

IN_2025 = "periodo_archivo < '2026'"


@pytest.fixture(scope="module")
def study(spark, medium_panel, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    run_full_study(spark, medium_panel, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def scored(spark, study):
    """Test-year predictions and residuals from the best saved model of each family."""
    best_by_family = training.load_or_select_best(
        spark, str(study), str(study / "models")
    )
    models = {family: best.model for family, best in best_by_family.items()}
    return score(load_population(spark, str(study), 2026), models).toPandas()


def read_study_table(study_dir, name):
    return pd.read_parquet(study_dir / f"{name}.parquet")


def stages_run(caplog):
    return [
        msg.removeprefix("running ")
        for msg in caplog.messages
        if msg.startswith("running")
    ]


def test_completed_study_is_not_rerun(spark, medium_panel, study, caplog):
    with caplog.at_level(logging.INFO, "wagepanel"):
        stage_summaries = run_full_study(spark, medium_panel, str(study)).collect()
    raw_count = run_sql(medium_panel, ingest_sql.RECORDS_PER_WAVE).df().n.sum()
    train = query_wage_earners(medium_panel, "training")
    test = query_wage_earners(medium_panel, "test")
    dimensions = [
        "nivel_educativo",
        "categoria_ocupacional",
        "dominio",
        "periodo_archivo",
    ]
    assert stages_run(caplog) == []
    assert stage_summaries == [
        (1, "prepare_population", raw_count, len(train) + len(test)),
        (2, "describe_population", len(train), 4 + train[dimensions].nunique().sum()),
        (3, "correlation_matrix", len(train), 16),
        (4, "segment_workers", len(train), 3),
        (5, "train_linear_models", len(train), 4),
        (6, "train_forest_models", len(train), 2),
        (7, "evaluate_out_of_time", len(test), 2),
        (
            8,
            "analyse_model_errors",
            len(test),
            2 * test[dimensions[::2]].nunique().sum(),
        ),
    ]


def test_model_families_are_evaluated_on_same_split(medium_panel, study):
    linear = read_study_table(study, "train_linear_models")
    forests = read_study_table(study, "train_forest_models")
    train = query_wage_earners(medium_panel, "training")
    assert set(forests.n_val) == set(linear.n_val)
    assert set(forests.n_train + forests.n_val) == {len(train)}
    assert list(forests.is_best) == list(forests.rmse == forests.rmse.min())
    assert forests.r2.min() > accuracy(train, ridge_predictions(train, train))[2] - 0.05


def test_saved_best_models_are_evaluated_out_of_time(medium_panel, study, scored):
    test = query_wage_earners(medium_panel, "test")
    _, ridge_rmse, _ = accuracy(
        test, ridge_predictions(query_wage_earners(medium_panel, "training"), test)
    )
    for row in read_study_table(study, "evaluate_out_of_time").itertuples():
        model_pdf = scored[scored.modelo == row.modelo]
        tuning_results = read_study_table(study, f"train_{row.modelo}_models")
        assert [row.config] == list(tuning_results.config[tuning_results.is_best])
        assert (row.mae, row.rmse, row.r2) == pytest.approx(
            accuracy(model_pdf, model_pdf.prediction)
        )
        assert row.n == len(test)
        assert row.rmse < 1.03 * ridge_rmse


def test_model_errors_by_education_and_area(study, scored):
    expected = [
        (
            model,
            dimension,
            code,
            len(residuals),
            residuals.abs().mean(),
            residuals.mean(),
        )
        for dimension in diagnostics.ERROR_DIMENSIONS
        for (model, code), residuals in scored.groupby(["modelo", dimension]).residuo
    ]
    errors = read_study_table(study, "analyse_model_errors")
    assert_same_rows(pandas_to_rows(errors, errors.columns), expected)


def test_error_analysis_reports(study, scored):
    linear = scored[scored.modelo == "linear"]
    percentiles = (
        read_study_table(study, "reports/salary_percentiles")
        .set_index("percentil")
        .valor
    )
    for percent, value in percentiles.items():
        assert_approx_quantile(value, linear[SALARY], percent / 100, 1e-3)
    bias = read_study_table(study, "reports/tail_bias").set_index("modelo").error_medio
    assert bias.linear == pytest.approx(
        linear.residuo[linear[SALARY] >= percentiles[95]].mean()
    )
    sample_sizes = (
        read_study_table(study, "reports/residual_sample").groupby("modelo").size()
    )
    assert dict(sample_sizes) == dict.fromkeys(
        ("forest", "linear"), min(len(linear), 5000)
    )


def test_saved_segmentation_applies_without_refitting(spark, medium_panel, study):
    cluster_sizes = dict(
        pandas_to_rows(read_study_table(study, "segment_workers"), ["cluster", "n"])
    )
    models_dir = str(study / "models")
    segments_df = segmentation.apply_learned_segments(
        spark, medium_panel, models_dir=models_dir
    )
    assert (
        dict(segments_df.where(IN_2025).groupBy("cluster").sum("n").collect())
        == cluster_sizes
    )
    for args in ([str(study)], [medium_panel, models_dir]):
        assigned_df = segmentation.assign_segments(spark, *args)
        assert (
            dict(assigned_df.where(IN_2025).groupBy("segmento").count().collect())
            == cluster_sizes
        )


def test_best_model_plot_tables(spark, study, scored):
    expected, models_dir = [], str(study / "models")
    for model, model_pdf in scored.groupby("modelo"):
        limits = model_pdf[[SALARY, "prediction"]].stack().agg(["min", "max"])
        for predicted_bin, bin_pdf in model_pdf.groupby(
            model_pdf.prediction // 500 * 500
        ):
            residuals = sorted(bin_pdf.residuo)
            n = len(bin_pdf)
            stats = (
                n,
                bin_pdf.residuo.mean(),
                residuals[-(-n // 10) - 1],
                residuals[-(-9 * n // 10) - 1],
            )
            for actual_bin, count in (
                bin_pdf.groupby(bin_pdf[SALARY] // 500 * 500).size().items()
            ):
                expected.append(
                    (model, actual_bin, predicted_bin, count, *limits, *stats)
                )
    assert_same_rows(
        collect_rows(figures.winner_plot_tables(spark, str(study), None, models_dir)),
        expected,
    )
    for job in (diagnostics.actual_vs_predicted_bins, diagnostics.residual_bins):
        report = read_study_table(study, f"reports/{job.__name__}")
        assert_same_rows(
            collect_rows(job(spark, str(study), models_dir)),
            pandas_to_rows(report, report),
        )


def test_exploration_figures(spark, medium_panel, study, tmp_path):
    histogram_df = spark.read.parquet(
        str(study / "reports" / "salary_histogram.parquet")
    )
    assert_matches_sql(histogram_df, medium_panel, exploration_sql.SALARY_HISTOGRAM)
    points = figures.store_exploration_figures(
        spark, str(study), str(tmp_path)
    ).toPandas()
    row_counts = {
        name: len(read_study_table(study, f"reports/{name}"))
        for name in figures.EXPLORATION_REPORTS
    }
    assert (
        dict(points.groupby("figura").size()) == row_counts
        and row_counts["salary_density"] == 200
    )
    points_by_key = points.set_index(
        ["figura", "serie", "punto"], verify_integrity=True
    )
    bin_row = histogram_df.where("escala = 'log' AND tramo = 7").first()
    assert tuple(points_by_key.loc["salary_histogram", "log", "7"]) == (
        bin_row.desde,
        bin_row.n,
    )
    assert points_by_key.valor["correlation_matrix", "edad", "edad"] == 1
    assert set(points.dropna().figura) == {"salary_histogram", "salary_density"}


def test_resume_runs_only_incomplete_stages(
    spark, medium_panel, study, tmp_path, caplog
):
    study_copy = shutil.copytree(study, tmp_path / "stopped")
    (study_copy / "correlation_matrix.parquet" / "_SUCCESS").unlink()
    (study_copy / "models" / "linear" / "_card" / "config" / "_SUCCESS").unlink()
    with caplog.at_level(logging.INFO, "wagepanel"):
        resumed = run_full_study(spark, medium_panel, str(study_copy)).collect()
    assert stages_run(caplog) == ["correlation_matrix", "train_linear_models"]
    assert resumed == run_full_study(spark, medium_panel, str(study)).collect()


def test_changed_input_invalidates_saved_results(spark, empty_panel, study, tmp_path):
    study_copy = shutil.copytree(study, tmp_path / "stale")
    with pytest.raises(NoTrainingRowsError):
        run_full_study(spark, empty_panel, str(study_copy))
    assert read_study_table(study_copy, "describe_population").empty


def test_study_fails_fast_on_missing_wave(spark, tmp_path):
    panels.write_panel(tmp_path / "data", {})
    (tmp_path / "data" / "wave_2026t1.parquet").unlink()
    with pytest.raises(MissingTableError):
        run_full_study(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
