"""The whole study, from raw waves to reports and saved models, able to go on after a stop.

Each stage ends by writing a receipt that names the raw files it stems from. A stage is skipped
if its receipt matches today's files and its outputs are whole; otherwise it runs again and
replaces them.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wagepanel import __version__
from wagepanel.codebook import PERIODS, TEST_YEAR, TRAINING_YEAR, YEARS
from wagepanel.operators.frames import create_local_df, union_by_name
from wagepanel.operators.selection import model_metadata_path
from wagepanel.plans.diagnostics import analyse_model_errors
from wagepanel.plans.exploration import correlation_matrix, describe_population
from wagepanel.plans.figures import (
    EXPLORATION_REPORTS,
    WINNER_REPORTS,
    store_exploration_figures,
    winner_plot_tables,
)
from wagepanel.plans.ingest import prepare_population
from wagepanel.plans.segmentation import segment_workers, segments_path
from wagepanel.plans.training import (
    evaluate_out_of_time,
    models_path,
    train_forest_models,
    train_linear_models,
)
from wagepanel.sources.lookups import REGISTRY_TABLE
from wagepanel.sources.prepared import load_population, prepared_path
from wagepanel.sources.provenance import compute_fingerprints
from wagepanel.sources.waves import load_registered_waves, wave_name
from wagepanel.storage import (
    join_path,
    is_complete,
    resolve_output_folder,
    reports_folder,
    table_path,
    write_table,
)

__all__ = ["run_full_study"]

_log = logging.getLogger(__name__)

_STAGE_MARKER_SCHEMA = (
    "orden int, etapa string, n_entrada bigint, n_salida bigint, huella bigint"
)


@dataclass(frozen=True)
class _Stage:
    """A job of the study: the rows it works on, how to run it, and the tables that it leaves."""

    name: str
    rows: Callable[[], DataFrame]
    run: Callable[[], DataFrame]
    outputs: Sequence[str]


def run_full_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the eight jobs of the study into ``output_dir``; return each one's rows in and out."""
    raw = union_by_name(load_registered_waves(spark, data_dir).values())
    fingerprint = _fingerprint_inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "study")
    receipts = []
    for number, stage in enumerate(_build_stages(raw, data_dir, output_dir), start=1):
        receipt = join_path(output_dir, "receipts", stage.name)
        if _is_stage_complete(spark, stage, receipt, fingerprint):
            _log.info("%s is up to date", stage.name)
        else:
            _log.info("running %s", stage.name)
            _run_stage(spark, number, stage, receipt, fingerprint)
        receipts.append(receipt)
    return (
        spark.read.schema(_STAGE_MARKER_SCHEMA)
        .parquet(*receipts)
        .drop("huella")
        .orderBy("orden")
    )


def _build_stages(raw: DataFrame, data_dir: str, output_dir: str) -> list[_Stage]:
    """The first stage reads the raw waves; all later ones read only what lies in ``output_dir``."""
    spark = raw.sparkSession
    models = models_path(spark, output_dir)

    def analysis(
        job: Callable, year: int, saves: str | None = None, **folders: str
    ) -> _Stage:
        result = table_path(output_dir, job.__name__)
        return _Stage(
            job.__name__,
            rows=lambda: load_population(spark, output_dir, year),
            run=lambda: write_table(
                job(spark, output_dir, **folders).repartition(1), result
            ),
            outputs=[result, saves] if saves else [result],
        )

    def with_figures(
        stage: _Stage, job: Callable, names: Sequence[str], **folders: str
    ) -> _Stage:
        def run() -> DataFrame:
            job(spark, output_dir, output_dir, **folders)
            return stage.run()

        reports = (table_path(reports_folder(output_dir), name) for name in names)
        return replace(stage, run=run, outputs=[*stage.outputs, *reports])

    def fitting(job: Callable, saves: str) -> _Stage:
        return analysis(job, TRAINING_YEAR, saves, output_dir=output_dir)

    description = analysis(describe_population, TRAINING_YEAR)
    errors = analysis(
        analyse_model_errors, TEST_YEAR, output_dir=output_dir, models_dir=models
    )
    return [
        _Stage(
            prepare_population.__name__,
            rows=lambda: raw,
            run=lambda: prepare_population(spark, data_dir, output_dir),
            outputs=[prepared_path(output_dir, year) for year in YEARS],
        ),
        with_figures(description, store_exploration_figures, EXPLORATION_REPORTS),
        analysis(correlation_matrix, TRAINING_YEAR),
        fitting(segment_workers, segments_path(models)),
        fitting(train_linear_models, model_metadata_path(models, "linear")),
        fitting(train_forest_models, model_metadata_path(models, "forest")),
        analysis(evaluate_out_of_time, TEST_YEAR, models_dir=models),
        with_figures(errors, winner_plot_tables, WINNER_REPORTS, models_dir=models),
    ]


def _is_stage_complete(
    spark: SparkSession, stage: _Stage, receipt: str, fingerprint: int
) -> bool:
    if not all(is_complete(spark, path) for path in (receipt, *stage.outputs)):
        return False
    stored = spark.read.schema(_STAGE_MARKER_SCHEMA).parquet(receipt).first()
    return stored is not None and stored.huella == fingerprint


def _run_stage(
    spark: SparkSession, number: int, stage: _Stage, receipt: str, fingerprint: int
) -> None:
    if is_complete(spark, receipt):
        # An old receipt must not vouch for outputs that are about to be half replaced.
        write_table(create_local_df(spark, [], _STAGE_MARKER_SCHEMA), receipt)
    n_out = stage.run().count()
    line = (number, stage.name, stage.rows().count(), n_out, fingerprint)
    write_table(create_local_df(spark, [line], _STAGE_MARKER_SCHEMA), receipt)


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> int:
    """A hash of the library's version and of the input files' names, sizes and times."""
    tables = compute_fingerprints(
        spark, data_dir, [REGISTRY_TABLE, *map(wave_name, PERIODS)]
    )
    digest = hashlib.sha256(
        repr((__version__, sorted(tables.items()))).encode()
    ).digest()
    return int.from_bytes(digest[:8], signed=True)
