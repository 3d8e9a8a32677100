"""Jobs that ingest survey waves and deliveries and maintain the prepared tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import (
    ANSWERS,
    LINEAGE_COLUMNS,
    PERIOD,
    PERIODS,
    PERSON,
    PERSON_KEY,
    PREDICTORS,
    SALARY,
    TEST_YEAR,
    TRAINING_YEAR,
    get_periods_for_years,
)
from wagepanel.operators.audits import missingness_metrics, count_records
from wagepanel.operators.frames import create_local_df, union_by_name
from wagepanel.operators.population import (
    harmonise,
    waterfall_metrics,
    with_rules_passed,
    with_tenure,
)
from wagepanel.operators.upsert import upsert
from wagepanel.plans.quality import key_uniqueness
from wagepanel.session import run_concurrently
from wagepanel.sources import deliveries
from wagepanel.sources.prepared import (
    MERGED,
    STORE,
    prepared_path,
    read_prepared,
    overwrite_period_partitions,
    write_prepared,
)
from wagepanel.sources.provenance import (
    write_source_fingerprints,
    compute_wave_fingerprints,
)
from wagepanel.sources.waves import (
    union_by_year,
    load_pooled_waves,
    loaded_waves,
    load_registered_waves,
)
from wagepanel.storage import (
    resolve_output_folder,
    table_path,
    write_report,
    write_table,
)

__all__ = [
    "load_waves",
    "records_per_wave",
    "harmonised_records",
    "prepare_population",
    "replace_wave",
    "validate_delivery_files",
    "unknown_periods",
    "load_deliveries",
    "delivery_outcomes",
    "merge_deliveries",
]

_log = logging.getLogger(__name__)

# A typical load sequence: load a full year, add a new quarter, then reload an earlier quarter.
_DEFAULT_LOAD_BATCHES = (
    get_periods_for_years(TRAINING_YEAR),
    get_periods_for_years(TEST_YEAR),
    get_periods_for_years(TRAINING_YEAR)[-1:],
)


def load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all waves with a common schema and lineage columns, logging each wave's row count."""
    wave_dfs = load_registered_waves(spark, data_dir)
    for period, row_count in count_records(wave_dfs).collect():
        _log.info("wave %s has %d raw records", period, row_count)
    return union_by_name(wave_dfs.values())


def records_per_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records in each wave, for reconciliation with field office totals."""
    return count_records(loaded_waves(spark, data_dir))


def harmonised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all respondents, not just wage earners, with derived tenure and validated codes."""
    return harmonise(load_pooled_waves(spark, data_dir))


def prepare_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each year's wage earners as a prepared table and return the stored rows.

    Record counts, missing values, duplicate keys and exclusions are computed on the unfiltered
    rows and written to ``reports``. Nothing is written unless every wave is valid.
    """
    year_dfs = union_by_year(load_registered_waves(spark, data_dir))
    output_dir = resolve_output_folder(spark, output_dir, "prepared")
    tasks = [
        lambda: write_report(
            key_uniqueness(spark, data_dir), output_dir, "key_uniqueness"
        ),
        partial(_write_prepared_years, spark, year_dfs, data_dir, output_dir),
    ]
    run_concurrently(spark, lambda task: task(), tasks)
    return union_by_name(
        read_prepared(spark, prepared_path(output_dir, year)) for year in year_dfs
    )


def replace_wave(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: Sequence[Sequence[str]] = _DEFAULT_LOAD_BATCHES,
) -> DataFrame:
    """Load batches of periods into a prepared store in order and return control totals per period.

    Each batch overwrites only its own period partitions, so loads are idempotent and safe to
    restart. Analyses can run on ``output_dir`` once it contains all quarters of a year.
    """
    store_path = table_path(resolve_output_folder(spark, output_dir, "store"), STORE)
    periods = sorted({period for batch in loads for period in batch})
    wave_dfs = load_registered_waves(spark, data_dir, periods, salaried_only=True)
    for batch in loads:
        fingerprints = compute_wave_fingerprints(spark, data_dir, batch)
        overwrite_period_partitions(
            spark, {period: wave_dfs[period] for period in batch}, store_path
        )
        write_source_fingerprints(spark, store_path, fingerprints)
    return (
        read_prepared(spark, store_path)
        .groupBy(PERIOD)
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(*PERSON).alias("n_personas"),
            F.sum(SALARY).alias("suma_salario"),
        )
    )


def validate_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery file's validation status and any required columns its header lacks."""
    validation_df = deliveries.checked_files(spark, data_dir)
    return validation_df.select(
        "file_id", "archivo_origen", "estado", "columnas_ausentes"
    )


def unknown_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declared periods missing from the registry, with pending file and line counts."""
    return deliveries.waiting_under_unknown_periods(
        deliveries.checked_files(spark, data_dir),
        deliveries.read_lines(spark, data_dir),
    )


def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each distinct delivery line as a typed row or quarantine it; return the loaded rows.

    Loaded and quarantined rows are partitions of the ``deliveries`` table, so both are written in
    a single pass and published in a single commit.
    """
    path = table_path(
        resolve_output_folder(spark, output_dir, "deliveries"), "deliveries"
    )
    routed_df = deliveries.with_destination(
        deliveries.parsed_deliveries(spark, data_dir)
    )
    stored_df = write_table(routed_df, path, partition_by=[deliveries.DESTINATION])
    return deliveries.loaded_part(stored_df).select(*deliveries.DELIVERED_COLUMNS)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct files and lines by declared period and outcome (loaded or reject reason)."""
    outcome_col = F.coalesce("motivo", F.lit(deliveries.LOADED)).alias("resultado")
    return (
        deliveries.parsed_deliveries(spark, data_dir)
        .groupBy(PERIOD, outcome_col)
        .agg(
            F.count_distinct("file_id").alias("n_archivos"),
            F.count("*").alias("n_lineas"),
        )
    )


def merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each person's latest delivered record into the wave data and return the merged table.

    Changes whose key is incomplete or matches multiple rows go to ``merge_quarantine``. The source
    waves are never modified, so an interrupted merge is safe to rerun. Wage earner analyses run on
    ``output_dir`` include the corrections.
    """
    target_df = load_pooled_waves(spark, data_dir)
    fingerprints = compute_wave_fingerprints(spark, data_dir, PERIODS)
    changes_df = deliveries.usable_rows(
        deliveries.parsed_deliveries(spark, data_dir)
    ).drop(*LINEAGE_COLUMNS)
    merged_df, quarantined_df = upsert(
        target_df, changes_df, PERSON_KEY, deliveries.RECENCY
    )
    output_dir = resolve_output_folder(spark, output_dir, "merged")
    write_table(quarantined_df, table_path(output_dir, "merge_quarantine"))
    path = table_path(output_dir, MERGED)
    output_df = merged_df.select(*PERSON_KEY, *ANSWERS, "accion", *deliveries.LINE_KEY)
    stored_df = write_table(output_df, path, partition_by=[PERIOD])
    write_source_fingerprints(spark, path, fingerprints)
    return stored_df


def _write_prepared_years(
    spark: SparkSession, years: Mapping[int, DataFrame], data_dir: str, output_dir: str
) -> None:
    """Write the prepared tables and count reports, observing the metrics in the same pass."""
    fingerprints = compute_wave_fingerprints(spark, data_dir, PERIODS)
    shared_metrics = {
        "missingness_report": missingness_metrics([*PREDICTORS, SALARY]),
        "exclusion_waterfall": waterfall_metrics(),
    }

    def write_year(year: int) -> DataFrame:
        wave_counts = (
            F.struct(
                F.lit(period).alias(PERIOD),
                F.count_if(F.col(PERIOD) == period).alias("n"),
            )
            for period in get_periods_for_years(year)
        )
        metrics = [
            F.lit(year).alias("anio_archivo"),
            F.array(*wave_counts).alias("records_per_wave"),
            *(metric.alias(name) for name, metric in shared_metrics.items()),
        ]
        unfiltered_df = with_rules_passed(with_tenure(years[year]))
        observation = Observation()
        write_prepared(
            unfiltered_df.observe(observation, *metrics),
            prepared_path(output_dir, year),
            fingerprints,
        )
        return create_local_df(
            spark,
            [observation.get.values()],
            unfiltered_df.agg(*metrics).schema.toDDL(),
        )

    metrics_df = union_by_name(run_concurrently(spark, write_year, years).values())

    def write_count_report(name: str) -> None:
        write_report(
            metrics_df.select("anio_archivo", F.inline(name)), output_dir, name
        )

    run_concurrently(spark, write_count_report, ["records_per_wave", *shared_metrics])
