"""Streaming monitors for the quarter currently being surveyed, updated as interviews arrive.

Interviews can arrive weeks late and must still be counted, so no monitor uses a watermark. State
remains bounded because each monitor covers a single ``period`` and is retired with it.

Each ``*_job`` builds a job that can run continuously; each ``stream_*`` processes all available data
and returns the metrics. Both resume from the checkpoint when given the same ``output_dir``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import ANSWERS, FIELDS, PERIODS, PERSON, SALARY
from wagepanel.functions.expressions import (
    null_aware_hash,
    has_multiple_values,
    utc_date,
    week_start,
)
from wagepanel.operators.population import (
    harmonise,
    filter_wage_earners,
    waterfall_metrics,
    with_rules_passed,
)
from wagepanel.operators.residuals import summarise_errors, score
from wagepanel.operators.summaries import QUANTILE_RANK_ERROR, approx_medians
from wagepanel.sources.lookups import read_equations
from wagepanel.sources.waves import load_wave, read_raw_wave, wave_name
from wagepanel.storage import join_path, resolve_output_folder
from wagepanel.streaming.jobs import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    StreamJob,
    read_table_stream,
    checkpoint_path,
    create_isolated_session,
)
from wagepanel.streaming.tables import AppendTable, UpsertTable

__all__ = [
    "stream_exclusion_waterfall",
    "stream_duplicate_keys",
    "stream_salary_medians",
    "stream_error_monitor",
]

FIELDWORK_PERIOD = PERIODS[-1]
INTERVIEW_TIME = "fecha_entrevista"

# Default interview schema: IDs are bigints and all responses are doubles.
INTERVIEW_SCHEMA = ", ".join(
    [
        f"{field.raw} {'bigint' if field.name in PERSON else 'double'}"
        for field in FIELDS
    ]
    + [f"{INTERVIEW_TIME} timestamp"]
)


def stream_exclusion_waterfall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = FIELDWORK_PERIOD,
) -> DataFrame:
    """Return running counts of the rows each population rule excludes and retains, per area."""
    return waterfall_job(spark, data_dir, output_dir, period).catch_up()


def stream_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = FIELDWORK_PERIOD,
) -> DataFrame:
    """Return the duplicate person keys seen so far, flagging those with conflicting responses."""
    return duplicates_job(spark, data_dir, output_dir, period).catch_up()


def stream_salary_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = FIELDWORK_PERIOD,
) -> DataFrame:
    """Return the wage earner count and mean and median salary per interview week and area."""
    return medians_job(spark, data_dir, output_dir, period).catch_up()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = FIELDWORK_PERIOD,
) -> DataFrame:
    """Return each stored equation's prediction error per interview day, to detect model drift."""
    return errors_job(spark, data_dir, output_dir, period).catch_up()


def waterfall_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: str = FIELDWORK_PERIOD,
) -> StreamJob:
    """Build a job that maintains ``exclusion_waterfall``: one row per area with an array of steps."""
    evaluated_df = with_rules_passed(
        harmonise(_read_interview_stream(spark, data_dir, period))
    )
    counts_df = evaluated_df.groupBy("dominio").agg(waterfall_metrics().alias("pasos"))
    job = _build_monitoring_job(
        spark, "exclusion_waterfall", counts_df, ["dominio"], output_dir, period
    )

    def read_exploded_steps() -> DataFrame:
        return job.read().select("dominio", F.inline("pasos")).drop("n_inicial")

    return replace(job, read=read_exploded_steps)


def duplicates_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: str = FIELDWORK_PERIOD,
) -> StreamJob:
    """Build a job that maintains ``duplicate_keys``.

    Responses are compared using two 64-bit hashes, keeping only the min and max of each. State is
    therefore fixed at seven numbers per key, regardless of the number of duplicates.
    """
    low_hash, high_hash = (null_aware_hash(ANSWERS, seed) for seed in (0, 1))
    duplicates_df = (
        harmonise(_read_interview_stream(spark, data_dir, period, LARGE_STATE_CONF))
        .groupBy(*PERSON)
        .agg(
            F.count("*").alias("n_filas"),
            (has_multiple_values(low_hash) | has_multiple_values(high_hash)).alias(
                "en_conflicto"
            ),
            F.min(INTERVIEW_TIME).alias("primera"),
            F.max(INTERVIEW_TIME).alias("ultima"),
        )
        .filter("n_filas > 1")
    )
    return _build_monitoring_job(
        spark, "duplicate_keys", duplicates_df, PERSON, output_dir, period
    )


def medians_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: str = FIELDWORK_PERIOD,
) -> StreamJob:
    """Build a job that maintains ``salary_medians``. State is one mergeable sketch per week and area."""
    group_keys = ["semana", "dominio"]
    earners_df = _read_dated_wage_earners(spark, data_dir, period).withColumn(
        "semana", week_start(F.col("dia"))
    )
    stats_df = approx_medians(earners_df, group_keys, SALARY, QUANTILE_RANK_ERROR)
    stats_df = stats_df.select(*group_keys, "n", "media", "mediana")
    return _build_monitoring_job(
        spark, "salary_medians", stats_df, group_keys, output_dir, period
    )


def errors_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: str = FIELDWORK_PERIOD,
) -> StreamJob:
    """Build a job that maintains ``daily_errors`` for the equations available at startup."""
    scored_df = score(
        _read_dated_wage_earners(spark, data_dir, period),
        read_equations(spark, data_dir),
    )
    errors_df = summarise_errors(
        scored_df, ["dia"], F.sqrt(F.avg(F.col("residuo") ** 2)).alias("rmse")
    )
    errors_df = errors_df.select("modelo", "dia", "n", "mae", "rmse", "error_medio")
    return _build_monitoring_job(
        spark, "daily_errors", errors_df, ["modelo", "dia"], output_dir, period
    )


def _read_interview_stream(
    spark: SparkSession,
    data_dir: str,
    period: str,
    state: Mapping[str, str] = SMALL_STATE_CONF,
) -> DataFrame:
    """Read a wave as a typed stream. The schema of any existing files overrides the default."""
    try:
        schema = read_raw_wave(spark, data_dir, period).schema
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = INTERVIEW_SCHEMA
    raw_df = read_table_stream(
        create_isolated_session(spark, state), data_dir, wave_name(period), schema
    )
    return load_wave(raw_df, period, wave_name(period), keep=[INTERVIEW_TIME])


def _read_dated_wage_earners(
    spark: SparkSession, data_dir: str, period: str
) -> DataFrame:
    interviews_df = _read_interview_stream(spark, data_dir, period).filter(
        F.col(INTERVIEW_TIME).isNotNull()
    )
    return filter_wage_earners(interviews_df).withColumn(
        "dia", utc_date(INTERVIEW_TIME)
    )


def _build_monitoring_job(
    spark: SparkSession,
    name: str,
    aggregate: DataFrame,
    key: Sequence[str],
    output_dir: str | None,
    period: str,
) -> StreamJob:
    """Build a job that upserts each micro-batch's updated groups into the period's table ``name``."""
    period_dir = join_path(resolve_output_folder(spark, output_dir, "stream"), period)
    changelog = AppendTable(
        spark, join_path(period_dir, name), aggregate.schema.toNullable().toDDL()
    )
    table = UpsertTable(changelog, key)
    checkpoint_dir = checkpoint_path(period_dir, name)
    return StreamJob(aggregate, "update", table.write, table.read, checkpoint_dir)
