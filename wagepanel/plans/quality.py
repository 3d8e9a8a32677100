"""Data quality reports over all wave records, before the population filters are applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import (
    ANSWERS,
    MEASURES,
    PERIOD,
    PERIODS,
    PERSON_KEY,
    PREDICTORS,
    SALARY,
    TRAINING_YEAR,
    YEARS,
    get_periods_for_years,
)
from wagepanel.functions.expressions import all_not_null
from wagepanel.operators import audits, duplicates
from wagepanel.operators.frames import (
    DUPLICATE_COUNT_COL,
    filter_without_pushdown,
    create_local_df,
    union_by_name,
    compute_labelled_reports,
)
from wagepanel.operators.population import (
    get_excluded_records,
    harmonise,
    retention_metrics,
    waterfall_metrics,
    with_rules_passed,
    with_tenure,
)
from wagepanel.session import run_concurrently
from wagepanel.sources.waves import (
    union_by_year,
    load_pooled_waves,
    loaded_waves,
    read_raw_wave,
    load_registered_waves,
    resolve_required_columns,
    wave_name,
)
from wagepanel.storage import resolve_output_folder, table_path, write_table

__all__ = [
    "wave_layouts",
    "period_audit",
    "numeric_coercion_audit",
    "code_harmonisation_audit",
    "missingness_report",
    "missingness_by_cause",
    "complete_cases",
    "key_uniqueness",
    "duplicate_keys",
    "duplicate_records",
    "distinct_records",
    "exclusion_waterfall",
    "excluded_records",
    "retention_by_wave",
]

_RULE_INPUT_COLUMNS = (
    "ocupado",
    "categoria_ocupacional",
    SALARY,
    "edad",
    "antiguedad_anios_raw",
    "antiguedad_meses_raw",
    "horas_semanales",
)


def wave_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each wave's raw columns, flagging those that are added, moved, retyped or empty."""

    def profile_wave(period: str) -> DataFrame:
        profile_df = audits.profile_columns(read_raw_wave(spark, data_dir, period))
        return profile_df.select(F.lit(period).alias(PERIOD), "*")

    return audits.with_schema_drift(
        union_by_name(run_concurrently(spark, profile_wave, PERIODS).values())
    )


def period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wave's records by recorded year and wave number to expose period mismatches."""
    return audits.audit_recorded_periods(
        union_by_name(load_registered_waves(spark, data_dir).values())
    )


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable, infinite and finite values per wave and raw numeric column."""

    def audit_wave(period: str) -> DataFrame:
        raw_df = read_raw_wave(spark, data_dir, period)
        columns = resolve_required_columns(raw_df.schema, wave_name(period))
        numeric_columns = {
            field.raw: column
            for field, column in columns.items()
            if field.kind != "code"
        }
        return audits.audit_numeric_coercion(raw_df, numeric_columns).select(
            F.lit(period).alias(PERIOD), "*"
        )

    return union_by_name(run_concurrently(spark, audit_wave, PERIODS).values())


def code_harmonisation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and validated value of each cleaned category code per wave."""
    return audits.code_frequencies(load_pooled_waves(spark, data_dir))


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing salary and predictor values per year. Unrecognised codes count as present."""
    year_dfs = {
        year: with_tenure(df)
        for year, df in _load_waves_by_year(spark, data_dir).items()
    }
    return compute_labelled_reports(
        year_dfs, "anio_archivo", audits.missingness_metrics([*PREDICTORS, SALARY])
    )


def missingness_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate item non-response from values missing by design, per wave and job question."""
    return compute_labelled_reports(
        loaded_waves(spark, data_dir), PERIOD, audits.nonresponse_metrics()
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training-year rows with non-null salary, age, tenure and hours, plausible or not."""
    df = with_tenure(
        load_pooled_waves(spark, data_dir, get_periods_for_years(TRAINING_YEAR))
    )
    return filter_without_pushdown(
        df.select(*PERSON_KEY, *MEASURES), all_not_null(MEASURES)
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate person keys, exact duplicates and conflicting records per year."""
    year_col = F.substring_index(PERIOD, "T", 1).cast("int").alias("anio_archivo")
    totals_df = duplicates.uniqueness_totals(duplicate_keys(spark, data_dir), year_col)
    years_df = create_local_df(spark, zip(YEARS), "anio_archivo int")
    return years_df.join(totals_df, "anio_archivo", "left").fillna(0)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate person key with its version count and conflicting columns."""
    return duplicates.repeated_keys(
        harmonise(load_pooled_waves(spark, data_dir)), PERSON_KEY, ANSWERS
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records with duplicate person keys, for manual review."""
    return duplicates.repeated_records(
        harmonise(load_pooled_waves(spark, data_dir)), PERSON_KEY, ANSWERS
    )


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical records, keeping conflicting versions and repeat interviews."""
    df = harmonise(load_pooled_waves(spark, data_dir))
    candidate_households = duplicates.groups_that_may_repeat(
        df, [PERIOD, "num_hogar"], "num_persona"
    )
    deduplicated_df = with_tenure(
        duplicates.fold_copies_within(df, [*PERSON_KEY, *ANSWERS], candidate_households)
    )
    return deduplicated_df.select(
        *PERSON_KEY, *ANSWERS, "antiguedad", DUPLICATE_COUNT_COL
    )


def exclusion_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records excluded by and remaining after each population rule, per year."""
    year_dfs = {
        year: with_rules_passed(harmonise(df))
        for year, df in _load_waves_by_year(spark, data_dir).items()
    }
    return compute_labelled_reports(year_dfs, "anio_archivo", waterfall_metrics())


def excluded_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each record excluded from the population, with all its failed rules."""
    excluded_df = get_excluded_records(harmonise(load_pooled_waves(spark, data_dir)))
    return write_table(
        excluded_df.select(
            *PERSON_KEY, *_RULE_INPUT_COLUMNS, "paso", "reglas_incumplidas"
        ),
        table_path(
            resolve_output_folder(spark, output_dir, "audit"), "excluded_records"
        ),
    )


def retention_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wave's records that are employed, wage-earning and in the analytic population."""
    wave_dfs = {
        period: with_rules_passed(harmonise(df))
        for period, df in loaded_waves(spark, data_dir).items()
    }
    return compute_labelled_reports(wave_dfs, PERIOD, retention_metrics())


def _load_waves_by_year(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return union_by_year(loaded_waves(spark, data_dir))
