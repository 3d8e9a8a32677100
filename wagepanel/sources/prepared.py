"""Prepared table I/O and the single entry point for loading the analytic population."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import (
    ANSWERS,
    LINEAGE_COLUMNS,
    PERIOD,
    PERSON_KEY,
    PREDICTORS,
    SALARY,
    TRAINING_YEAR,
    YEARS,
    get_periods_for_years,
    build_ddl_schema,
)
from wagepanel.errors import InputError, MissingTableError
from wagepanel.operators.frames import union_by_name
from wagepanel.operators.population import filter_wage_earners
from wagepanel.session import run_concurrently
from wagepanel.sources.provenance import write_source_fingerprints, require_up_to_date
from wagepanel.sources.waves import loaded_waves
from wagepanel.storage import (
    join_path,
    exists,
    is_complete,
    require_exists,
    staged,
    table_path,
    write_table,
)

PREPARED_COLUMNS = (*PERSON_KEY, *ANSWERS, "antiguedad", *LINEAGE_COLUMNS)

# Table names for the store reloaded incrementally by quarter and for the corrected waves.
STORE, MERGED = "prepared_store", "merged_waves"


def prepared_path(base_dir: str, year: int) -> str:
    """Return the path of a year's prepared table under ``base_dir``."""
    return table_path(base_dir, f"prepared_{year}")


def write_prepared(
    df: DataFrame,
    path: str,
    fingerprints: Mapping[str, int],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with the wage earners in ``df``, which must include lineage.

    ``fingerprints`` identify the source waves; ``extra_columns`` lists additional columns to write.
    """
    written_df = write_table(
        _select_prepared_rows(df, extra_columns), path, partition_by=[PERIOD]
    )
    write_source_fingerprints(df.sparkSession, path, fingerprints)
    return written_df


def overwrite_period_partitions(
    spark: SparkSession, waves: Mapping[str, DataFrame], path: str
) -> None:
    """Overwrite only the given period partitions of the prepared table at ``path``.

    Existing rows are replaced only after all new rows are written, so a failed load loses no data.
    """
    prepared_dfs = {
        period: _select_prepared_rows(wave_df) for period, wave_df in waves.items()
    }
    writer = union_by_name(prepared_dfs.values()).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=PERIOD)

    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    def clear_if_empty(period: str) -> None:
        if prepared_dfs[period].isEmpty():
            write_table(
                prepared_dfs[period].drop(PERIOD).limit(0),
                join_path(path, f"{PERIOD}={period}"),
            )

    run_concurrently(spark, clear_if_empty, prepared_dfs)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared table. Filters on the period column benefit from partition pruning."""
    return (
        spark.read.schema(build_ddl_schema(PREPARED_COLUMNS))
        .parquet(path)
        .select(*PREPARED_COLUMNS)
    )


def load_population(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    """Load the wage earners for the given years, defaulting to all years.

    If ``data_dir`` contains prepared tables, a prepared store or merged waves, these are read, so
    any analysis can run standalone on the output of the job that wrote them. They must be complete
    and up to date with any raw waves in the same directory. If none exist, the raw waves are read.
    """
    years = years or YEARS
    sources = [
        name for name in (STORE, MERGED) if exists(spark, table_path(data_dir, name))
    ]
    if any(exists(spark, prepared_path(data_dir, year)) for year in years):
        sources.append("prepared tables")
    if len(sources) > 1:
        raise InputError(
            f"{data_dir} holds {' and '.join(sources)}; give each a folder of its own"
        )
    if not sources:
        return load_wage_earners(spark, data_dir, get_periods_for_years(*years))
    read_year = {
        STORE: _read_year_from_store,
        MERGED: _read_year_from_merged_waves,
    }.get(sources[0], _read_prepared_year)
    return union_by_name(read_year(spark, data_dir, year) for year in years)


def load_wage_earners(
    spark: SparkSession, data_dir: str, periods: Sequence[str]
) -> DataFrame:
    """Load wage earners from the raw waves for ``periods``, ignoring any derived tables."""
    return filter_wage_earners(
        union_by_name(
            loaded_waves(spark, data_dir, periods, salaried_only=True).values()
        )
    )


def load_training_table(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Load the training year's wage earners for jobs that scan them repeatedly.

    Raw waves are parsed only once, into a narrow staging table of ``keys``, salary and predictors.
    """
    train_df = load_population(spark, data_dir, TRAINING_YEAR).select(
        *keys, SALARY, *PREDICTORS
    )
    return (
        train_df
        if exists(spark, prepared_path(data_dir, TRAINING_YEAR))
        else staged(train_df)
    )


def _read_prepared_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return read_prepared(
        spark,
        _validate_table_path(spark, prepared_path(data_dir, year), data_dir, year),
    )


def _read_year_from_store(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    path = table_path(data_dir, STORE)
    periods = get_periods_for_years(year)
    for period in periods:
        require_exists(spark, join_path(path, f"{PERIOD}={period}"))
    require_up_to_date(spark, path, data_dir, periods)
    return read_prepared(spark, path).filter(F.col(PERIOD).isin(*periods))


def _read_year_from_merged_waves(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    path = _validate_table_path(spark, table_path(data_dir, MERGED), data_dir, year)
    columns = (*PERSON_KEY, *ANSWERS)
    merged_df = (
        spark.read.schema(build_ddl_schema(columns)).parquet(path).select(*columns)
    )
    return filter_wage_earners(
        merged_df.filter(F.col(PERIOD).isin(*get_periods_for_years(year)))
    )


def _validate_table_path(
    spark: SparkSession, path: str, data_dir: str, year: int
) -> str:
    if not is_complete(spark, path):
        raise MissingTableError(f"the job that writes {path} has not finished")
    require_up_to_date(spark, path, data_dir, get_periods_for_years(year))
    return path


def _select_prepared_rows(
    df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return filter_wage_earners(df).select(*PREPARED_COLUMNS, *extra_columns)
