"""Load person-level survey files with varying layouts into a common typed schema.

Waves differ in column count, order, name casing and data types, so each is read with its own
schema and projected onto the codebook before the union. A row's period always comes from its
source file, never from the value the interviewer entered.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from wagepanel.codebook import (
    FIELDS,
    LINEAGE_COLUMNS,
    PERIOD,
    PERIODS,
    SALARY,
    Field,
    parse_period_year,
)
from wagepanel.errors import MissingColumnsError
from wagepanel.functions.cells import quote_identifier, read_double, parse_field
from wagepanel.operators.frames import union_by_name
from wagepanel.session import run_concurrently
from wagepanel.sources.lookups import read_period_registry, lookup_periods
from wagepanel.storage import read_table


def wave_name(period: str) -> str:
    """Return the table name for a period's person-level file."""
    return f"wave_{period.lower()}"


def resolve_required_names(header: Iterable[str], source_name: str) -> dict[Field, str]:
    """Map required fields to header names, ignoring case; raise an error listing any missing."""
    names_by_lowercase = {name.lower(): name for name in header}
    missing_columns = [
        field.raw for field in FIELDS if field.raw not in names_by_lowercase
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{source_name} lacks the required columns {', '.join(missing_columns)}"
        )
    return {field: names_by_lowercase[field.raw] for field in FIELDS}


def resolve_required_columns(
    schema: StructType, source_name: str
) -> dict[Field, StructField]:
    """Map each required field to its column in ``schema``."""
    return {
        field: schema[name]
        for field, name in resolve_required_names(schema.names, source_name).items()
    }


def load_wave(
    raw_df: DataFrame, period: str, source_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Project a raw batch or streaming wave to its period, typed required columns and ``keep``."""
    field_exprs = [
        parse_field(field, quote_identifier(column.name), column.dataType)
        for field, column in resolve_required_columns(
            raw_df.schema, source_name
        ).items()
    ]
    return raw_df.selectExpr(*field_exprs, *keep).select(
        F.lit(period).alias(PERIOD), "*"
    )


def with_lineage(df: DataFrame, source_name: str, period: Row) -> DataFrame:
    """Add lineage columns for the source file name and the period's year and calendar quarter."""
    values = (source_name, period.anio_archivo, period.trimestre_calendario)
    return df.withColumns(
        {name: F.lit(value) for name, value in zip(LINEAGE_COLUMNS, values)}
    )


def prefilter_by_salary(raw_df: DataFrame, source_name: str) -> DataFrame:
    """Keep raw rows whose salary may be positive, which includes all wage earners.

    Most respondents report no salary. This filter avoids parsing their other columns, and it is
    pushed down to the Parquet scan when the salary column is numeric.
    """
    columns = resolve_required_columns(raw_df.schema, source_name)
    salary_column = next(
        column for field, column in columns.items() if field.name == SALARY
    )
    if isinstance(salary_column.dataType, NumericType):
        return raw_df.filter(f"{quote_identifier(salary_column.name)} > 0")
    return raw_df.filter(
        f"CAST({quote_identifier(salary_column.name)} AS STRING) RLIKE '[1-9]'"
    )


def parse_numeric_columns(raw_df: DataFrame, source_name: str) -> DataFrame:
    """Convert a raw wave's numeric fields to doubles where they are stored as strings.

    Unparseable values become NaN, so load and audit results are unchanged but scans are much faster.
    """
    parsed_columns = {}
    for field, column in resolve_required_columns(raw_df.schema, source_name).items():
        if field.kind in ("double", "int") and not isinstance(
            column.dataType, NumericType
        ):
            quoted_name = quote_identifier(column.name)
            double_expr = (
                f"coalesce({read_double(quoted_name, column.dataType)}, double('nan'))"
            )
            parsed_columns[column.name] = F.expr(
                f"if({quoted_name} IS NULL, NULL, {double_expr})"
            )
    return raw_df.withColumns(parsed_columns)


def read_raw_wave(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    """Read a period's raw person-level file; raise if it does not exist."""
    return read_table(spark, data_dir, wave_name(period))


def loaded_waves(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = PERIODS,
    salaried_only: bool = False,
) -> dict[str, DataFrame]:
    """Load a typed DataFrame per period; ``salaried_only`` skips rows known to have no salary."""

    def load_period(period: str) -> DataFrame:
        raw_df = read_raw_wave(spark, data_dir, period)
        source_name = wave_name(period)
        if salaried_only:
            raw_df = prefilter_by_salary(raw_df, source_name)
        return load_wave(raw_df, period, source_name)

    return run_concurrently(spark, load_period, periods)


def load_pooled_waves(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Load and union the typed waves for the given periods."""
    return union_by_name(loaded_waves(spark, data_dir, periods).values())


def load_registered_waves(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = PERIODS,
    salaried_only: bool = False,
) -> dict[str, DataFrame]:
    """Load each period's typed wave with lineage columns; raise if a period is not registered."""
    registry_entries = lookup_periods(read_period_registry(spark, data_dir), periods)
    return {
        period: with_lineage(df, wave_name(period), registry_entries[period])
        for period, df in loaded_waves(spark, data_dir, periods, salaried_only).items()
    }


def union_by_year(waves: Mapping[str, DataFrame]) -> dict[int, DataFrame]:
    """Union the waves into one DataFrame per year."""
    dfs_by_year = defaultdict(list)
    for period, df in waves.items():
        dfs_by_year[parse_period_year(period)].append(df)
    return {year: union_by_name(dfs) for year, dfs in dfs_by_year.items()}
