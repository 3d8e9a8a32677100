"""Lookup tables for the panel: periods, code labels, wage equations and segment centres."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from wagepanel.codebook import (
    CODE_PREDICTORS,
    NUMERIC_PREDICTORS,
    PERIOD,
    PERIODS,
    TEST_YEAR,
)
from wagepanel.errors import UnknownPeriodError
from wagepanel.operators.equations import INTERCEPT, WageEquation, indicator_term
from wagepanel.operators.frames import collect_bounded, create_local_df
from wagepanel.operators.segments import Segmentation
from wagepanel.storage import exists, read_table, reports_folder, table_path

REGISTRY_TABLE = "wave_periods"

_REGISTRY_SCHEMA = (
    f"{PERIOD} string, anio_archivo int, trimestre_calendario int, uso string"
)


def read_period_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry: one row per period, with its year, quarter and use in modelling."""
    return read_table(spark, data_dir, REGISTRY_TABLE, _REGISTRY_SCHEMA)


def build_study_calendar(spark: SparkSession) -> DataFrame:
    """Build a period registry containing exactly the codebook's periods."""
    rows = []
    for period in PERIODS:
        year, quarter = map(int, period.split("T"))
        rows.append((period, year, quarter, "test" if year == TEST_YEAR else "train"))
    return create_local_df(spark, rows, _REGISTRY_SCHEMA)


def lookup_periods(registry_df: DataFrame, periods: Iterable[str]) -> dict[str, Row]:
    """Return the registry row for each period; raise an error listing any unregistered periods."""
    rows_by_period = {
        row[PERIOD]: row for row in collect_bounded(registry_df, "the period registry")
    }
    requested_periods = dict.fromkeys(periods)
    unknown_periods = [
        period for period in requested_periods if period not in rows_by_period
    ]
    if unknown_periods:
        raise UnknownPeriodError(f"the period registry does not list {unknown_periods}")
    return {period: rows_by_period[period] for period in requested_periods}


def get_test_periods(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the periods that the registry reserves for testing."""
    rows = collect_bounded(read_period_registry(spark, data_dir), "the period registry")
    return [row[PERIOD] for row in rows if row.uso == "test"]


def code_labels(spark: SparkSession, data_dir: str) -> dict[str, dict[str, str]]:
    """Read the code-to-label mapping for each categorical predictor."""
    schema = "campo string, codigo string, etiqueta string"
    rows = collect_bounded(
        read_table(spark, data_dir, "code_labels", schema), "code_labels"
    )
    return {
        name: {code: label for column, code, label in rows if column == name}
        for name in CODE_PREDICTORS
    }


def read_equations(spark: SparkSession, data_dir: str) -> dict[str, WageEquation]:
    """Read the stored wage equations, keyed by name. Terms for unknown predictors are ignored."""
    schema = "modelo string, termino string, coeficiente double"
    equations_df = read_table(spark, data_dir, "wage_equations", schema)
    indicator_prefixes = tuple(indicator_term(name, "") for name in CODE_PREDICTORS)
    equations = {}
    for name, term, coefficient in sorted(
        collect_bounded(equations_df, "wage_equations")
    ):
        coefficients = equations.setdefault(name, {})
        if term in (INTERCEPT, *NUMERIC_PREDICTORS) or term.startswith(
            indicator_prefixes
        ):
            coefficients[term] = coefficient
    return {
        name: WageEquation(coefficients) for name, coefficients in equations.items()
    }


def read_segmentations(spark: SparkSession, data_dir: str) -> dict[str, Segmentation]:
    """Read the stored segmentations, keyed by name, falling back to a study's reports directory."""
    reports_dir = reports_folder(data_dir)
    if exists(spark, reports_dir) and not exists(
        spark, table_path(data_dir, "segment_centres")
    ):
        data_dir = reports_dir
    coordinates_schema = ", ".join(f"{name} double" for name in NUMERIC_PREDICTORS)
    schema = f"esquema string, segmento int, {coordinates_schema}"
    centres_df = read_table(spark, data_dir, "segment_centres", schema)
    centres_by_name = defaultdict(dict)
    for name, segment, *centre in sorted(
        collect_bounded(centres_df, "segment_centres")
    ):
        centres_by_name[name][segment] = tuple(centre)
    return {
        name: Segmentation(NUMERIC_PREDICTORS, centres)
        for name, centres in centres_by_name.items()
    }
