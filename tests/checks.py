"""Assertions and helpers for comparing job output with expected results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wagepanel.plans.common_sql import POPULATION_CTES, build_query


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Execute DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.execute(sql)


def query_wage_earners(data_dir: str, subset: str = "earners") -> pd.DataFrame:
    """Query wage earners with DuckDB, optionally limited to the "training" or "test" year."""
    return run_sql(data_dir, build_query(POPULATION_CTES, f" FROM {subset}")).df()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in naive UTC regardless of the local time zone."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(to_naive_utc, row.values())) for row in df.toArrow().to_pylist()]


def pandas_to_rows(pdf: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Convert the selected pandas columns to row tuples, with None for missing values."""
    selected_pdf = pdf[list(columns)].astype(object)
    return list(
        selected_pdf.where(selected_pdf.notna(), None).itertuples(
            index=False, name=None
        )
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_approx_quantile(
    found: float, values: Sequence[float], probability: float, relative_error: float
) -> None:
    """Assert that ``found`` is an approximate quantile of ``values``.

    It must occur in ``values`` with a rank within ``relative_error * n + 1`` of ``probability * n``.
    """
    values = np.asarray(values)
    min_rank = (values < found).sum() + 1
    max_rank = (values <= found).sum()
    target_rank = probability * len(values)
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank, f"{found} is none of the values"
    assert (
        min_rank - tolerance <= target_rank <= max_rank + tolerance
    ), f"ranks {min_rank}-{max_rank}, expected {target_rank}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Count rows "read" and "shuffled" by jobs in the block. The dict is populated on exit."""
    row_counts = {}
    with stages_run(spark) as stages:
        yield row_counts
    row_counts["read"] = sum(stage.inputRecords() for stage in stages)
    row_counts["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


def total_shuffle_bytes(stages: Iterable) -> int:
    """Return the sum of shuffle write and shuffle read bytes across the stages."""
    return sum(stage.shuffleWriteBytes() + stage.shuffleReadBytes() for stage in stages)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Capture Spark stage metrics for jobs in the block. The list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_finished_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    stages, previous_job_ids = [], get_finished_job_ids()
    yield stages
    job_ids = get_finished_job_ids() - previous_job_ids
    store = context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions Spark evicts skipped stages immediately. No executed stage may be missing.
    stages += [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    n_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert n_completed == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.8g}")
    return (0, 0) if value is None else (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
