"""Helpers for reshaping DataFrames and converting to and from small driver-side collections."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagepanel.errors import InputError

# Maximum rows in a lookup table or model summary collected to the driver.
MAX_LOCAL_ROWS = 100_000

# Column holding the number of identical rows that a deduplicated row represents.
DUPLICATE_COUNT_COL = "n_copias"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name rather than by position."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``n_copias``."""
    return df.groupBy(*columns).agg(F.count("*").alias(DUPLICATE_COUNT_COL))


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a DataFrame that must stay small, raising if it exceeds ``MAX_LOCAL_ROWS``."""
    rows = df.limit(MAX_LOCAL_ROWS + 1).collect()
    if len(rows) > MAX_LOCAL_ROWS:
        raise InputError(
            f"{description} should be small but has over {MAX_LOCAL_ROWS} rows"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, evaluating each of them only once.

    Predicate pushdown moves a regular filter below the projection, which re-parses the value in
    every comparison. A generator that yields zero or one rows is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("passing", filter_generator).drop("passing")


def row_number_in_group(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the 1-based row number in each group. Intended for small groups of aggregated rows."""
    return F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``posicion``.

    For ``n`` up to 1000, Spark also applies the limit map-side, so even a very large group
    shuffles only ``n`` rows per task.
    """
    return df.withColumn("posicion", row_number_in_group(group_cols, order_by)).where(
        F.col("posicion") <= n
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, comparing ``recency_cols`` in the order given."""
    return top_n_per_group(
        df, key_cols, [F.desc(name) for name in recency_cols], 1
    ).drop("posicion")


def compute_report(df: DataFrame, report_expr: Column) -> DataFrame:
    """Evaluate a report expression: an aggregate returning an array with one struct per output row.

    A report has the same set of rows for any input, even an empty one, and any number of reports
    can share a single pass over the data.
    """
    return df.agg(report_expr.alias("lines")).select(F.inline("lines"))


def compute_labelled_reports(
    dfs_by_label: Mapping[str | int, DataFrame], label_col: str, report_expr: Column
) -> DataFrame:
    """Evaluate the same report for each wave or year, with its label in ``label_col``."""
    return union_by_name(
        df.agg(F.lit(label).alias(label_col), report_expr.alias("lines"))
        for label, df in dfs_by_label.items()
    ).select(label_col, F.inline("lines"))
