"""Descriptive statistics. Every summary scans its input once, however many columns it covers.

Measures must be finite and non-null, as they are in the analytic population.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepanel.codebook import TOTAL
from wagepanel.functions.expressions import has_multiple_values, percent
from wagepanel.operators.frames import (
    create_local_df,
    row_number_in_group,
    compute_report,
)
from wagepanel.operators.quantiles import Ranking, approx_quantiles, value_counts

SUMMARY_PERCENTS = {"p25": 25, "mediana": 50, "p75": 75, "p95": 95}

# Maximum rank error of an approximate quantile, as a fraction of the group's row count.
QUANTILE_RANK_ERROR = 1e-3
MEDIAN_RANK_ERROR = 1e-4

# A KLL sketch of this size is exact up to this many rows. Above that, its rank error is random and
# stays within about a third of QUANTILE_RANK_ERROR with 99% probability.
_KLL_SIZE = 8_192

# Sketches are first merged within groups of this many map tasks, so that a hot key does not send
# all of its sketches to one reducer.
_TASKS_PER_MERGE = 500

# Spark's deterministic sketches do not support a two-stage merge. Capping the tasks that build
# them, regardless of the number of input splits, bounds what each group's reducer must merge.
_MAX_SKETCHING_TASKS = 8_192


def describe(
    rows: DataFrame, measures: Sequence[str], breakdowns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each measure's moments and approximate quantiles, overall and by ``breakdowns``."""

    def to_struct(measure: str, dimension: str, group: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("variable"),
            F.lit(dimension).alias("dimension"),
            group.alias("grupo"),
            F.col(measure).alias("valor"),
        )

    structs = [to_struct(measure, TOTAL, F.lit(TOTAL)) for measure in measures]
    for measure, dimensions in breakdowns.items():
        structs += [
            to_struct(measure, dimension, F.col(dimension)) for dimension in dimensions
        ]
    quantiles = approx_quantiles(
        "valor", SUMMARY_PERCENTS.values(), QUANTILE_RANK_ERROR
    )
    row_count = F.count("*")
    total_count = F.sum(row_count).over(Window.partitionBy("variable", "dimension"))
    return (
        rows.coalesce(_MAX_SKETCHING_TASKS)
        .select(F.inline(F.array(*structs)))
        .groupBy("variable", "dimension", "grupo")
        .agg(
            row_count.alias("n"),
            percent(row_count, total_count).alias("pct"),
            F.avg("valor").alias("media"),
            F.stddev_samp("valor").alias("std"),
            F.min("valor").alias("minimo"),
            F.max("valor").alias("maximo"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SUMMARY_PERCENTS)
            ),
        )
    )


def compute_exact_summary(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return count, moments, min, max and exact quantiles per measure, even for empty input."""
    ranking = Ranking.of_columns(rows, measures)
    n, value = F.col("n"), F.col("valor")
    means_df = ranking.counts.groupBy("variable").agg(
        (F.sum(n * value) / F.sum(n)).alias("media")
    )
    sum_of_squares = F.when(
        has_multiple_values("valor"), F.sum(n * (value - F.col("media")) ** 2)
    ).otherwise(0.0)
    # There is one mean per measure, so the broadcast cannot grow with the data.
    moments_df = (
        ranking.counts.join(F.broadcast(means_df), "variable")
        .groupBy("variable", "media")
        .agg(F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"))
    )
    quantiles_df = ranking.quantiles({"minimo": 0, **SUMMARY_PERCENTS, "maximo": 100})
    measures_df = create_local_df(rows.sparkSession, zip(measures), "variable string")
    return measures_df.join(
        quantiles_df.join(moments_df, "variable"), "variable", "left"
    ).fillna({"n": 0})


def percentile_table(
    rows: DataFrame, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per percentile with its approximate ``valor``, null for empty input."""
    quantiles = approx_quantiles(value_col, percentiles, QUANTILE_RANK_ERROR)
    structs = (
        F.struct(
            F.lit(p).alias("percentil"),
            F.count("*").alias("n"),
            quantiles[i].alias("valor"),
        )
        for i, p in enumerate(percentiles)
    )
    return compute_report(rows.coalesce(_MAX_SKETCHING_TASKS), F.array(*structs))


def compute_correlations(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of measures; null if either is constant."""

    def pearson(x: str, y: str) -> Column:
        if x == y:
            return F.when(has_multiple_values(x), 1.0)
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when(
            has_multiple_values(x) & has_multiple_values(y),
            F.when(F.abs(r) > 1, F.sign(r)).otherwise(r),
        )

    pairs = list(combinations_with_replacement(sorted(measures), 2))
    corr_df = rows.agg(
        F.count("*").alias("n"), F.array(*(pearson(*p) for p in pairs)).alias("rs")
    )
    structs = (
        F.struct(
            F.lit(x).alias("variable_x"),
            F.lit(y).alias("variable_y"),
            "n",
            F.col("rs")[pairs.index((min(x, y), max(x, y)))].alias("r"),
        )
        for x, y in product(measures, repeat=2)
    )
    return corr_df.select(F.inline(F.array(*structs)))


def category_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, percentage and frequency rank of each category in each column."""
    total_count = F.sum("n").over(Window.partitionBy("variable"))
    return (
        value_counts(
            rows.unpivot([], columns, "variable", "codigo"), ["variable"], "codigo"
        )
        .withColumn("pct", percent(F.col("n"), total_count))
        .withColumn(
            "posicion", row_number_in_group(["variable"], [F.desc("n"), "codigo"])
        )
    )


def approx_medians(
    rows: DataFrame,
    group_cols: Sequence[str | Column],
    value_col: str,
    rank_error: float = MEDIAN_RANK_ERROR,
) -> DataFrame:
    """Compute ``n``, approximate ``mediana`` and ``media`` per group, in batch or streaming."""
    coalesced_df = rows.coalesce(_MAX_SKETCHING_TASKS)
    return coalesced_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        approx_quantiles(value_col, [50], rank_error)[0].alias("mediana"),
        F.avg(value_col).alias("media"),
    )


def ranked_medians(
    rows: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the median and mean of ``value_col`` per column and category, ranked by median."""
    unpivoted_df = rows.unpivot(value_col, columns, "variable", "codigo")
    return approx_medians(unpivoted_df, ["variable", "codigo"], value_col).withColumn(
        "posicion", row_number_in_group(["variable"], [F.desc("mediana"), "codigo"])
    )


def exact_cube(
    rows: DataFrame,
    dimensions: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``media`` and exact quantiles for every cell and subtotal of the dimensions.

    ``group_cols`` are additional grouping keys that are never rolled up.
    """
    key_cols = [*group_cols, *dimensions]
    counts = _with_subtotals(
        value_counts(rows, key_cols, value_col),
        dimensions,
        [*group_cols, value_col],
        ["n"],
    )
    totals = {"suma": F.col("n") * F.col(value_col)}
    cube_df = Ranking(counts, key_cols, value_col).quantiles(percentiles, totals)
    return cube_df.select(
        *key_cols, "n", (F.col("suma") / F.col("n")).alias("media"), *percentiles
    )


def approx_cube(
    rows: DataFrame,
    dimensions: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute a cube like ``exact_cube`` with approximate quantiles, to support many dimensions.

    Each row is added only to its own cell's sketch. Subtotals merge the cell sketches, so their
    cost does not depend on the input size.
    """

    def merge_sketches(sketches_df: DataFrame) -> DataFrame:
        return sketches_df.groupBy(*dimensions).agg(
            F.sum("n").alias("n"),
            F.sum("suma").alias("suma"),
            F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )

    partials_df = rows.groupBy(
        *dimensions, F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    ).agg(
        F.count("*").alias("n"),
        F.sum(value_col).alias("suma"),
        F.kll_sketch_agg_double(value_col, _KLL_SIZE).alias("sketch"),
    )
    return merge_sketches(
        _expand_grouping_sets(merge_sketches(partials_df), dimensions)
    ).select(
        *dimensions,
        "n",
        (F.col("suma") / F.col("n")).alias("media"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
                name
            )
            for name, percentile in percentiles.items()
        ),
    )


def compute_weighted_estimates(
    rows: DataFrame,
    group_cols: Sequence[str],
    dimensions: Sequence[str],
    value_col: str,
    weight: str,
) -> DataFrame:
    """Estimate the population size, mean and median using sampling weights.

    ``dimensions`` get subtotals; ``group_cols`` are never rolled up. Rows without a positive,
    finite weight represent no population and are excluded.
    """
    key_cols = [*group_cols, *dimensions]
    valid_df = rows.filter((F.col(weight) > 0) & (F.col(weight) < float("inf")))
    counts = value_counts(
        valid_df, key_cols, value_col, F.sum(weight).alias("poblacion")
    )
    counts = _with_subtotals(
        counts, dimensions, [*group_cols, value_col], ["n", "poblacion"]
    )
    n, population = F.col("n"), F.col("poblacion")
    totals = {
        "n": n,
        "suma": n * F.col(value_col),
        "suma_ponderada": population * F.col(value_col),
    }
    ranking = Ranking(counts, key_cols, value_col)
    return ranking.quantiles(
        {"mediana_ponderada": 50}, totals, weight="poblacion"
    ).select(
        *key_cols,
        n,
        population,
        (F.col("suma") / n).alias("media"),
        (F.col("suma_ponderada") / population).alias("media_ponderada"),
        "mediana_ponderada",
    )


def _with_subtotals(
    counts: DataFrame,
    dimensions: Sequence[str],
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Roll up counts over every subset of the dimensions."""
    expanded_df = _expand_grouping_sets(counts, dimensions)
    return expanded_df.groupBy(*dimensions, *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _expand_grouping_sets(agg_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row once per grouping set, with the rolled-up dimensions set to ``TOTAL``.

    Expanding aggregates instead of raw records avoids exploding the full dataset.
    """
    for name in dimensions:
        agg_df = agg_df.withColumn(name, F.explode(F.array(name, F.lit(TOTAL))))
    return agg_df
