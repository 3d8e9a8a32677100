"""Histograms, kernel density estimates and distribution drift, computed without sampling."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepanel.operators.frames import create_local_df, union_by_name
from wagepanel.operators.quantiles import Ranking

# Values are binned into cells of 1/200 bandwidth and kernels are truncated at nine bandwidths. The
# combined error is under 0.03% of the peak density.
_CELLS_PER_BANDWIDTH = 200
_KERNEL_REACH = 9


def compute_histograms(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Compute equal-width histograms of a positive column on the 'lineal' and 'log' scales.

    Empty bins are included. Each bin includes its lower edge, and the last also includes its upper
    edge. Edges are in the column's original units.
    """
    schema = "escala string, tramo int, desde double, hasta double"
    scale_exprs = {"lineal": F.col(value_col), "log": F.log10(value_col)}
    bounds = df.agg(
        *(F.array(F.min(x), F.max(x)).alias(scale) for scale, x in scale_exprs.items())
    ).first()
    min_value, max_value = bounds["lineal"]
    if min_value is None:
        return create_local_df(df.sparkSession, [], f"{schema}, n bigint")

    bin_structs, bin_rows = [], []
    for scale, x in scale_exprs.items():
        low, high = bounds[scale]
        index = F.floor(num_bins * (x - low) / (high - low)) if high > low else F.lit(0)
        capped_index = F.least(index, F.lit(num_bins - 1)).cast("int")
        bin_structs.append(
            F.struct(F.lit(scale).alias("escala"), capped_index.alias("tramo"))
        )
        inner_edges = [low + (high - low) * i / num_bins for i in range(1, num_bins)]
        edges = [
            min_value,
            *(10**edge if scale == "log" else edge for edge in inner_edges),
            max_value,
        ]
        bin_rows += [(scale, i, edges[i], edges[i + 1]) for i in range(num_bins)]

    counts_df = (
        df.select(F.inline(F.array(*bin_structs)))
        .groupBy("escala", "tramo")
        .agg(F.count("*").alias("n"))
    )
    all_bins_df = create_local_df(df.sparkSession, bin_rows, schema)
    return all_bins_df.join(counts_df, ["escala", "tramo"], "left").fillna({"n": 0})


def estimate_kernel_density(
    df: DataFrame, value_col: str, num_points: int
) -> DataFrame:
    """Evaluate a Gaussian KDE (Scott's bandwidth) at evenly spaced ``valor`` points over the range.

    Rows are pre-aggregated into narrow cells, and each cell contributes only to points within the
    kernel cutoff, so the cost per row is independent of the number of points. A constant column
    returns an empty DataFrame.
    """
    spark = df.sparkSession
    n, low, high, stddev = df.agg(
        F.count(value_col), F.min(value_col), F.max(value_col), F.stddev_samp(value_col)
    ).first()
    if low == high:
        schema = "punto int, valor double, ancho_banda double, densidad double"
        return create_local_df(spark, [], schema)

    bandwidth = stddev * n**-0.2
    step = (high - low) / (num_points - 1)
    offset = F.col(value_col) - low
    cells_df = df.groupBy(F.floor(offset / bandwidth * _CELLS_PER_BANDWIDTH)).agg(
        F.count(value_col).alias("n"), F.avg(offset).alias("offset")
    )
    cutoff = _KERNEL_REACH * bandwidth
    first_point = F.greatest(F.floor((F.col("offset") - cutoff) / step), F.lit(0))
    last_point = F.least(
        F.ceil((F.col("offset") + cutoff) / step), F.lit(num_points - 1)
    )
    distance = (F.col("punto") * step - F.col("offset")) / bandwidth
    contributions_df = cells_df.withColumn(
        "punto", F.explode(F.sequence(first_point, last_point))
    ).select("punto", (F.col("n") * F.exp(-0.5 * distance**2)).alias("mass"))
    all_points_df = spark.range(num_points, numPartitions=1).select(
        F.col("id").alias("punto"), F.lit(0.0).alias("mass")
    )
    point_value = F.when(
        F.col("punto") < num_points - 1, low + F.col("punto") * step
    ).otherwise(high)
    return (
        union_by_name([contributions_df, all_points_df])
        .groupBy(F.col("punto").cast("int").alias("punto"))
        .agg((F.sum("mass") / (n * bandwidth * math.sqrt(math.tau))).alias("densidad"))
        .select(
            "punto",
            point_value.alias("valor"),
            F.lit(bandwidth).alias("ancho_banda"),
            "densidad",
        )
    )


def compute_drift(
    samples: Mapping[str, DataFrame],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute each variable's drift between two samples, from 0 to 1, or null if either is empty.

    ``distancia`` is the exact Kolmogorov-Smirnov statistic for numeric columns and the total
    variation distance for categorical columns. ``samples`` maps each sample's output count column
    name to its DataFrame.
    """
    first, second = samples
    spark = samples[first].sparkSession

    def build_observation(name: str) -> Column:
        number = F.col(name) if name in numeric_cols else F.lit(None).cast("double")
        code = F.col(name) if name in categorical_cols else F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("variable"), number.alias("number"), code.alias("code")
        )

    variables = [*numeric_cols, *categorical_cols]
    observations = F.inline(F.array(*map(build_observation, variables)))
    counts_df = (
        union_by_name(
            df.select(F.lit(name == first).alias("in_first"), observations)
            for name, df in samples.items()
        )
        .groupBy("variable", "number", "code")
        .agg(
            F.count_if("in_first").alias(first),
            F.count_if(~F.col("in_first")).alias(second),
        )
    )

    def compute_proportion_diff(prefix: str) -> Column:
        a, b = (
            F.try_divide(F.col(prefix + name), F.col(f"total_{name}"))
            for name in samples
        )
        return F.abs(a - b)

    distance = F.when(
        F.col("variable").isin(*numeric_cols),
        F.max(compute_proportion_diff("running_")),
    ).otherwise(F.sum(compute_proportion_diff("")) / 2)
    drift_df = (
        Ranking(counts_df, ["variable"], "number")
        .running_totals([first, second])
        .groupBy("variable")
        .agg(
            *(F.sum(name).alias(name) for name in samples),
            F.when(distance > 1, 1.0).otherwise(distance).alias("distancia"),
        )
    )
    variables_df = create_local_df(spark, zip(variables), "variable string")
    return variables_df.join(drift_df, "variable", "left").fillna({first: 0, second: 0})
