"""Longitudinal analysis of persons across survey waves.

One aggregation pivots each person's rows into a single row with a value per period. Consecutive
periods are then compared within that row, which avoids a self-join and lets map-side aggregation
reduce a placeholder id with millions of rows to one row per task.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepanel.codebook import PERIOD, PERSON, SALARY
from wagepanel.functions.expressions import all_not_null, percent
from wagepanel.operators.frames import union_by_name
from wagepanel.operators.joins import is_hot_key, join_skew_aware
from wagepanel.operators.population import IS_WAGE_EARNER, IS_EMPLOYED, passes_rules
from wagepanel.operators.quantiles import Ranking

# One bit per labour state, so that a person's states can be aggregated with bitwise OR.
_STATE_BITS = {"asalariado": 1, "otro_ocupado": 2, "no_ocupado": 4}

# 2**14 HyperLogLog registers give a standard error of 0.8% in a 16 KB sketch.
_SKETCH_PRECISION = 14


def attendance_patterns(df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Count persons and records per ``patron``, a bit string with 1 for each period interviewed."""
    presence_flags = [F.max(F.col(PERIOD) == period).cast("int") for period in periods]
    return (
        df.filter(all_not_null(PERSON))
        .groupBy(*PERSON)
        .agg(
            F.concat(*(flag.cast("string") for flag in presence_flags)).alias("patron"),
            sum(presence_flags).alias("n_periodos"),
            F.count("*").alias("n"),
        )
        .groupBy("patron", "n_periodos")
        .agg(F.count("*").alias("n_personas"), F.sum("n").alias("n_registros"))
    )


def transitions(loaded_df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Count labour state transitions between consecutive periods, including entries and exits."""
    state_bit = (
        F.when(passes_rules([IS_EMPLOYED, IS_WAGE_EARNER]), _STATE_BITS["asalariado"])
        .when(passes_rules([IS_EMPLOYED]), _STATE_BITS["otro_ocupado"])
        .otherwise(_STATE_BITS["no_ocupado"])
    )

    def decode_state(bitmask_col: str) -> Column:
        label = F.when(F.col(bitmask_col).isNull(), "ausente")
        for name, bit in _STATE_BITS.items():
            label = label.when(F.col(bitmask_col) == bit, name)
        return label.otherwise("ambiguo")

    period_aggs = {
        period: F.bit_or(_value_in_period(period, "state")) for period in periods
    }
    origin_total = F.sum("n_personas").over(
        Window.partitionBy("periodo_desde", "estado_desde")
    )
    return (
        _pair_consecutive_periods(loaded_df.withColumn("state", state_bit), period_aggs)
        .filter("earlier IS NOT NULL OR later IS NOT NULL")
        .groupBy(
            "periodo_desde",
            "periodo_hasta",
            decode_state("earlier").alias("estado_desde"),
            decode_state("later").alias("estado_hasta"),
        )
        .agg(F.count("*").alias("n_personas"))
        .withColumn("pct", percent(F.col("n_personas"), origin_total))
    )


def compute_salary_changes(earners_df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Summarise period-over-period salary changes for persons with one distinct salary in each."""

    def get_unique_salary(period: str) -> Column:
        lowest = F.min(_value_in_period(period, SALARY))
        highest = F.max(_value_in_period(period, SALARY))
        return F.when(lowest == highest, lowest)

    earlier, later = F.col("earlier"), F.col("later")
    changes_df = (
        _pair_consecutive_periods(
            earners_df, {period: get_unique_salary(period) for period in periods}
        )
        .filter(earlier.isNotNull() & later.isNotNull())
        .withColumn("razon", later / earlier)
    )
    period_cols = ["periodo_desde", "periodo_hasta"]
    aggs = {
        "n_sube": F.count_if(later > earlier),
        "n_igual": F.count_if(later == earlier),
        "n_baja": F.count_if(later < earlier),
        "cambio": F.sum(later - earlier),
    }
    ranking = Ranking.of(
        changes_df,
        period_cols,
        "razon",
        *(expr.alias(name) for name, expr in aggs.items())
    )
    percentiles = {"razon_p25": 25, "razon_mediana": 50, "razon_p75": 75}
    summary_df = ranking.quantiles(
        percentiles, totals={name: F.col(name) for name in aggs}
    )
    mean_change = (F.col("cambio") / F.col("n")).alias("cambio_medio")
    return summary_df.select(
        *period_cols, "n", "n_sube", "n_igual", "n_baja", mean_change, *percentiles
    )


def estimate_distinct_units(
    waves: Mapping[str, DataFrame], scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count records and estimate distinct households and persons per named set of periods.

    HyperLogLog sketches are built once per wave, then merged for each scope.
    """
    household_id, member_id = (F.col(name) for name in PERSON)
    person_hash = F.when(
        household_id.isNotNull() & member_id.isNotNull(),
        F.xxhash64(household_id, member_id),
    )
    sketches_df = union_by_name(
        wave_df.agg(
            F.lit([name for name in scopes if period in scopes[name]]).alias("scopes"),
            F.count("*").alias("n"),
            F.hll_sketch_agg(household_id, _SKETCH_PRECISION).alias("households"),
            F.hll_sketch_agg(person_hash, _SKETCH_PRECISION).alias("persons"),
        )
        for period, wave_df in waves.items()
    )
    return (
        sketches_df.withColumn("ambito", F.explode("scopes"))
        .groupBy("ambito")
        .agg(
            F.sum("n").alias("n_registros"),
            F.hll_sketch_estimate(F.hll_union_agg("households")).alias("hogares"),
            F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("personas"),
        )
    )


def flag_split_overlap(df: DataFrame, split_condition: Column) -> DataFrame:
    """Add ``en_ambos``, which flags rows whose person appears on both sides of a split."""
    in_both_splits = all_not_null(PERSON) & (
        F.min(split_condition) != F.max(split_condition)
    )
    persons_df = df.groupBy(*PERSON).agg(
        F.count("*").alias("n_filas"), in_both_splits.alias("en_ambos")
    )
    overlapping_or_hot_df = persons_df.filter(F.col("en_ambos") | is_hot_key())
    flagged_df = join_skew_aware(
        df, overlapping_or_hot_df, PERSON, "left", counted=True
    )
    return flagged_df.drop("n_filas").fillna({"en_ambos": False})


def _value_in_period(period: str, column: str) -> Column:
    return F.when(F.col(PERIOD) == period, F.col(column))


def _pair_consecutive_periods(
    df: DataFrame, period_aggs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per person and pair of consecutive periods, with each period's aggregate."""
    pairs = (
        F.struct(
            F.lit(from_period).alias("periodo_desde"),
            F.lit(to_period).alias("periodo_hasta"),
            period_aggs[from_period].alias("earlier"),
            period_aggs[to_period].alias("later"),
        )
        for from_period, to_period in pairwise(period_aggs)
    )
    by_person = df.filter(all_not_null(PERSON)).groupBy(*PERSON)
    return by_person.agg(F.array(*pairs).alias("steps")).select(F.inline("steps"))
