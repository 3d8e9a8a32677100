"""Filtering of loaded rows to the analytic population of wage earners, with exclusion reports.

Rules are declarative. The filter, the exclusion waterfall and the audit trail are all derived from
the same ordered list, each in one pass, so they stay consistent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepanel.codebook import CODE_PREDICTORS, VALID_CODES, UNKNOWN
from wagepanel.functions.expressions import percent
from wagepanel.operators.frames import filter_without_pushdown


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate on a harmonised row. A null result counts as a failure."""

    name: str
    condition: str


IS_EMPLOYED = Rule("ocupado_es_1", "ocupado = 1")
IS_WAGE_EARNER = Rule(
    "asalariado_categoria_valida", "categoria_ocupacional IN ('1', '2', '3', '4')"
)

# The study's inclusion criteria, in the order in which exclusions are reported.
RULES = (
    IS_EMPLOYED,
    IS_WAGE_EARNER,
    Rule(
        "salario_valido_positivo",
        "salario_mensual > 0 AND salario_mensual < double('inf')",
    ),
    Rule("edad_valida", "edad >= 15 AND edad < double('inf')"),
    Rule("antiguedad_anios_no_negativa", "antiguedad_anios_raw >= 0"),
    Rule(
        "antiguedad_meses_valido",
        "antiguedad_meses_raw >= 0 AND antiguedad_meses_raw <= 11"
        " AND antiguedad_meses_raw = rint(antiguedad_meses_raw)",
    ),
    Rule("antiguedad_menor_igual_edad", "antiguedad <= edad"),
    Rule("horas_semanales_validas", "horas_semanales > 0 AND horas_semanales <= 168"),
)


def with_tenure(loaded_df: DataFrame) -> DataFrame:
    """Add ``antiguedad``, the job tenure in fractional years, from the years and months columns."""
    tenure = F.expr("nanvl(antiguedad_anios_raw + antiguedad_meses_raw / 12, NULL)")
    return loaded_df.withColumn("antiguedad", tenure)


def validated_code(name: str) -> Column:
    """Map null codes, and any outside the column's ``VALID_CODES`` if defined, to ``UNKNOWN``."""
    code = F.col(name)
    if name in VALID_CODES:
        code = F.when(code.isin(*VALID_CODES[name]), code)
    return F.coalesce(code, F.lit(UNKNOWN))


def harmonise(loaded_df: DataFrame) -> DataFrame:
    """Derive tenure and validate the codes. No row is dropped and nothing is imputed."""
    return with_tenure(loaded_df).withColumns(
        {name: validated_code(name) for name in CODE_PREDICTORS}
    )


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    conjunction = " AND ".join(f"({rule.condition})" for rule in rules)
    return F.expr(f"({conjunction}) IS TRUE")


def filter_wage_earners(
    loaded_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the harmonised rows that pass every rule, keeping duplicates and null keys."""
    return filter_without_pushdown(harmonise(loaded_df), passes_rules(rules))


def with_rules_passed(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``rules_passed``, the number of rules a row passes before its first failure."""
    when_clauses = " ".join(
        f"WHEN ({rule.condition}) IS NOT TRUE THEN {index}"
        for index, rule in enumerate(rules)
    )
    return df.withColumn(
        "rules_passed", F.expr(f"CASE {when_clauses} ELSE {len(rules)} END")
    )


def waterfall_metrics(rules: Sequence[Rule] = RULES) -> Column:
    """Aggregate ``rules_passed`` into a report of the rows excluded and remaining at each rule."""
    rules_passed = F.col("rules_passed")
    remaining_counts = [
        F.count_if(rules_passed >= step) for step in range(len(rules) + 1)
    ]
    return F.array(
        *(
            F.struct(
                F.lit(step).alias("orden"),
                F.lit(rule.name).alias("paso"),
                (remaining_counts[step - 1] - remaining_counts[step]).alias(
                    "registros_excluidos"
                ),
                remaining_counts[step].alias("registros_restantes"),
                remaining_counts[0].alias("n_inicial"),
            )
            for step, rule in enumerate(rules, start=1)
        )
    )


def retention_metrics() -> Column:
    """Aggregate ``rules_passed`` into a one-row funnel from input to analytic population."""

    def count_passing(rule: Rule) -> Column:
        return F.count_if(F.col("rules_passed") > RULES.index(rule))

    total_count = F.count("*")
    earner_count = count_passing(IS_WAGE_EARNER)
    final_count = count_passing(RULES[-1])
    return F.array(
        F.struct(
            total_count.alias("n_inicial"),
            count_passing(IS_EMPLOYED).alias("n_ocupados"),
            earner_count.alias("n_asalariados"),
            final_count.alias("n_final"),
            percent(final_count, total_count).alias("pct_retenido"),
            percent(final_count, earner_count).alias("pct_asalariados_validos"),
        )
    )


def get_excluded_records(
    harmonised_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the excluded rows with the first failed rule's name and all failed rule numbers."""
    failure_codes = [
        F.when(passes_rules([rule]), 0).otherwise(step)
        for step, rule in enumerate(rules, start=1)
    ]
    rule_names = F.lit([rule.name for rule in rules])
    return (
        filter_without_pushdown(harmonised_df, ~passes_rules(rules))
        .withColumn("reglas_incumplidas", F.array_remove(F.array(*failure_codes), 0))
        .withColumn("paso", F.element_at(rule_names, F.array_min("reglas_incumplidas")))
    )
