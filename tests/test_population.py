"""Population rules, quality reports and statistics match hand-computed values on a small wave."""

import math

import pytest

from tests import panels
from tests.checks import assert_same_rows, collect_rows
from wagepanel.operators.equations import WageEquation
from wagepanel.operators.population import RULES, Rule, filter_wage_earners
from wagepanel.operators.residuals import evaluate
from wagepanel.plans import exploration, quality
from wagepanel.sources.prepared import load_population
from wagepanel.sources.waves import load_pooled_waves

# Columns: household, person, salary, age, tenure years, tenure months, hours, education level,
# occupational category, area, employed flag.
RECORDS = [
    (1, 1, 3000, 30, 2, 6, 40, 4, 2, 1, 1),
    (1, 2, math.nan, 30, 2, 6, 40, 4, 2, 1, 1),
    (2, 1, 3000, 30, 2, 6, 40, 4, 2, 1, 0),
    (2, 2, 3000, 30, 2, 6, 40, 4, 2, 1, None),
    (3, 1, 3000, 30, 2, 6, 40, 4, 5, 1, 1),
    (3, 2, 3000, 30, 2, 6, 40, 4, None, 1, 1),
    (4, 1, 0, 30, 2, 6, 40, 4, 1, 1, 1),
    (4, 2, math.inf, 30, 2, 6, 40, 4, 1, 1, 1),
    (5, 1, 900, 14, 0, 6, 40, 2, 3, 3, 1),
    (5, 2, 900, 20, math.nan, 3, 40, 2, 3, 3, 1),
    (6, 1, 900, 20, 1, 12, 40, 2, 3, 3, 1),
    (6, 2, 900, 20, 1, 5.5, 40, 2, 3, 3, 1),
    (7, 1, 900, 30, 40, 0, 40, 2, 3, 3, 1),
    (7, 2, 900, 30, 4, 0, 169, 2, 3, 3, 1),
    (8, 1, 5000, 50, 10, 3, 168, 0, 4, 9, 1),
    (8, 1, 5500, 50, 10, 3, 168, 0, 4, 9, 1),
    (1, 1, 3000, 30, 2, 6, 40, 4, 2, 1, 1),
    (9, 1, 1200, 15, 0, 11, 1, 9, 4, None, 1),
]


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory):
    wave = [
        panels.make_person_record(**dict(zip(panels.HEADER, record)))
        for record in RECORDS
    ]
    return panels.write_panel(tmp_path_factory.mktemp("by_hand"), {"2025T1": wave})


def test_waterfall_counts_excluded_rows_per_rule(spark, by_hand):
    steps = (
        quality.exclusion_waterfall(spark, by_hand)
        .filter("anio_archivo = 2025")
        .collect()
    )
    assert [step.registros_excluidos for step in steps] == [2, 2, 3, 1, 1, 2, 1, 1]
    assert (steps[-1].n_inicial, steps[-1].registros_restantes) == (18, 5)


def test_education_code_zero_is_valid_and_unlisted_codes_map_to_unknown(spark, by_hand):
    codes = (
        load_population(spark, by_hand)
        .select("num_hogar", "nivel_educativo", "dominio")
        .distinct()
    )
    expected = [
        (1, "4", "1"),
        (8, "0", "DESCONOCIDO"),
        (9, "DESCONOCIDO", "DESCONOCIDO"),
    ]
    assert_same_rows(collect_rows(codes), expected)


def test_key_uniqueness_distinguishes_exact_duplicates_from_conflicts(spark, by_hand):
    expected = [(2025, 2, 4, 1, 1), (2026, 0, 0, 0, 0)]
    assert_same_rows(collect_rows(quality.key_uniqueness(spark, by_hand)), expected)


def test_missing_values_are_counted_before_codes_map_to_unknown(spark, by_hand):
    report = (
        quality.missingness_report(spark, by_hand).filter("n_faltantes > 0").collect()
    )
    names = ("salario_mensual", "antiguedad", "categoria_ocupacional", "dominio")
    assert {row.variable: row.pct_faltantes for row in report} == dict.fromkeys(
        names, 5.56
    )


def test_salary_summary(spark, by_hand):
    salary = exploration.numeric_summary(spark, by_hand).filter(
        "variable = 'salario_mensual'"
    )
    expected = (5, 3540, 3000, 1734.3586710943, 1200, 5500, 3000, 5000, 5500)
    assert salary.first()[1:] == pytest.approx(expected)


def test_constant_prediction_metrics(spark, by_hand):
    metrics = evaluate(
        load_population(spark, by_hand), {"flat": WageEquation({"intercepto": 3000.0})}
    )
    assert metrics.first()[1:] == pytest.approx(
        (5, 1260, 1642.5589791542, -0.1211768617)
    )


def test_filter_wage_earners_supports_custom_rules(spark, by_hand):
    adults = filter_wage_earners(
        load_pooled_waves(spark, by_hand), [*RULES, Rule("adulto", "edad >= 18")]
    )
    assert sorted(row.num_hogar for row in adults.collect()) == [1, 1, 8, 8]
