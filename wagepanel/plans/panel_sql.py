"""DuckDB SQL reference queries for the jobs in ``panel`` that produce exact results."""

from wagepanel.plans.common_sql import (
    KEY,
    LOADED,
    POPULATION_CTES,
    WAVES,
    nearest_rank_percentile,
    build_query,
)

_HAS_PERSON_KEY = "num_hogar IS NOT NULL AND num_persona IS NOT NULL"
_ATTENDANCE_PATTERN_EXPR = " || ".join(
    f"if(bool_or(periodo_archivo = '{wave}'), '1', '0')" for wave in WAVES
)

PANEL_DEPTH = build_query(
    LOADED,
    f"""
    persons AS (
        SELECT {_ATTENDANCE_PATTERN_EXPR} AS patron, count(DISTINCT periodo_archivo)::INTEGER AS n_periodos,
               count(*) AS n
        FROM loaded WHERE {_HAS_PERSON_KEY} GROUP BY num_hogar, num_persona
    )""",
    """
    SELECT patron, n_periodos, count(*) AS n_personas, sum(n)::BIGINT AS n_registros
    FROM persons GROUP BY ALL""",
)

PANEL_TRANSITIONS = build_query(
    LOADED,
    f"""
    row_states AS (
        SELECT {KEY},
               CASE WHEN ocupado = 1 AND categoria_ocupacional GLOB '[1-4]' THEN 'asalariado'
                    WHEN ocupado = 1 THEN 'otro_ocupado' ELSE 'no_ocupado' END AS state
        FROM loaded WHERE {_HAS_PERSON_KEY}
    ),
    states AS (
        SELECT {KEY}, if(count(DISTINCT state) = 1, min(state), 'ambiguo') AS state
        FROM row_states GROUP BY {KEY}
    ),
    pairs AS (
        SELECT periodo_archivo AS periodo_desde, siguiente AS periodo_hasta
        FROM calendar WHERE siguiente IS NOT NULL
    ),
    flows AS (
        SELECT periodo_desde, periodo_hasta, coalesce(a.state, 'ausente') AS estado_desde,
               coalesce(b.state, 'ausente') AS estado_hasta, count(*) AS n_personas
        FROM (FROM states JOIN pairs ON periodo_archivo = periodo_desde) a
        FULL JOIN (FROM states JOIN pairs ON periodo_archivo = periodo_hasta) b
            USING (periodo_desde, periodo_hasta, num_hogar, num_persona)
        GROUP BY ALL
    )""",
    """
    SELECT *, 100 * n_personas / sum(n_personas) OVER (PARTITION BY periodo_desde, estado_desde)
                  AS pct
    FROM flows""",
)

PANEL_SALARY_CHANGE = build_query(
    POPULATION_CTES,
    f"""
    salaries AS (
        SELECT {KEY}, min(salario_mensual) AS pay
        FROM earners GROUP BY ALL HAVING count(DISTINCT salario_mensual) = 1
    )""",
    f"""
    SELECT a.periodo_archivo AS periodo_desde, siguiente AS periodo_hasta, count(*) AS n,
           count(*) FILTER (b.pay > a.pay) AS n_sube, count(*) FILTER (b.pay = a.pay) AS n_igual,
           count(*) FILTER (b.pay < a.pay) AS n_baja, avg(b.pay - a.pay) AS cambio_medio,
           {nearest_rank_percentile("b.pay / a.pay", 25)} AS razon_p25,
           {nearest_rank_percentile("b.pay / a.pay", 50)} AS razon_mediana,
           {nearest_rank_percentile("b.pay / a.pay", 75)} AS razon_p75
    FROM salaries a
    JOIN calendar USING (periodo_archivo)
    JOIN salaries b ON b.periodo_archivo = siguiente AND b.num_hogar = a.num_hogar
                   AND b.num_persona = a.num_persona
    GROUP BY 1, 2""",
)
