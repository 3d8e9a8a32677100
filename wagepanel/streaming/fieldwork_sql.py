"""DuckDB batch queries that define the expected results of the ``fieldwork`` monitors."""

from wagepanel.plans.common_sql import (
    RESPONSE_COLUMNS,
    POPULATION_CTES,
    SCORING_CTES,
    build_query,
)

WATERFALL_BY_AREA = build_query(
    POPULATION_CTES,
    """
    SELECT dominio, orden, paso, count(*) FILTER (failed[1] = orden) AS registros_excluidos,
           count(*) FILTER (failed = [] OR failed[1] > orden) AS registros_restantes
    FROM judged, rules WHERE periodo_archivo = '2026T1' GROUP BY ALL""",
)

FLAGGED_KEYS = build_query(
    POPULATION_CTES,
    f"""
    SELECT num_hogar, num_persona, count(*) AS n_filas,
           count(DISTINCT ({RESPONSE_COLUMNS})) > 1 AS en_conflicto,
           make_timestamp(epoch_us(min(fecha_entrevista))) AS primera,
           make_timestamp(epoch_us(max(fecha_entrevista))) AS ultima
    FROM harmonised WHERE periodo_archivo = '2026T1' GROUP BY 1, 2 HAVING n_filas > 1""",
)

DAILY_ERRORS = build_query(
    SCORING_CTES,
    """
    SELECT modelo, make_timestamp(epoch_us(fecha_entrevista))::DATE AS dia, count(*) AS n,
           avg(abs(residuo)) AS mae, sqrt(avg(residuo ** 2)) AS rmse, avg(residuo) AS error_medio
    FROM scored WHERE fecha_entrevista IS NOT NULL GROUP BY ALL""",
)
