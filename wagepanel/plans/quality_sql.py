"""DuckDB SQL reference queries for the jobs in ``quality``."""

from wagepanel.plans.common_sql import (
    RESPONSE_COLUMNS,
    KEY,
    LOADED,
    POPULATION_CTES,
    number,
    select_per_wave,
    build_query,
)

_NUMERIC_COLUMNS = "num_hogar num_persona p05d01 p02a03 p05c07a p05c07b p05h01a ocupados factor anio trimestre"

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(RESPONSE_COLUMNS.split(", "))
)

_DUPLICATE_KEYS_CTE = f"""
    repeated AS (
        SELECT anio_archivo, {KEY}, count(*) AS n_filas, count(DISTINCT ({RESPONSE_COLUMNS})) AS n_versiones,
               [{_CONFLICTING_COLUMN_EXPRS}] AS disputed
        FROM harmonised GROUP BY anio_archivo, {KEY} HAVING n_filas > 1
    )"""

PERIOD_AUDIT = build_query(
    LOADED,
    """
    counts AS (SELECT periodo_archivo, anio, trimestre, count(*) AS n FROM loaded GROUP BY ALL)""",
    """
    SELECT periodo_archivo, anio, trimestre, anio_archivo, trimestre_calendario, n,
           (sum(n) OVER (PARTITION BY periodo_archivo))::BIGINT AS n_periodo,
           100 * n / n_periodo AS pct, (anio = anio_archivo) IS TRUE AS anio_coincide
    FROM counts JOIN wave_periods USING (periodo_archivo)""",
)

NUMERIC_COERCION_AUDIT = " UNION ALL ".join(
    select_per_wave(f"""
        '{name}' AS columna, count(*) - count({name}) AS n_nulos,
        count({name}) - count({number(name)}) AS n_ilegibles,
        count(*) FILTER (isinf({number(name)})) AS n_infinitos,
        count(*) FILTER (isfinite({number(name)})) AS n_finitos,
        min({number(name)}) FILTER (isfinite({number(name)})) AS minimo,
        max({number(name)}) FILTER (isfinite({number(name)})) AS maximo""")
    for name in _NUMERIC_COLUMNS.split()
)

CODE_HARMONISATION_AUDIT = build_query(
    LOADED,
    """
    codes (periodo_archivo, variable, codigo, listed) AS (
        SELECT periodo_archivo, 'nivel_educativo', nivel_educativo, '[0-7]' FROM loaded
        UNION ALL
        SELECT periodo_archivo, 'categoria_ocupacional', categoria_ocupacional, '*' FROM loaded
        UNION ALL
        SELECT periodo_archivo, 'dominio', dominio, '[1-3]' FROM loaded
    )""",
    """
    SELECT periodo_archivo, variable, codigo,
           if(codigo GLOB listed, codigo, 'DESCONOCIDO') AS codigo_final, count(*) AS n
    FROM codes GROUP BY ALL""",
)

MISSINGNESS_REPORT = build_query(
    LOADED,
    """
    present AS (
        SELECT anio_archivo, count(periodo_archivo) AS n_total,
               count(nullif(antiguedad_anios_raw + antiguedad_meses_raw / 12, 'nan'::DOUBLE))
                   AS antiguedad,
               count(COLUMNS(['edad', 'horas_semanales', 'nivel_educativo', 'categoria_ocupacional',
                              'dominio', 'salario_mensual']))
        FROM years LEFT JOIN loaded USING (anio_archivo) GROUP BY anio_archivo
    )""",
    """
    SELECT anio_archivo, variable, n_total, n_total - n AS n_faltantes,
           round_even(10000 * n_faltantes / nullif(n_total, 0), 0) / 100 AS pct_faltantes
    FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (anio_archivo, n_total))
          INTO NAME variable VALUE n)""",
)

MISSINGNESS_BY_CAUSE = build_query(
    LOADED,
    """
    questions (i, variable) AS (
        VALUES (1, 'categoria_ocupacional'), (2, 'antiguedad_anios_raw'),
               (3, 'antiguedad_meses_raw'), (4, 'horas_semanales'), (5, 'salario_mensual')
    ),
    cells AS (
        SELECT periodo_archivo, i,
               (ocupado = 1 AND (i < 5 OR categoria_ocupacional GLOB '[1-4]')) IS TRUE AS asked,
               [categoria_ocupacional IS NULL, antiguedad_anios_raw IS NULL,
                antiguedad_meses_raw IS NULL, horas_semanales IS NULL,
                salario_mensual IS NULL][i] AS missing
        FROM loaded, questions
    )""",
    """
    SELECT periodo_archivo, variable,
           count(*) FILTER (asked AND NOT missing) AS n_respondidos,
           count(*) FILTER (asked AND missing) AS n_sin_respuesta,
           count(*) FILTER (NOT asked AND missing) AS n_por_diseno,
           count(*) FILTER (NOT asked AND NOT missing) AS n_inesperados,
           100 * n_sin_respuesta / nullif(count(*) FILTER (asked), 0) AS pct_sin_respuesta
    FROM (FROM calendar, questions) LEFT JOIN cells USING (periodo_archivo, i)
    GROUP BY periodo_archivo, variable""",
)

COMPLETE_CASES = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, salario_mensual, edad, antiguedad, horas_semanales
    FROM harmonised
    WHERE anio_archivo = 2025 AND salario_mensual IS NOT NULL AND edad IS NOT NULL
      AND antiguedad IS NOT NULL AND horas_semanales IS NOT NULL""",
)

KEY_UNIQUENESS = build_query(
    POPULATION_CTES,
    _DUPLICATE_KEYS_CTE,
    """
    SELECT anio_archivo, count(n_filas) AS n_llaves_duplicadas,
           coalesce(sum(n_filas), 0)::BIGINT AS n_filas_involucradas,
           coalesce(sum(n_filas - n_versiones), 0)::BIGINT AS n_duplicados_exactos,
           coalesce(sum(n_versiones - 1), 0)::BIGINT AS n_conflictivos
    FROM years LEFT JOIN repeated USING (anio_archivo) GROUP BY ALL""",
)

DUPLICATE_KEYS = build_query(
    POPULATION_CTES,
    _DUPLICATE_KEYS_CTE,
    f"""
    SELECT {KEY}, n_filas, n_versiones,
           [name FOR name IN disputed IF name IS NOT NULL] AS variables_en_conflicto
    FROM repeated""",
)

DUPLICATE_RECORDS = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, count(*) OVER same_key AS n_filas,
           count(DISTINCT ({RESPONSE_COLUMNS})) OVER same_key > 1 AS en_conflicto
    FROM harmonised WINDOW same_key AS (PARTITION BY {KEY}) QUALIFY n_filas > 1""",
)

DISTINCT_RECORDS = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, antiguedad, count(*) AS n_copias FROM harmonised GROUP BY ALL""",
)

EXCLUSION_WATERFALL = build_query(
    POPULATION_CTES,
    """
    SELECT anio_archivo, orden, paso, count(*) FILTER (failed[1] = orden) AS registros_excluidos,
           count(*) FILTER (failed = [] OR failed[1] > orden) AS registros_restantes,
           count(failed) AS n_inicial
    FROM years LEFT JOIN judged USING (anio_archivo), rules GROUP BY ALL""",
)

EXCLUDED_RECORDS = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, ocupado, categoria_ocupacional, salario_mensual, edad, antiguedad_anios_raw,
           antiguedad_meses_raw, horas_semanales, paso, failed AS reglas_incumplidas
    FROM judged JOIN rules ON orden = failed[1]""",
)

RETENTION_BY_WAVE = build_query(
    POPULATION_CTES,
    """
    SELECT periodo_archivo, count(failed) AS n_inicial, count(*) FILTER (ocupado = 1) AS n_ocupados,
           count(*) FILTER (ocupado = 1 AND categoria_ocupacional GLOB '[1-4]') AS n_asalariados,
           count(*) FILTER (failed = []) AS n_final,
           100 * n_final / nullif(n_inicial, 0) AS pct_retenido,
           100 * n_final / nullif(n_asalariados, 0) AS pct_asalariados_validos
    FROM calendar LEFT JOIN judged USING (periodo_archivo) GROUP BY periodo_archivo""",
)
