"""DuckDB reference queries for the ``features`` jobs that have exact results."""

from wagepanel.plans.common_sql import KEY, POPULATION_CTES, build_query

_CODE_COLUMNS = ("nivel_educativo", "categoria_ocupacional", "dominio")

_Z_SCORE_EXPRS = ", ".join(
    f"""if(min({name}) OVER () < max({name}) OVER (),
           ({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER (), 0) AS z_{name}"""
    for name in ("edad", "antiguedad", "horas_semanales", "salario_mensual")
)

STANDARDISED_FEATURES = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, edad, antiguedad, horas_semanales, salario_mensual, {_Z_SCORE_EXPRS} FROM training""",
)

_FREQUENCIES_CTE = """
    frequencies AS (
        SELECT variable, codigo, count(*) FILTER (anio_archivo = 2025) AS n_2025,
               count(*) FILTER (anio_archivo = 2026) AS n_2026
        FROM (UNPIVOT earners ON nivel_educativo, categoria_ocupacional, dominio
              INTO NAME variable VALUE codigo)
        GROUP BY ALL
    )"""

CATEGORY_INDEX = build_query(
    POPULATION_CTES,
    _FREQUENCIES_CTE,
    """
    SELECT variable, codigo,
           if(n_2025 > 0,
              row_number() OVER (PARTITION BY variable ORDER BY n_2025 DESC, codigo) - 1,
              count(nullif(n_2025, 0)) OVER (PARTITION BY variable))::INTEGER AS indice,
           n_2025, n_2026
    FROM frequencies""",
)

_LEVEL_EXPRS = ", ".join(
    f"""coalesce(list(codigo ORDER BY n_2025 DESC, codigo) FILTER (variable = '{name}'), [])
        AS {name}_levels"""
    for name in _CODE_COLUMNS
)
_INDEX_EXPRS = ", ".join(
    f"coalesce(list_position({name}_levels, {name}) - 1, len({name}_levels))::INTEGER AS {name}_idx"
    for name in _CODE_COLUMNS
)
_ONE_HOT_EXPR = " || ".join(
    f"[(code = {name})::DOUBLE FOR code IN {name}_levels]" for name in _CODE_COLUMNS
)

ENCODED_FEATURES = build_query(
    POPULATION_CTES,
    _FREQUENCIES_CTE,
    f"""
    levels AS (SELECT {_LEVEL_EXPRS} FROM frequencies WHERE n_2025 > 0)""",
    f"""
    SELECT {KEY}, salario_mensual, {_INDEX_EXPRS},
           [edad, antiguedad, horas_semanales] || {_ONE_HOT_EXPR} AS features
    FROM test, levels""",
)

TEMPORAL_SPLIT = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, salario_mensual, if(uso = 'test', 'test', 'train') AS lado,
           num_hogar IS NOT NULL AND num_persona IS NOT NULL
               AND count(DISTINCT lado) OVER (PARTITION BY num_hogar, num_persona) = 2 AS en_ambos
    FROM earners JOIN wave_periods USING (periodo_archivo)""",
)
