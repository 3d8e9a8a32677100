"""DuckDB reference queries for the ``exploration`` jobs that have exact results."""

from wagepanel.plans.common_sql import (
    KEY,
    POPULATION_CTES,
    nearest_rank_percentile,
    build_query,
)

_MEASURES_CTE = """
    measures (i, variable) AS (
        VALUES (1, 'salario_mensual'), (2, 'edad'), (3, 'antiguedad'), (4, 'horas_semanales')
    ),
    vectors AS (SELECT [salario_mensual, edad, antiguedad, horas_semanales] AS v FROM training)"""

NUMERIC_SUMMARY = build_query(
    POPULATION_CTES,
    _MEASURES_CTE,
    f"""
    SELECT variable, count(v) AS n, avg(v[i]) AS media, {nearest_rank_percentile("v[i]", 50)} AS mediana,
           stddev_samp(v[i]) AS std, min(v[i]) AS minimo, max(v[i]) AS maximo,
           {nearest_rank_percentile("v[i]", 25)} AS p25, {nearest_rank_percentile("v[i]", 75)} AS p75, {nearest_rank_percentile("v[i]", 95)} AS p95
    FROM measures LEFT JOIN vectors ON true GROUP BY variable""",
)

CORRELATION_MATRIX = build_query(
    POPULATION_CTES,
    _MEASURES_CTE,
    """
    SELECT x.variable AS variable_x, y.variable AS variable_y, count(v) AS n,
           CASE WHEN min(v[x.i]) < max(v[x.i]) AND min(v[y.i]) < max(v[y.i])
                THEN corr(v[x.i], v[y.i]) END AS r
    FROM measures x, measures y LEFT JOIN vectors ON true GROUP BY 1, 2""",
)

CATEGORY_DISTRIBUTION = build_query(
    POPULATION_CTES,
    """
    SELECT variable, codigo, count(*) AS n, 100 * n / (SELECT count(*) FROM training) AS pct,
           (row_number() OVER (PARTITION BY variable ORDER BY n DESC, codigo))::INTEGER AS posicion
    FROM (UNPIVOT training ON nivel_educativo, categoria_ocupacional, dominio
          INTO NAME variable VALUE codigo)
    GROUP BY variable, codigo""",
)

MEAN_MEDIAN_GAP = build_query(
    POPULATION_CTES,
    f"""
    SELECT coalesce(dominio, 'total') AS dominio, count(*) AS n, avg(salario_mensual) AS media,
           {nearest_rank_percentile("salario_mensual", 50)} AS mediana, media - mediana AS brecha,
           100 * brecha / mediana AS pct_brecha
    FROM training GROUP BY ROLLUP (training.dominio) HAVING n > 0""",
)

# Exact quartiles. The job's quantile sketches match them for groups of up to 8,192 rows.
SALARY_QUANTILE_TABLE = build_query(
    POPULATION_CTES,
    f"""
    cells AS (
        SELECT periodo_archivo, dominio, nivel_educativo, categoria_ocupacional, count(*) AS n,
               avg(salario_mensual) AS media, {nearest_rank_percentile("salario_mensual", 25)} AS p25,
               {nearest_rank_percentile("salario_mensual", 50)} AS mediana, {nearest_rank_percentile("salario_mensual", 75)} AS p75
        FROM training GROUP BY CUBE (1, 2, 3, 4) HAVING n > 0
    )""",
    """
    SELECT coalesce(COLUMNS(* EXCLUDE (n, media, p25, mediana, p75)), 'total'),
           n, media, p25, mediana, p75
    FROM cells""",
)

WEIGHTED_SALARY_ESTIMATES = build_query(
    POPULATION_CTES,
    """
    weighted AS (
        SELECT periodo_archivo, unnest([dominio, 'total']) AS dominio, salario_mensual, factor,
               factor::DECIMAL(30, 9) AS weight
        FROM earners WHERE isfinite(factor) AND factor > 0
    ),
    ranked AS (
        SELECT *, 2 * sum(weight) OVER (cell ORDER BY salario_mensual) >= sum(weight) OVER cell
                      AS past_half
        FROM weighted WINDOW cell AS (PARTITION BY periodo_archivo, dominio)
    )""",
    """
    SELECT periodo_archivo, dominio, count(*) AS n, sum(factor) AS poblacion,
           avg(salario_mensual) AS media,
           sum(factor * salario_mensual) / sum(factor) AS media_ponderada,
           min(salario_mensual) FILTER (past_half) AS mediana_ponderada
    FROM ranked GROUP BY ALL""",
)

SALARY_HISTOGRAM = build_query(
    POPULATION_CTES,
    """
    points AS (
        SELECT unnest(['lineal', 'log']) AS escala,
               unnest([salario_mensual, log10(salario_mensual)]) AS x
        FROM training
    ),
    ranges AS (SELECT escala, min(x) AS lo, max(x) AS hi FROM points GROUP BY ALL),
    placed AS (
        SELECT escala, x, if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo)), 49)) AS tramo
        FROM points JOIN ranges USING (escala)
    ),
    bins AS (
        SELECT escala, i::INTEGER AS tramo, lo + (hi - lo) * i / 50 AS a,
               lo + (hi - lo) * (i + 1) / 50 AS b
        FROM ranges, range(50) AS steps (i)
    )""",
    """
    SELECT escala, bins.tramo, if(escala = 'log', 10 ** a, a) AS desde,
           if(escala = 'log', 10 ** b, b) AS hasta, count(x) AS n
    FROM bins LEFT JOIN placed USING (escala, tramo) GROUP BY ALL""",
)

WAVE_DRIFT = build_query(
    POPULATION_CTES,
    """
    sizes AS (
        SELECT (SELECT count(*) FROM training) AS n_2025, (SELECT count(*) FROM test) AS n_2026
    ),
    signed AS (
        SELECT earners.*, if(anio_archivo = 2025, n_2026, -n_2025) AS mass FROM earners, sizes
    ),
    numeric_gaps AS (
        SELECT variable, sum(mass) OVER (PARTITION BY variable ORDER BY x) AS gap
        FROM (UNPIVOT signed ON salario_mensual, edad, antiguedad, horas_semanales
              INTO NAME variable VALUE x)
    ),
    code_gaps AS (
        SELECT variable, sum(mass) AS gap
        FROM (UNPIVOT signed ON nivel_educativo, categoria_ocupacional, dominio
              INTO NAME variable VALUE x)
        GROUP BY variable, x
    ),
    gaps AS (
        SELECT variable, max(abs(gap)) AS gap FROM numeric_gaps GROUP BY ALL
        UNION ALL
        SELECT variable, sum(abs(gap)) / 2 FROM code_gaps GROUP BY ALL
    )""",
    """
    SELECT variable, n_2025, n_2026, gap / nullif(n_2025 * n_2026, 0) AS distancia
    FROM unnest(['salario_mensual', 'edad', 'antiguedad', 'horas_semanales', 'nivel_educativo',
                 'categoria_ocupacional', 'dominio']) AS variables (variable)
    LEFT JOIN gaps USING (variable), sizes""",
)

TOP_SALARIES = build_query(
    POPULATION_CTES,
    """
    SELECT periodo_archivo,
           (row_number() OVER (
               PARTITION BY periodo_archivo
               ORDER BY salario_mensual DESC, num_hogar NULLS LAST, num_persona NULLS LAST, edad,
                        antiguedad, horas_semanales, nivel_educativo, categoria_ocupacional, dominio
           ))::INTEGER AS posicion,
           num_hogar, num_persona, salario_mensual, edad, antiguedad, horas_semanales,
           nivel_educativo, categoria_ocupacional, dominio
    FROM earners QUALIFY posicion <= 20""",
)

_LABEL_EXPRS = ", ".join(
    f"""coalesce((SELECT etiqueta FROM code_labels WHERE campo = '{name}' AND codigo = {name}),
                 'DESCONOCIDO') AS {name}_etiqueta"""
    for name in ("nivel_educativo", "categoria_ocupacional", "dominio")
)

LABELLED_RECORDS = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, salario_mensual, nivel_educativo, categoria_ocupacional, dominio, {_LABEL_EXPRS}
    FROM earners""",
)
