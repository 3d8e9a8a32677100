"""DuckDB reference queries for the ``diagnostics`` jobs that have exact results."""

from wagepanel.plans.common_sql import (
    SEGMENT_ASSIGNMENT_CTES,
    KEY,
    SCORING_CTES,
    nearest_rank_percentile,
    build_query,
)

RESIDUALS = build_query(
    SCORING_CTES,
    f"""
    SELECT modelo, {KEY}, salario_mensual, prediction, residuo FROM scored""",
)

REGRESSION_METRICS = build_query(
    SCORING_CTES,
    """
    SELECT modelo, count(*) AS n, avg(abs(residuo)) AS mae, sqrt(avg(residuo ** 2)) AS rmse,
           CASE WHEN min(salario_mensual) < max(salario_mensual)
                THEN 1 - rmse ** 2 / var_pop(salario_mensual) END AS r2,
           row_number() OVER (ORDER BY rmse::FLOAT, modelo) = 1 AS is_best
    FROM scored GROUP BY modelo""",
)

ERROR_BY_GROUP = build_query(
    SCORING_CTES,
    """
    SELECT modelo, dimension, grupo, count(*) AS n, avg(abs(residuo)) AS mae,
           avg(residuo) AS error_medio,
           (row_number() OVER (PARTITION BY modelo, dimension ORDER BY n DESC, grupo))::INTEGER
               AS posicion
    FROM (UNPIVOT scored ON nivel_educativo, dominio INTO NAME dimension VALUE grupo)
    GROUP BY modelo, dimension, grupo""",
)

_BAND_PERCENTILES = (25, 50, 75, 90, 95, 99)

ERROR_BY_SALARY_BAND = build_query(
    SCORING_CTES,
    f"""
    cuts AS (
        SELECT unnest({list(_BAND_PERCENTILES)}) AS p,
               unnest([{", ".join(nearest_rank_percentile("salario_mensual", p) for p in _BAND_PERCENTILES)}]) AS cut
        FROM test
    ),
    banded AS (
        SELECT *, (SELECT coalesce(max(p), 0) FROM cuts WHERE cut <= salario_mensual) AS banda
        FROM scored
    )""",
    """
    SELECT modelo, banda, min(salario_mensual) AS salario_desde, count(*) AS n,
           avg(abs(residuo)) AS mae, avg(residuo) AS error_medio,
           100 * count(*) FILTER (residuo > 0) / n AS pct_subestimados
    FROM banded GROUP BY modelo, banda""",
)

ERROR_BY_SEGMENT = build_query(
    SCORING_CTES,
    SEGMENT_ASSIGNMENT_CTES,
    """
    SELECT modelo, segmento, count(*) AS n, avg(salario_mensual) AS salario_medio,
           avg(abs(residuo)) AS mae, avg(residuo) AS error_medio
    FROM scored JOIN nearest USING (edad, antiguedad, horas_semanales)
    WHERE esquema = 'k3' GROUP BY ALL""",
)

ACTUAL_VS_PREDICTED_BINS = build_query(
    SCORING_CTES,
    """
    limits AS (
        SELECT modelo, least(min(salario_mensual), min(prediction)) AS limite_min,
               greatest(max(salario_mensual), max(prediction)) AS limite_max
        FROM scored GROUP BY modelo
    )""",
    """
    SELECT modelo, 500 * floor(salario_mensual / 500) AS real_desde,
           500 * floor(prediction / 500) AS predicho_desde, count(*) AS n, limite_min, limite_max
    FROM scored JOIN limits USING (modelo) GROUP BY ALL""",
)

RESIDUAL_BINS = build_query(
    SCORING_CTES,
    f"""
    SELECT modelo, 500 * floor(prediction / 500) AS predicho_desde, count(*) AS n,
           avg(residuo) AS error_medio, {nearest_rank_percentile("residuo", 10)} AS p10,
           {nearest_rank_percentile("residuo", 90)} AS p90
    FROM scored GROUP BY 1, 2""",
)
