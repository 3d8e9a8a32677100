"""DuckDB SQL for the baseline metrics, the only ``training`` result with a closed form."""

from wagepanel.plans.common_sql import (
    POPULATION_CTES,
    nearest_rank_percentile,
    build_query,
)

BASELINE_ERRORS = build_query(
    POPULATION_CTES,
    f"""
    constants AS (
        SELECT unnest(['media', 'mediana']) AS modelo,
               unnest([avg(salario_mensual), {nearest_rank_percentile("salario_mensual", 50)}]) AS prediction,
               count(*) AS n_train
        FROM training
    )""",
    """
    SELECT modelo, prediction, n_train, count(salario_mensual) AS n_test,
           avg(abs(salario_mensual - prediction)) AS mae,
           sqrt(avg((salario_mensual - prediction) ** 2)) AS rmse,
           CASE WHEN min(salario_mensual) < max(salario_mensual)
                THEN 1 - rmse ** 2 / var_pop(salario_mensual) END AS r2
    FROM constants LEFT JOIN test ON true GROUP BY modelo, prediction, n_train""",
)
