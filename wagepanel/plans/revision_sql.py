"""DuckDB SQL reference query for the revision job."""

from wagepanel.plans.common_sql import ELIGIBILITY_CTES, POPULATION_CTES, build_query
from wagepanel.plans.ingest_sql import MERGED_WAVES

_EARNERS_BEFORE_MERGE = build_query(POPULATION_CTES, " FROM earners")
_EARNERS_AFTER_MERGE = build_query(
    f" loaded AS ({MERGED_WAVES})", ELIGIBILITY_CTES, " FROM earners"
)

REVISED_FIGURES = f"""
    SELECT periodo_archivo, coalesce(dominio, 'total') AS dominio,
           count(*) FILTER (accion IS NULL) AS n_antes,
           count(accion) AS n_despues,
           count(*) FILTER (accion = 'inserted') AS n_insertados,
           count(*) FILTER (accion = 'updated') AS n_actualizados,
           avg(salario_mensual) FILTER (accion IS NULL) AS media_antes,
           avg(salario_mensual) FILTER (accion IS NOT NULL) AS media_despues,
           quantile_disc(salario_mensual, 0.5) FILTER (accion IS NULL) AS mediana_antes,
           quantile_disc(salario_mensual, 0.5) FILTER (accion IS NOT NULL) AS mediana_despues
    FROM (({_EARNERS_BEFORE_MERGE}) UNION ALL BY NAME ({_EARNERS_AFTER_MERGE}))
    GROUP BY periodo_archivo, ROLLUP (dominio)"""
