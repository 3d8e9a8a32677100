"""DuckDB SQL reference queries for the jobs in ``segmentation`` that apply stored segments."""

from wagepanel.plans.common_sql import (
    SEGMENT_ASSIGNMENT_CTES,
    KEY,
    POPULATION_CTES,
    nearest_rank_percentile,
    build_query,
)

SEGMENT_ASSIGNMENTS = build_query(
    POPULATION_CTES,
    SEGMENT_ASSIGNMENT_CTES,
    f"""
    SELECT {KEY}, edad, antiguedad, horas_semanales, segmento, distancia
    FROM earners
    LEFT JOIN (FROM nearest WHERE esquema = 'k3') USING (edad, antiguedad, horas_semanales)""",
)

SEGMENT_PROFILE = build_query(
    POPULATION_CTES,
    SEGMENT_ASSIGNMENT_CTES,
    f"""
    SELECT esquema, segmento, count(*) AS n, 100 * n / (SELECT count(*) FROM training) AS pct,
           avg(edad) AS avg_edad, avg(antiguedad) AS avg_antiguedad,
           avg(horas_semanales) AS avg_horas_semanales, avg(salario_mensual) AS avg_salario_mensual,
           {nearest_rank_percentile("salario_mensual", 50)} AS mediana_salario
    FROM assigned WHERE anio_archivo = 2025 GROUP BY esquema, segmento""",
)
