"""DuckDB SQL reference queries for the jobs in ``ingest``."""

from wagepanel.plans.common_sql import (
    RESPONSE_COLUMNS,
    FILE_VALIDATION_CTES,
    DELIVERY_CTES,
    KEY,
    LINEAGE,
    LOADED,
    POPULATION_CTES,
    select_per_wave,
    build_query,
)

_WAVE_LINEAGE = "'wave_' || lower(periodo_archivo) AS archivo_origen, p.anio_archivo, trimestre_calendario"

LOADED_WAVES = build_query(
    LOADED,
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, {_WAVE_LINEAGE}
    FROM loaded JOIN wave_periods p USING (periodo_archivo)""",
)

RECORDS_PER_WAVE = select_per_wave("count(*) AS n")

HARMONISED_RECORDS = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, antiguedad FROM harmonised""",
)

PREPARED_POPULATION = build_query(
    POPULATION_CTES,
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, antiguedad, {_WAVE_LINEAGE}
    FROM earners JOIN wave_periods p USING (periodo_archivo)""",
)

STORE_TOTALS = build_query(
    POPULATION_CTES,
    """
    SELECT periodo_archivo, count(*) AS n,
           count(DISTINCT (num_hogar, num_persona))
               FILTER (num_hogar IS NOT NULL AND num_persona IS NOT NULL) AS n_personas,
           sum(salario_mensual) AS suma_salario
    FROM earners GROUP BY ALL""",
)

FILE_VALIDATION_RESULTS = build_query(
    FILE_VALIDATION_CTES,
    """
    SELECT file_id, archivo_origen, estado, columnas_ausentes FROM checked_files""",
)

UNKNOWN_PERIODS = """
    SELECT periodo_archivo, count(DISTINCT file_id) AS n_archivos, count(line_no) AS n_lineas,
           make_timestamp(epoch_us(min(recibido))) AS primero,
           make_timestamp(epoch_us(max(recibido))) AS ultimo
    FROM delivery_files
    ANTI JOIN wave_periods USING (periodo_archivo)
    LEFT JOIN (SELECT DISTINCT file_id, line_no FROM delivery_lines) USING (file_id)
    GROUP BY ALL"""

DELIVERED_ROWS = build_query(
    DELIVERY_CTES,
    f"""
    SELECT file_id, line_no, {KEY}, {RESPONSE_COLUMNS}, {LINEAGE} FROM delivered""",
)

DELIVERY_OUTCOMES = build_query(
    DELIVERY_CTES,
    """
    SELECT periodo_archivo,
           CASE WHEN estado IS NULL THEN 'unlisted_file' WHEN estado <> 'accepted' THEN estado
                WHEN cells IS NULL THEN 'malformed_line' ELSE 'loaded' END AS resultado,
           count(DISTINCT file_id) AS n_archivos, count(*) AS n_lineas
    FROM parsed_lines GROUP BY ALL""",
)

MERGED_WAVES = build_query(
    LOADED,
    DELIVERY_CTES,
    f"""
    changes AS (
        SELECT *, CASE coalesce(n, 0) WHEN 0 THEN 'inserted' WHEN 1 THEN 'updated' END AS accion
        FROM latest LEFT JOIN (SELECT {KEY}, count(*) AS n FROM loaded GROUP BY ALL) USING ({KEY})
        WHERE accion IS NOT NULL
    )""",
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, accion, file_id, line_no FROM changes
    UNION ALL
    SELECT {KEY}, {RESPONSE_COLUMNS}, 'kept', NULL, NULL FROM loaded ANTI JOIN changes USING ({KEY})""",
)
