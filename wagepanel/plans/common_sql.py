"""Codebook rules in DuckDB SQL: the CTEs shared by all ``*_sql`` modules.

This reference implementation shares no code with the Spark jobs, so the two can be cross-checked.
The input tables must be registered as views with matching names.
"""

WAVES = ("2025T1", "2025T2", "2025T3", "2025T4", "2026T1")

KEY = "periodo_archivo, num_hogar, num_persona"
RESPONSE_COLUMNS = (
    "salario_mensual, edad, antiguedad_anios_raw, antiguedad_meses_raw, horas_semanales, "
    "nivel_educativo, categoria_ocupacional, dominio, ocupado, factor, anio, trimestre"
)
LINEAGE = "archivo_origen, anio_archivo, trimestre_calendario"


def build_query(*parts: str) -> str:
    """Build a ``WITH`` statement from CTE definitions followed by the final query."""
    *ctes, query = parts
    return "WITH " + ",".join(ctes) + query


def select_per_wave(select_list: str) -> str:
    """Build a ``UNION ALL`` of ``select_list`` over the raw waves, adding each wave's period."""
    return " UNION ALL ".join(
        f"SELECT '{wave}' AS periodo_archivo, {select_list} FROM wave_{wave.lower()}"
        for wave in WAVES
    )


def number(column: str) -> str:
    """Return SQL that parses a raw column as a double, with NULL for invalid values and NaN."""
    decimal_pattern = r"[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*"
    is_parseable = f"typeof({column}) <> 'VARCHAR' OR regexp_full_match({column}::VARCHAR, '{decimal_pattern}')"
    # Parquet statistics exclude NaN, so DuckDB may incorrectly optimise isnan() away.
    is_not_nan = f"{column}::VARCHAR NOT LIKE '%nan'"
    return f"CASE WHEN ({is_parseable}) AND {is_not_nan} THEN try_cast({column} AS DOUBLE) END"


def nearest_rank_percentile(expr: str, percentile: int) -> str:
    """Return a SQL aggregate for the value at ascending rank ``ceil(percentile * n / 100)``."""
    return f"list_sort(list({expr}))[(count({expr}) * {percentile} + 99) // 100]"


def _parse_integer(column: str, sql_type: str) -> str:
    digits = rf"regexp_extract({column}::VARCHAR, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1)"
    return (
        f"CASE WHEN {digits} <> '' THEN try_cast({digits} AS {sql_type})"
        f" ELSE try_cast(trunc({number(column)}) AS {sql_type}) END"
    )


def _clean_code(column: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    trimmed = (
        f"regexp_replace({column}::VARCHAR, '^{whitespace}|{whitespace}$', '', 'g')"
    )
    return rf"nullif(nullif(nullif(regexp_replace({trimmed}, '\.0$', ''), ''), 'nan'), 'None')"


_TYPED_COLUMNS = f"""
    {_parse_integer("num_hogar", "BIGINT")} AS num_hogar,
    {_parse_integer("num_persona", "BIGINT")} AS num_persona,
    {number("p05d01")} AS salario_mensual,
    {number("p02a03")} AS edad,
    {number("p05c07a")} AS antiguedad_anios_raw,
    {number("p05c07b")} AS antiguedad_meses_raw,
    {number("p05h01a")} AS horas_semanales,
    {_clean_code("p03a03a")} AS nivel_educativo,
    {_clean_code("p05c16")} AS categoria_ocupacional,
    {_clean_code("dominio")} AS dominio,
    {_parse_integer("ocupados", "INTEGER")} AS ocupado,
    {number("factor")} AS factor,
    {_parse_integer("anio", "INTEGER")} AS anio,
    {_parse_integer("trimestre", "INTEGER")} AS trimestre"""

CALENDAR_CTE = f"""
calendar AS (
    SELECT periodo_archivo, periodo_archivo[:4]::INTEGER AS anio_archivo,
           lead(periodo_archivo) OVER (ORDER BY periodo_archivo) AS siguiente
    FROM unnest({list(WAVES)}) AS waves (periodo_archivo)
),
years AS (SELECT DISTINCT anio_archivo FROM calendar)"""

LOADED = f"""{CALENDAR_CTE},
loaded AS (
    SELECT *, periodo_archivo[:4]::INTEGER AS anio_archivo
    FROM ({select_per_wave(_TYPED_COLUMNS + ", fecha_entrevista")})
)"""

# These CTEs require a "loaded" table, built from either the raw waves or the deliveries.
ELIGIBILITY_CTES = """
rules (orden, paso) AS (
    VALUES (1, 'ocupado_es_1'), (2, 'asalariado_categoria_valida'), (3, 'salario_valido_positivo'),
           (4, 'edad_valida'), (5, 'antiguedad_anios_no_negativa'), (6, 'antiguedad_meses_valido'),
           (7, 'antiguedad_menor_igual_edad'), (8, 'horas_semanales_validas')
),
harmonised AS (
    SELECT * REPLACE (
               if(nivel_educativo GLOB '[0-7]', nivel_educativo, 'DESCONOCIDO') AS nivel_educativo,
               coalesce(categoria_ocupacional, 'DESCONOCIDO') AS categoria_ocupacional,
               if(dominio GLOB '[1-3]', dominio, 'DESCONOCIDO') AS dominio),
           nullif(antiguedad_anios_raw + antiguedad_meses_raw / 12, 'nan'::DOUBLE) AS antiguedad
    FROM loaded
),
verdicts AS (
    SELECT *, [ocupado = 1,
               categoria_ocupacional GLOB '[1-4]',
               isfinite(salario_mensual) AND salario_mensual > 0,
               isfinite(edad) AND edad >= 15,
               antiguedad_anios_raw >= 0,
               antiguedad_meses_raw BETWEEN 0 AND 11
                   AND antiguedad_meses_raw = floor(antiguedad_meses_raw),
               antiguedad <= edad,
               horas_semanales > 0 AND horas_semanales <= 168] AS met
    FROM harmonised
),
judged AS (
    SELECT * EXCLUDE (met), [i::INTEGER FOR i IN range(1, 9) IF met[i] IS NOT TRUE] AS failed
    FROM verdicts
),
earners AS (SELECT * EXCLUDE (failed) FROM judged WHERE failed = [])"""

POPULATION_CTES = f"""{LOADED},{ELIGIBILITY_CTES},
training AS (FROM earners WHERE anio_archivo = 2025),
test AS (FROM earners WHERE anio_archivo = 2026)"""

SCORING_CTES = f"""{POPULATION_CTES},
equations AS (
    SELECT modelo, map(list(termino), list(coeficiente)) AS b FROM wage_equations GROUP BY modelo
),
scored AS (
    SELECT test.*, modelo,
           coalesce(b['intercepto'], 0) + coalesce(b['antiguedad'], 0) * antiguedad
               + coalesce(b['edad'], 0) * edad
               + coalesce(b['horas_semanales'], 0) * horas_semanales
               + coalesce(b['categoria_ocupacional=' || categoria_ocupacional], 0)
               + coalesce(b['dominio=' || dominio], 0)
               + coalesce(b['nivel_educativo=' || nivel_educativo], 0) AS prediction,
           salario_mensual - prediction AS residuo
    FROM test, equations
)"""

# Requires POPULATION_CTES.
SEGMENT_ASSIGNMENT_CTES = """
scales AS (
    SELECT CASE WHEN min(edad) < max(edad) THEN stddev_samp(edad) END AS s1,
           CASE WHEN min(antiguedad) < max(antiguedad) THEN stddev_samp(antiguedad) END AS s2,
           CASE WHEN min(horas_semanales) < max(horas_semanales)
                THEN stddev_samp(horas_semanales) END AS s3
    FROM training
),
nearest AS (
    SELECT p.*, esquema, segmento,
           sqrt(coalesce(((p.edad - c.edad) / s1) ** 2, 0)
                + coalesce(((p.antiguedad - c.antiguedad) / s2) ** 2, 0)
                + coalesce(((p.horas_semanales - c.horas_semanales) / s3) ** 2, 0)) AS distancia
    FROM (SELECT DISTINCT edad, antiguedad, horas_semanales FROM earners) p,
         segment_centres c, scales
    QUALIFY 1 = row_number() OVER (
        PARTITION BY esquema, p.edad, p.antiguedad, p.horas_semanales ORDER BY distancia, segmento)
),
assigned AS (FROM earners JOIN nearest USING (edad, antiguedad, horas_semanales))"""

_REQUIRED_COLUMNS = [
    "num_hogar",
    "num_persona",
    "p05d01",
    "p02a03",
    "p05c07a",
    "p05c07b",
    "p05h01a",
    "p03a03a",
    "p05c16",
    "dominio",
    "ocupados",
    "factor",
    "anio",
    "trimestre",
]

FILE_VALIDATION_CTES = f"""
headers AS (
    SELECT *, [lower(name) FOR name IN coalesce(columnas, [])] AS header,
           archivo_origen ILIKE '%.csv' AS is_csv, archivo_origen ILIKE '%.json' AS is_json
    FROM delivery_files LEFT JOIN wave_periods USING (periodo_archivo)
),
checked_files AS (
    SELECT *,
           list_sort([name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(header, name)])
               AS columnas_ausentes,
           CASE WHEN uso IS NULL THEN 'unknown_period'
                WHEN NOT (is_csv OR is_json) THEN 'unsupported_format'
                WHEN NOT list_has_all(header, {_REQUIRED_COLUMNS}) THEN 'missing_columns'
                ELSE 'accepted' END AS estado
    FROM headers
)"""

_DELIVERED_COLUMNS = ", ".join(
    f"cells[-list_position(list_reverse(header), '{name}')] AS {name}"
    for name in _REQUIRED_COLUMNS
)

DELIVERY_CTES = f"""{FILE_VALIDATION_CTES},
split_lines AS (
    SELECT *, string_split(line_text, ';') AS parts,
           CASE WHEN is_json AND json_valid(line_text) THEN line_text::JSON END AS document
    FROM (SELECT DISTINCT * FROM delivery_lines) LEFT JOIN checked_files USING (file_id)
),
parsed_lines AS (
    SELECT *,
           CASE WHEN is_csv AND len(parts) = len(columnas) THEN parts
                WHEN json_type(document) = 'OBJECT' THEN [
                    CASE WHEN json_type(document, '/' || name)
                              IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN json_extract_string(document, '/' || name) END
                    FOR name IN columnas] END AS cells
    FROM split_lines
),
delivered AS (
    SELECT file_id, line_no, periodo_archivo, {_TYPED_COLUMNS}, {LINEAGE}, recibido
    FROM (SELECT *, {_DELIVERED_COLUMNS} FROM parsed_lines)
    WHERE estado = 'accepted' AND cells IS NOT NULL
),
latest AS (
    FROM delivered
    WHERE num_hogar IS NOT NULL AND num_persona IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY} ORDER BY recibido DESC, file_id DESC, line_no DESC)
)"""
