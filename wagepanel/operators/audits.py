"""Data quality audits of unfiltered waves: missing values, malformed values and invalid codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wagepanel.codebook import CODE_PREDICTORS, FIELDS, PERIOD
from wagepanel.functions.cells import quote_identifier, read_double
from wagepanel.functions.expressions import percent
from wagepanel.operators.frames import (
    create_local_df,
    compute_report,
    compute_labelled_reports,
)
from wagepanel.operators.population import (
    IS_WAGE_EARNER,
    IS_EMPLOYED,
    Rule,
    passes_rules,
    validated_code,
)

# Questionnaire skip logic: which respondents are asked each job question.
QUESTION_ELIGIBILITY_RULES = {
    "categoria_ocupacional": (IS_EMPLOYED,),
    "antiguedad_anios_raw": (IS_EMPLOYED,),
    "antiguedad_meses_raw": (IS_EMPLOYED,),
    "horas_semanales": (IS_EMPLOYED,),
    "salario_mensual": (IS_EMPLOYED, IS_WAGE_EARNER),
}


def count_records(waves: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each period's wave as ``n``."""
    return compute_labelled_reports(
        waves, PERIOD, F.array(F.struct(F.count("*").alias("n")))
    )


def missingness_metrics(columns: Sequence[str]) -> Column:
    """Build a report expression of nulls per column. Evaluate it before marking codes unknown."""
    total = F.count("*")

    def build_metrics(name: str) -> Column:
        null_count = total - F.count(name)
        return F.struct(
            F.lit(name).alias("variable"),
            total.alias("n_total"),
            null_count.alias("n_faltantes"),
            F.bround(percent(null_count, total), 2).alias("pct_faltantes"),
        )

    return F.array(*map(build_metrics, columns))


def nonresponse_metrics(
    eligibility_rules: Mapping[str, Sequence[Rule]] = QUESTION_ELIGIBILITY_RULES,
) -> Column:
    """Build a report expression separating nonresponse from valid skips for each question."""

    def build_metrics(name: str) -> Column:
        is_eligible = passes_rules(eligibility_rules[name])
        has_value = F.col(name).isNotNull()
        answered = F.count_if(is_eligible & has_value)
        unanswered = F.count_if(is_eligible & ~has_value)
        return F.struct(
            F.lit(name).alias("variable"),
            answered.alias("n_respondidos"),
            unanswered.alias("n_sin_respuesta"),
            F.count_if(~is_eligible & ~has_value).alias("n_por_diseno"),
            F.count_if(~is_eligible & has_value).alias("n_inesperados"),
            percent(unanswered, answered + unanswered).alias("pct_sin_respuesta"),
        )

    return F.array(*map(build_metrics, eligibility_rules))


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the position, type, target name and non-null count of each column in a raw wave."""
    target_names = {field.raw: field.name for field in FIELDS}
    schema_df = create_local_df(
        raw_df.sparkSession,
        [
            (name.lower(), position, dtype, target_names.get(name.lower()))
            for position, (name, dtype) in enumerate(raw_df.dtypes, start=1)
        ],
        "columna string, posicion int, tipo string, cargada_como string",
    )
    metrics_sql = ", ".join(
        f"struct({position} AS posicion, count(*) AS n_filas, count({quote_identifier(name)}) AS n_con_valor)"
        for position, name in enumerate(raw_df.columns, start=1)
    )
    counts_df = compute_report(raw_df, F.expr(f"array({metrics_sql})"))
    return schema_df.join(counts_df, "posicion").select(
        *schema_df.columns, "n_filas", "n_con_valor"
    )


def with_schema_drift(profiles_df: DataFrame) -> DataFrame:
    """Add the number of waves containing each column and flag position or type changes."""
    column_window = Window.partitionBy("columna")
    return profiles_df.withColumns(
        {
            "n_periodos": F.count("*").over(column_window).cast("int"),
            "cambia_posicion": F.min("posicion").over(column_window)
            < F.max("posicion").over(column_window),
            "cambia_tipo": F.min("tipo").over(column_window)
            < F.max("tipo").over(column_window),
        }
    )


def audit_numeric_coercion(
    raw_df: DataFrame, columns: Mapping[str, StructField]
) -> DataFrame:
    """Report each given column's null, unparseable, infinite and finite counts and finite range."""
    select_exprs, metric_exprs = [], []
    for name, field in columns.items():
        raw_col = quote_identifier(field.name)
        parsed_col = f"number_{name}"
        select_exprs += [
            f"{raw_col} AS cell_{name}",
            f"{read_double(raw_col, field.dataType)} AS {parsed_col}",
        ]
        finite_expr = f"if(abs({parsed_col}) < double('inf'), {parsed_col}, NULL)"
        metric_exprs.append(f"""struct(
                '{name}' AS columna,
                count(*) - count(cell_{name}) AS n_nulos,
                count(cell_{name}) - count({parsed_col}) AS n_ilegibles,
                count({parsed_col}) - count({finite_expr}) AS n_infinitos,
                count({finite_expr}) AS n_finitos,
                min({finite_expr}) AS minimo,
                max({finite_expr}) AS maximo)""")
    return compute_report(
        raw_df.selectExpr(*select_exprs), F.array(*map(F.expr, metric_exprs))
    )


def code_frequencies(loaded_df: DataFrame) -> DataFrame:
    """Count each cleaned code per period, alongside its validated value."""
    code_structs = (
        F.struct(
            F.lit(name).alias("variable"),
            F.col(name).alias("codigo"),
            validated_code(name).alias("codigo_final"),
        )
        for name in CODE_PREDICTORS
    )
    return (
        loaded_df.select(PERIOD, F.inline(F.array(*code_structs)))
        .groupBy(PERIOD, "variable", "codigo", "codigo_final")
        .agg(F.count("*").alias("n"))
    )


def audit_recorded_periods(registered_df: DataFrame) -> DataFrame:
    """Compare the years and wave numbers recorded in each file with the file's own period."""
    return (
        registered_df.groupBy(
            PERIOD, "anio", "trimestre", "anio_archivo", "trimestre_calendario"
        )
        .agg(F.count("*").alias("n"))
        .withColumn("n_periodo", F.sum("n").over(Window.partitionBy(PERIOD)))
        .withColumn("pct", percent(F.col("n"), F.col("n_periodo")))
        .withColumn("anio_coincide", F.col("anio").eqNullSafe(F.col("anio_archivo")))
    )
