"""Parse raw cells into numbers or category codes, regardless of the source data type.

Each function takes a cell as a SQL expression, with its stored type, and returns a SQL
expression, so a wave can be projected in a single ``selectExpr``. The expressions never raise on
invalid input, with or without ANSI mode.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from wagepanel.codebook import Field

# Matches an ASCII decimal with optional surrounding ASCII whitespace. Spark's cast is more lenient:
# it also accepts '12d', 'inf' and hexadecimal floats.
_DECIMAL = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Null markers written by export tools.
_EMPTY = r"(?:|nan|None)(?:\.0)?\s*+\z"

# Captures any other code, stripping Unicode whitespace and the '.0' suffix that spreadsheets add.
# The lookbehind is only there to avoid quadratic time on long runs of internal whitespace.
_CODE = rf"(?sU)^\s*+(?!{_EMPTY})(.*?)(?:\.0|(?<!\s))\s*+\z"

_INTEGER_BITS = {"int": 32, "bigint": 64}

# A double represents every integer below this magnitude exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def read_double(cell: str, stored: DataType) -> str:
    """Cast the cell to double. NaN and non-decimal strings become null; infinity is preserved."""
    if isinstance(stored, NumericType):
        return f"nanvl(CAST({cell} AS DOUBLE), NULL)"
    string_expr = f"CAST({cell} AS STRING)"
    return _if_decimal(string_expr, f"try_cast({string_expr} AS DOUBLE)")


def parse_double_string(cell: str) -> str:
    """Parse a double that was serialised as a string; unparseable values become NaN."""
    normalised = f"lower(trim({cell}))"
    fallback_expr = (
        f"CASE WHEN {normalised} IN ('inf', 'infinity') THEN double('inf')"
        f" WHEN {normalised} IN ('-inf', '-infinity') THEN double('-inf')"
        f" WHEN {cell} IS NOT NULL THEN double('nan') END"
    )
    return f"coalesce({read_double(cell, StringType())}, {fallback_expr})"


def read_integer(cell: str, stored: DataType, target: str) -> str:
    """Cast the cell to ``int`` or ``bigint``, truncating toward zero; null on overflow."""
    upper_bound = 2 ** (_INTEGER_BITS[target] - 1)
    if isinstance(stored, IntegralType | DecimalType):
        return f"try_cast({cell} AS {target})"
    if isinstance(stored, NumericType):
        # NaN sorts above every number, so the bound check skips its expensive failing cast.
        return (
            f"CASE WHEN {cell} < {upper_bound}D THEN try_cast({cell} AS {target}) END"
        )
    string_expr = f"CAST({cell} AS STRING)"
    double_expr = f"try_cast({string_expr} AS DOUBLE)"
    int_expr = f"try_cast({double_expr} AS {target})"
    if upper_bound > _MAX_EXACT_DOUBLE_INT:
        exact_int_expr = (
            f"try_cast(try_cast({string_expr} AS DECIMAL(38, 19)) AS {target})"
        )
        int_expr = f"if(abs({double_expr}) < {_MAX_EXACT_DOUBLE_INT}, {int_expr}, {exact_int_expr})"
    return _if_decimal(string_expr, int_expr)


def read_code(cell: str, stored: DataType) -> str:
    """Normalise the cell to a category code, so that 4, 4.0 and ' 4.0 ' all become '4'."""
    string_expr = f"CAST({cell} AS STRING)"
    if isinstance(stored, IntegralType):
        return string_expr
    if isinstance(stored, NumericType):
        return (
            f"CASE WHEN abs({cell}) < {_MAX_EXACT_DOUBLE_INT} AND {cell} = rint({cell})"
            f" THEN CAST(try_cast({cell} AS BIGINT) AS STRING)"
            f" WHEN NOT isnan({cell}) THEN {string_expr} END"
        )
    # Fast path: most codes are a single visible character and can skip the regex.
    return (
        f"CASE WHEN octet_length({string_expr}) = 1 AND {string_expr} > ' ' THEN {string_expr}"
        f" ELSE get(regexp_extract_all({string_expr}, r'{_CODE}', 1), 0) END"
    )


def parse_field(field: Field, cell: str, stored: DataType) -> str:
    """Parse the cell as the codebook type of ``field`` and alias it to ``field.name``."""
    if field.kind == "code":
        value_expr = read_code(cell, stored)
    elif field.kind == "double":
        value_expr = read_double(cell, stored)
    else:
        value_expr = read_integer(cell, stored, field.kind)
    return f"{value_expr} AS {field.name}"


def _if_decimal(string_expr: str, value_expr: str) -> str:
    return f"CASE WHEN {string_expr} RLIKE r'{_DECIMAL}' THEN {value_expr} END"
