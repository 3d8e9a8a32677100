"""Test that raw values are parsed per the codebook, regardless of source type and ANSI mode."""

import math
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.panels import EDGE_CASE_CODES, EDGE_CASE_NUMBERS
from wagepanel.functions.cells import read_code, read_double, read_integer
from wagepanel.operators.frames import create_local_df

DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)

# Exclude the four separator control characters: whitespace in Python, but not in Unicode.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)

# Fragments combined at random to generate synthetic dirty values.
PIECES = [*"0123456789.+-eEdf, \t\n\x1f\xa0\x85　１é", ".0", "nan", "None", "inf"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=5).map("".join), min_size=200
)


def read(spark, values, source_type, reader, *reader_args):
    df = create_local_df(spark, zip(values), f"cell {source_type}").repartition(1)
    expr = reader("cell", df.schema["cell"].dataType, *reader_args)
    return [row[0] for row in df.selectExpr(expr).collect()]


def as_number(text):
    return float(text) if DECIMAL.fullmatch(text) else None


def as_int(text):
    number = as_number(text)
    return int(number) if number is not None and -(2**31) - 1 < number < 2**31 else None


def as_code(text):
    code = text.strip(WHITE_SPACE).removesuffix(".0")
    return None if code in ("", "nan", "None") else code


@given(texts=TEXTS)
@example(texts=[str(value) for value in (*EDGE_CASE_NUMBERS, *EDGE_CASE_CODES)])
@example(
    texts=[f"{space}4.0{space}" for space in WHITE_SPACE]
    + [" " * 30_000 + "1", "9" * 400]
)
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_string_parsing_matches_python_reference(spark, texts):
    assert read(spark, texts, "string", read_double) == list(map(as_number, texts))
    assert read(spark, texts, "string", read_integer, "int") == list(map(as_int, texts))
    assert read(spark, texts, "string", read_code) == list(map(as_code, texts))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_integer_truncates_toward_zero_or_returns_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    values = [
        1.9,
        -1.9,
        math.nan,
        math.inf,
        -math.inf,
        2.0**31,
        -(2.0**31),
        2.0**63,
        None,
    ]
    expected_ints = [1, -1, None, None, None, None, -(2**31), None, None]
    expected_bigints = [1, -1, None, None, None, 2**31, -(2**31), None, None]
    assert read(spark, values, "double", read_integer, "int") == expected_ints
    assert read(spark, values, "double", read_integer, "bigint") == expected_bigints


def test_read_double_converts_nan_to_null_and_preserves_infinity(spark):
    values = [math.nan, math.inf, -math.inf, 0.0]
    assert read(spark, values, "double", read_double) == [
        None,
        math.inf,
        -math.inf,
        0.0,
    ]


def test_bigint_ids_keep_full_precision(spark):
    values = [
        str(2**63 - 1),
        f" {2**53 + 1}.0 ",
        str(-(2**63)),
        str(2**63),
        "1e999",
        "1e-99999999",
    ]
    expected = [2**63 - 1, 2**53 + 1, -(2**63), None, None, 0]
    assert read(spark, values, "string", read_integer, "bigint") == expected
    decimals = [Decimal(2**63 - 1), Decimal(2**63)]
    assert read(spark, decimals, "decimal(20, 0)", read_integer, "bigint") == [
        2**63 - 1,
        None,
    ]


def test_read_code_is_consistent_across_source_types(spark):
    doubles = [4.0, 4.5, 0.0, 12_000_000.0, math.nan, None]
    assert read(spark, doubles, "double", read_code) == [
        "4",
        "4.5",
        "0",
        "12000000",
        None,
        None,
    ]
    assert read(spark, [4, 0, None], "int", read_code) == ["4", "0", None]
    assert read(spark, [Decimal("4.00")], "decimal(5, 2)", read_code) == ["4"]
