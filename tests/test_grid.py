"""Values are binned correctly, and the generated code is small enough for JIT compilation."""

import re

import numpy as np
import pytest

from tests.checks import get_executed_plan
from wagepanel.operators.grid import BinningGrid


def test_boundary_value_is_assigned_to_lower_bin(spark):
    df = spark.range(1).selectExpr("explode(array(-1D, -0D, 0D, 0.5D, 2D, 3D)) AS x")
    cells = df.select(BinningGrid({"x": [0.0, 2.0]}, {}).cell()).collect()
    assert [row[0] for row in cells] == [0, 0, 0, 1, 1, 2]
    assert df.select(BinningGrid({"x": []}, {}).cell()).distinct().collect() == [(0,)]


def test_codegen_size_is_independent_of_bin_count(spark, capsys):
    method_sizes = []
    for count in (2, 31):
        grid = BinningGrid({"id": [n / 2 for n in range(count)]}, {})
        spark.range(9).select(grid.cell()).explain("codegen")
        method_sizes.append(
            re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        )
    assert method_sizes[0] and method_sizes[0] == method_sizes[1]


@pytest.mark.parametrize("count", [1, 16, 31, 32])
def test_binning_avoids_per_row_sort(spark, count):
    bin_edges = [float(n) for n in range(count)]
    values = [-np.inf, *np.arange(-1, count + 1, 0.5).tolist(), np.inf]
    df = spark.createDataFrame([[value] for value in values], "x double")
    cells = df.select(BinningGrid({"x": bin_edges}, {}).cell())
    assert [row[0] for row in cells.collect()] == np.searchsorted(
        bin_edges, values
    ).tolist()
    assert "sort_array" not in get_executed_plan(cells)


def test_full_grid_codegen_stays_under_jit_method_size_limit(spark, capsys):
    grid = BinningGrid(
        dict.fromkeys("xyz", [n / 2 for n in range(31)]),
        dict.fromkeys("abc", ["1", "2"]),
    )
    numeric_exprs = [f"nullif(rand(), 0) AS {name}" for name in grid.cuts]
    code_exprs = [f"nullif(string(rand()), '') AS {name}" for name in grid.levels]
    spark.range(9).selectExpr(*numeric_exprs, *code_exprs).select(grid.cell()).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
