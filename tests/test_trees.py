"""Check that trees fit on grid cell aggregates match row-level fits, with cost bounded by cell count."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tests.checks import rows_moved
from wagepanel.codebook import SALARY, SEED
from wagepanel.operators import forest, trees
from wagepanel.operators.copies import expand_and_range_partition
from wagepanel.operators.features import Predictors
from wagepanel.operators.forest import Forest, ForestParams, fit_forests
from wagepanel.operators.frames import deduplicate_with_counts
from wagepanel.operators.grid import MAX_BINS, BinningGrid, fit_binning_grid

AGE_AND_AREA = Predictors(("edad",), ("dominio",))
WITH_HOURS = Predictors(("edad", "horas_semanales"), ("dominio",))


def make_workers_df(spark, num_rows):
    """Generate synthetic wage earners: half work 40 hours, the rest have distinct random hours."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "double(18 + pmod(hash(id), 50)) AS edad",
        "if(id % 2 = 0, 40, 70 * rand(1)) AS horas_semanales",
        "string(nullif(pmod(hash(id, 1), 4), 0)) AS dominio",
        f"edad * horas_semanales + if(dominio <=> '2', 900, 0) + 500 * rand(2) AS {SALARY}",
    )


def test_tree_without_bootstrap_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(trees, "_DRAWS", np.ones_like(trees._DRAWS))
    monkeypatch.setattr(trees, "_CELLS_PER_BLOCK", 100)
    monkeypatch.setattr(trees, "_PARTITION_OVERHEAD", 500)
    df = make_workers_df(spark, 9_000)
    stages = [
        StringIndexer(inputCol="dominio", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="indicators"),
        VectorAssembler(
            inputCols=[*WITH_HOURS.numeric, "indicators"], outputCol="features"
        ),
        DecisionTreeRegressor(labelCol=SALARY, predictionCol="plain", maxDepth=10),
    ]
    forests, _ = fit_forests(df, {"tree": ForestParams(1, 10)}, WITH_HOURS)
    predictions_df = (
        Pipeline(stages=stages).fit(df).transform(forests["tree"].predict(df))
    )
    assert predictions_df.selectExpr("max(abs(prediction - plain))").first()[0] < 1e-6


def test_bootstrap_samples_rows_independently_per_tree(spark):
    df = make_workers_df(spark, 20_000).withColumns(
        {"edad": F.lit(30.0), "dominio": F.lit("1")}
    )
    blocks = trees.bootstrap_totals(
        df, fit_binning_grid(df, AGE_AND_AREA), 1000, SEED
    ).collect()
    tree_totals = np.zeros((2, 1000))
    for block in blocks:
        block_totals = np.frombuffer(block.counts, np.int32), np.frombuffer(
            block.totals
        )
        tree_totals[
            :, block.first_tree : block.first_tree + len(block_totals[0])
        ] += block_totals
    salaries = df.toPandas()[SALARY]
    for actual, values in zip(tree_totals, (np.ones(len(salaries)), salaries)):
        assert actual.mean() == pytest.approx(values.sum(), rel=0.001)
        assert actual.var() == pytest.approx((values**2).sum(), rel=0.15)


def test_tree_growth_io_is_independent_of_row_count(spark, monkeypatch):
    monkeypatch.setattr(trees, "_PARTITION_OVERHEAD", 10**6)
    grid = fit_binning_grid(make_workers_df(spark, 10_000), AGE_AND_AREA)
    costs = []
    for num_rows in (10_000, 200_000):
        totals_df = trees.bootstrap_totals(
            make_workers_df(spark, num_rows), grid, 10, SEED
        ).checkpoint()
        with rows_moved(spark) as metrics:
            trees.grow_trees(totals_df, grid, [3] * 10, features_per_node=4, seed=SEED)
        costs.append((metrics, totals_df.selectExpr("sum(length(totals))").first()[0]))
    assert costs[0] == costs[1]


def test_level_histograms_avoid_summing_every_cell_per_predictor(monkeypatch):
    grid = BinningGrid(dict.fromkeys("xyz", list(range(15))), {"code": ["1", "2"]})
    cells = np.flatnonzero(np.arange(np.prod(grid.shape)) % 7)
    cell_totals = (1 + cells % 3).astype(np.int32), cells / 4
    serialized = [[array.tobytes()] for array in (cells, *cell_totals)]
    block = pa.record_batch(
        [[0], [0], *serialized], trees._column_names(trees._BLOCK_SCHEMA)
    )
    stump = trees.Tree.root().grown(np.array([5]), np.zeros((1, 3)))
    input_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: input_sizes.append(len(args[0])) or bincount(*args),
    )
    (histogram_batch,) = trees._TreeLevel(grid, {0: stump}, 5, SEED).tally([block])
    assert sum(input_sizes) < 3 * len(cells)

    bins, (actual, expected) = grid.bins(cells), np.zeros((2, 2, 2, sum(grid.shape)))
    for feature_bins, slots in zip(bins, grid.slots):
        for histogram, weights in zip(expected, cell_totals):
            np.add.at(
                histogram,
                ((bins[0] >= 5).astype(int), slots.start + feature_bins),
                weights,
            )
    (row,) = histogram_batch.to_pylist()
    indices = np.frombuffer(row["places"], np.uint32)
    actual.reshape(2, -1)[:, indices] = np.frombuffer(row["sums"]).reshape(2, -1)
    np.testing.assert_array_equal(actual, expected)


def test_chunked_bootstrap_matches_unchunked(monkeypatch):
    monkeypatch.setattr(trees, "_ROWS_PER_DRAW", 8)
    salaries = np.arange(101.0)
    offsets = np.array([0, 1, 7, 8, 9, 48, 95, 100])
    random_bits = np.random.default_rng(SEED).bit_generator.random_raw(26)
    weights = trees._DRAWS[random_bits.view(np.uint16)[: len(salaries)]]
    actual = trees._resample_totals(np.random.default_rng(SEED), salaries, offsets)
    np.testing.assert_array_equal(
        actual, np.add.reduceat([weights, weights * salaries], offsets, axis=1)
    )


def test_distinct_numeric_values_get_equal_frequency_bins(spark):
    df = spark.range(64_000).selectExpr("exp(id / 5000) AS edad")
    grid = fit_binning_grid(df, Predictors(("edad",), ()))
    bin_sizes = [n for _, n in df.groupBy(grid.cell()).count().collect()]
    assert bin_sizes == pytest.approx([64_000 / MAX_BINS] * MAX_BINS, rel=0.01)


def test_skewed_cell_and_duplicates_are_balanced_across_partitions(spark):
    df = spark.range(320_000).selectExpr(
        "least(id % 100, 9) AS cell", "id % 2 * id AS pay"
    )
    deduplicated_df = deduplicate_with_counts(df, df.columns)
    partitioned_df = expand_and_range_partition(
        deduplicated_df, df.columns, F.col("cell"), 5_000
    )
    sizes = [
        n for _, n in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8 and sum(sizes) == 320_000 and max(sizes) < 60_000


def test_fit_rejects_null_numeric_predictor(spark):
    df = make_workers_df(spark, 200).withColumn("edad", F.nullif("edad", F.lit(30.0)))
    with pytest.raises(Exception, match="a row has no edad"):
        fit_forests(df, {"stump": ForestParams(1, 1)}, AGE_AND_AREA)


def test_forest_fit_on_single_row_predicts_its_salary(spark):
    df = make_workers_df(spark, 1)
    forests, _ = fit_forests(df, {"forest": ForestParams(30, 3)}, AGE_AND_AREA)
    scored_rows = forests["forest"].predict(make_workers_df(spark, 20)).collect()
    assert {row.prediction for row in scored_rows} == {df.first()[SALARY]}


def test_jointly_fit_forest_matches_standalone_fit(spark):
    df = make_workers_df(spark, 3_000)
    small_config = {"small": ForestParams(4, 2)}
    standalone, _ = fit_forests(df, small_config, WITH_HOURS)
    joint, _ = fit_forests(
        df, small_config | {"large": ForestParams(12, 4)}, WITH_HOURS
    )
    assert [tree.depth for tree in joint["small"].trees] == [2] * 4
    assert [tree.depth for tree in joint["large"].trees] == [4] * 12
    assert (
        joint["small"].predict(df).collect()
        == standalone["small"].predict(df).collect()
    )


def test_scoring_task_traverses_trees_once_per_cell(spark):
    traversal_count = spark.sparkContext.accumulator(0)

    class CountingTree(trees.Tree):
        def leaves(self, split_outcomes):
            traversal_count.add(split_outcomes.shape[1])
            return super().leaves(split_outcomes)

    stump = trees.Tree.root().grown(np.array([2]), np.array([[2.0, 1.0, 3.0]]))
    model = Forest(
        BinningGrid({"x": [0.5, 1.5, 2.5]}, {}), [CountingTree(**vars(stump))]
    )
    scored_df = model.predict(
        spark.range(50_000, numPartitions=1).selectExpr("id % 4 AS x")
    )
    assert sorted(scored_df.distinct().collect()) == [(0, 1), (1, 1), (2, 3), (3, 3)]
    assert traversal_count.value == 4


def test_predictions_are_correct_when_cells_exceed_cache_size(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(forest, "_REMEMBERED_CELLS", 3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    stump = trees.Tree.root().grown(np.array([10]), np.array([[2.0, 1.0, 3.0]]))
    df = spark.range(2_000, numPartitions=1).selectExpr("pmod(hash(id), 20) AS x")
    scored_df = Forest(BinningGrid({"x": list(range(19))}, {}), [stump]).predict(df)
    assert sorted(scored_df.distinct().collect()) == [
        (x, 1 if x < 10 else 3) for x in range(20)
    ]
