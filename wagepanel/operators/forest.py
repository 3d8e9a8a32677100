"""Random forest salary models, with each tree trained on a bootstrap sample.

The estimator follows Spark ML's ``RandomForestRegressor``: a Poisson weight per row and tree, 32
bins per numeric feature, one-hot encoded categories, a third of the features considered at each
node, and variance-based splits. The same data and seed give the same forest on any cluster.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import wagepanel
from wagepanel.codebook import SALARY, SEED
from wagepanel.errors import MissingTableError, NoTrainingRowsError
from wagepanel.operators.features import ALL_PREDICTORS, Predictors
from wagepanel.operators.frames import create_local_df
from wagepanel.operators.grid import BinningGrid, fit_binning_grid
from wagepanel.operators.trees import Tree, bootstrap_totals, grow_trees
from wagepanel.storage import join_path, read_text_line, write_text_line, write_table

_TREE_SCHEMA = "tree int, questions array<int>, children array<int>, values array<double>, ends array<int>"
_GRID_METADATA_FILE = "_grid.json"

# Maximum cells in a scoring task's prediction cache (16 MB). A prime size reduces collisions.
_REMEMBERED_CELLS = 1_048_573


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters: the number of trees and their maximum depth."""

    num_trees: int
    max_depth: int

    def features_per_node(self, num_features: int) -> int:
        """Return the feature subset size per node. A single-tree forest uses all features."""
        return num_features if self.num_trees == 1 else math.ceil(num_features / 3)


@dataclass(frozen=True)
class Forest:
    """A fitted forest together with its bins and categorical encoding."""

    grid: BinningGrid
    trees: Sequence[Tree]

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted salary as ``output_col``. Unseen codes are encoded as all zeros."""
        cloudpickle.register_pickle_by_value(wagepanel)
        predict_udf = F.arrow_udf(_make_scorer(self.grid, self.trees), "double")
        return rows.select("*", predict_udf(self.grid.cell()).alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding and trees, overwriting any existing model."""
        tree_rows = [
            (tree_id, *astuple(tree)) for tree_id, tree in enumerate(self.trees)
        ]
        write_table(create_local_df(spark, tree_rows, _TREE_SCHEMA).coalesce(1), path)
        write_text_line(
            spark, join_path(path, _GRID_METADATA_FILE), json.dumps(asdict(self.grid))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the forest that ``save`` wrote to ``path``."""
        if not (
            grid_json := read_text_line(spark, join_path(path, _GRID_METADATA_FILE))
        ):
            raise MissingTableError(f"{path} holds no saved forest of this version")
        tree_rows = sorted(spark.read.schema(_TREE_SCHEMA).parquet(path).collect())
        return cls(
            BinningGrid(**json.loads(grid_json)),
            [Tree(*map(np.array, row[1:])) for row in tree_rows],
        )


def fit_forests(
    rows: DataFrame,
    params_by_name: Mapping[str, ForestParams],
    predictors: Predictors = ALL_PREDICTORS,
    seed: int = SEED,
) -> tuple[dict[str, Forest], int]:
    """Fit one forest per parameter set and return the forests with the training row count.

    ``rows`` is scanned four times regardless of the parameter sets. A tree's random draws depend
    only on the seed and its index, so forests share the computation of their common tree levels
    and each is identical to one trained separately.
    """
    row_count, min_salary, max_salary = rows.agg(
        F.count("*"), F.min(SALARY), F.max(SALARY)
    ).first()
    if not row_count:
        raise NoTrainingRowsError("there are no rows to grow a forest on")
    grid = fit_binning_grid(rows, predictors)
    subset_sizes = {
        params: params.features_per_node(grid.features.max() + 1)
        for params in params_by_name.values()
    }
    totals = bootstrap_totals(
        rows, grid, len(_max_depth_per_tree(list(subset_sizes))), seed
    ).persist()
    try:
        trees_by_subset_size = {}
        for subset_size in set(subset_sizes.values()):
            depths = _max_depth_per_tree(
                [
                    params
                    for params in subset_sizes
                    if subset_sizes[params] == subset_size
                ]
            )
            trees_by_subset_size[subset_size] = grow_trees(
                totals, grid, depths, subset_size, seed
            )
    finally:
        totals.unpersist()

    def build_forest(params: ForestParams) -> Forest:
        trees = [
            tree.pruned(params.max_depth)
            for tree in trees_by_subset_size[subset_sizes[params]][: params.num_trees]
        ]
        # Exclude trees with an empty bootstrap sample, which can occur on very small datasets.
        trees = [tree for tree in trees if not np.isnan(tree.values[0])]
        if not trees:
            trees = [
                replace(
                    Tree.root(), values=np.array(rows.agg(F.avg(SALARY)).first(), float)
                )
            ]
        return Forest(
            grid,
            [replace(t, values=t.values.clip(min_salary, max_salary)) for t in trees],
        )

    return {
        name: build_forest(params) for name, params in params_by_name.items()
    }, row_count


def _make_scorer(
    grid: BinningGrid, trees: Sequence[Tree]
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps cell IDs to the mean tree prediction, with a per-task cache."""
    values = np.concatenate([tree.values for tree in trees])
    min_value, max_value = values.min(), values.max()
    cache_size = min(math.prod(grid.shape), _REMEMBERED_CELLS)
    cache = []

    def predict_batch(batch: pa.Array) -> pa.Array:
        if not cache:
            cache.extend([np.full(cache_size, -1), np.zeros(cache_size)])
        (cached_ids, cached_predictions), cell_ids = cache, batch.to_numpy()
        predictions = cached_predictions[cell_ids % cache_size]
        is_miss = cached_ids[cell_ids % cache_size] != cell_ids
        new_ids, inverse_indices = np.unique(cell_ids[is_miss], return_inverse=True)
        split_results = grid.answers(grid.bins(new_ids))
        new_predictions = sum(
            tree.values[tree.leaves(split_results)] for tree in trees
        ) / len(trees)
        predictions[is_miss] = new_predictions[inverse_indices]
        # The cache is direct-mapped: a new cell evicts any existing entry at the same index.
        cache_indices, first_indices = np.unique(
            new_ids % cache_size, return_index=True
        )
        cached_ids[cache_indices], cached_predictions[cache_indices] = (
            new_ids[first_indices],
            new_predictions[first_indices],
        )
        # Clip so that rounding error cannot push the mean outside the range of tree values.
        return pa.array(predictions.clip(min_value, max_value))

    return predict_batch


def _max_depth_per_tree(param_sets: Sequence[ForestParams]) -> list[int]:
    """Return the maximum depth that any parameter set requires for each tree."""
    tree_ids = range(max((params.num_trees for params in param_sets), default=0))
    return [
        max(params.max_depth for params in param_sets if i < params.num_trees)
        for i in tree_ids
    ]
