"""Tests for tree models against naive reference implementations."""

import itertools
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import xxhash64
from aislerank.trees import ensemble
from tests.planted import PAIR_KEYS, make_synthetic_pairs


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(make_synthetic_pairs()).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def table(rows) -> pd.DataFrame:
    return (
        rows.withColumn("key", xxhash64(*PAIR_KEYS)).toPandas().sort_values(PAIR_KEYS)
    )


def collect_trees(model) -> list[dict]:
    return model.trees.table.drop("model").toArrow().sort_by("tree").to_pylist()


def collect_scores(model, rows) -> np.ndarray:
    return model.score(rows).toPandas().sort_values(PAIR_KEYS).score.to_numpy()


def brute_force_best_split(
    matrix, bin_edges, features, gradients, weights, l2_penalty, min_child_weight
) -> np.ndarray | None:
    """Try every split on the raw values and return the best one's left-child mask, if any."""

    def leaf_score(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (weights[mask].sum() + l2_penalty)

    splits = [
        matrix[:, feature] <= edge
        for feature in features
        for edge in bin_edges[feature]
    ]
    splits = [
        left
        for left in splits
        if min(weights[left].sum(), weights[~left].sum()) >= min_child_weight
    ]
    best = max(
        splits, key=lambda left: leaf_score(left) + leaf_score(~left), default=None
    )
    if (
        best is not None
        and leaf_score(best) + leaf_score(~best) - leaf_score(best | ~best) > 1e-6
    ):
        return best


@pytest.mark.parametrize("depth", [0, 3, 8, 11])
def test_tree_scoring_caches_comparisons_and_matches_naive_traversal(depth):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    trees = [
        {
            "feature": rng.integers(3, size=len(nodes)),
            "threshold": rng.integers(4, size=len(nodes)).astype(float),
            "left": np.where(nodes < len(nodes) // 2, 2 * nodes + 1, -1),
            "value": rng.normal(size=len(nodes)),
        }
        for _ in range(20)
    ]

    def traverse(tree: dict, row: np.ndarray, node: int = 0) -> float:
        while tree["left"][node] >= 0:
            node = tree["left"][node] + (
                row[tree["feature"][node]] > tree["threshold"][node]
            )
        return tree["value"][node]

    router = ensemble.TreeRouter(rng.choice([0, 1, 2, 3, 4, np.nan], (3, 101)))
    expected = [sum(traverse(tree, row) for tree in trees) for row in router.columns.T]
    assert ensemble.sum_leaf_values(router, trees) == pytest.approx(expected, abs=1e-12)
    assert router._above.cache_info().misses <= 3 * 4
