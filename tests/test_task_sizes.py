"""Tests that the partition count of large sorts scales with the row count."""

import numpy as np
import pytest

from aislerank.functions import concurrency, statistics
from aislerank.operators import ranking
from aislerank.settings import DEFAULT_SETTINGS
from tests.query_plans import get_physical_plan


def test_exact_quantiles_splits_large_group_into_bounded_partitions(spark, monkeypatch):
    n_tasks = spark.sparkContext.defaultParallelism + 11
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", 100)
    monkeypatch.setattr(concurrency, "ROWS_PER_TASK", 100)
    values = spark.range(100 * n_tasks).selectExpr("'all' scope", "sqrt(id) number")
    result = statistics.exact_quantiles(values, ["scope"], "number", [0.05, 0.95])
    exchanges = [
        line for line in get_physical_plan(result).splitlines() if "Exchange" in line
    ]
    assert any("slice" in line and f", {n_tasks})" in line for line in exchanges)
    expected = np.quantile(np.sqrt(np.arange(100 * n_tasks)), [0.05, 0.95])
    assert result.first().quantiles == pytest.approx(expected)


def test_pair_matrix_joins_customer_features_in_bounded_partitions(
    spark, tiny_dir, monkeypatch
):
    _, features = ranking.build_logged_pair_matrix(spark, tiny_dir, DEFAULT_SETTINGS)
    n_tasks = spark.sparkContext.defaultParallelism + 11
    monkeypatch.setattr(concurrency, "ROWS_PER_TASK", 10)
    pairs = spark.range(10 * n_tasks).selectExpr(
        "string(id) customer_unique_id", "string(id % 3) product_id", "0d cf_signal"
    )
    matrix = ranking.build_pair_matrix(pairs, features)
    assert f", {n_tasks})" in get_physical_plan(matrix)
    assert matrix.count() == 10 * n_tasks
