"""Test shared algorithms against brute force, including code paths only used for large inputs."""

import math
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from aislerank.functions import block_search, joins, statistics, vector_search
from aislerank.functions.geography import haversine_km, state_to_region
from aislerank.functions.matrices import from_matrix
from aislerank.functions.metrics import (
    compute_ranking_metrics,
    compute_classification_metrics,
)
from aislerank.operators import ranking, training
from aislerank.settings import DEFAULT_SETTINGS
from aislerank.sources.storage import materialise
from tests.comparison import assert_same_rows
from tests.query_plans import get_physical_plan


@contextmanager
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")


def test_haversine_distance_and_region_lookup(spark):
    points = [(-23.55, -46.63, -22.91, -43.17, "SP"), (10.0, 20.0, -10.0, -160.0, "sp")]
    df = spark.createDataFrame(
        [*points, (None, None, 0.0, 0.0, None)],
        "a double, b double, c double, d double, s string",
    )
    near, antipodal, unknown = df.select(
        haversine_km(*map(col, "abcd")), state_to_region(col("s"))
    ).collect()
    assert 340 < near[0] < 380 and near[1] == "Southeast"
    assert antipodal[0] == pytest.approx(math.pi * 6371) and antipodal[1] is None
    assert tuple(unknown) == (None, None)


@pytest.mark.parametrize("max_values", [10, statistics.MAX_VALUES_PER_TASK])
def test_quantiles_are_exact_for_skewed_groups(spark, monkeypatch, max_values):
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", max_values)
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(size=900).round(1),
        "flat": np.ones(50),
        "single": np.array([-3.0]),
    }
    rows = [
        (key, float(value), 2) for key, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(
        [*rows, ("hot", None, 1), ("empty", None, 1)],
        "key string, value double, n long",
    )
    levels = [0.0, 0.25, 0.5, 0.99, 1.0]
    quantiles = dict(
        statistics.exact_quantiles(df, ["key"], "value", levels, "n").collect()
    )
    assert set(quantiles) == set(groups)
    for key, values in groups.items():
        assert quantiles[key] == pytest.approx(
            np.quantile(np.repeat(values, 2), levels)
        )


def test_running_totals_carry_across_partitions(spark):
    df = spark.range(500).select(
        (col("id") % 3 == 0).alias("key"), "id", col("id").alias("w")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = statistics.add_running_totals(df, ["key"], ["id"], ["w"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for row in rows:
        group = [other.w for other in rows if other.key == row.key]
        assert (row.w_before, row.w_total) == (
            sum(w for w in group if w < row.id),
            sum(group),
        )


def test_histogram_widens_zero_width_range_and_keeps_empty_bins(spark):
    values = spark.createDataFrame(
        [("flat", 2.0), ("flat", 2.0)], "measure string, value double"
    )
    bins = statistics.compute_histogram(
        values, "measure", {"flat": 4, "absent": 4}
    ).orderBy("bin")
    assert [(row.lower_edge, row.n) for row in bins.collect()] == [
        (1.5, 0),
        (1.75, 0),
        (2, 2),
        (2.25, 0),
    ]


def test_bootstrap_interval(spark):
    outcome = when(col("id") < 300, 1).when(col("id") < 400, -1).otherwise(0)
    outcome_ci, constant_ci, null_ci = (
        spark.range(1000)
        .agg(
            statistics.bootstrap_interval(outcome, 42),
            statistics.bootstrap_interval(lit(1), 42),
            statistics.bootstrap_interval(lit(None).cast("int"), 42),
        )
        .first()
    )
    sem = math.sqrt((0.4 - 0.2**2) / 1000)
    assert tuple(outcome_ci) == pytest.approx(
        (0.2 - 1.96 * sem, 0.2 + 1.96 * sem), abs=sem / 2
    )
    assert tuple(constant_ci) == (1, 1) and tuple(null_ci) == (None, None)


def test_tiled_join_emits_each_pair_once_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 5)
    key = when(col("id") < 40, 0).otherwise(col("id") % 7).alias("key")
    left = spark.range(60).select(key, col("id").alias("a"))
    right = spark.range(55).select(key, col("id").alias("b"))
    left_tiles, right_tiles = joins.cut_into_tiles(left, right, "key", ["a"], ["b"])
    pairs = left_tiles.join(right_tiles, ["key", "tile_row", "tile_column"]).collect()
    assert sorted((r.a, r.b) for r in pairs) == sorted(
        (r.a, r.b) for r in left.join(right, "key").collect()
    )
    assert (
        max(Counter((r.key, r.tile_row, r.tile_column) for r in pairs).values())
        < len(pairs) / 10
    )


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_tiled_lookup_splits_hot_keys_and_preserves_rows(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GRIDS", max_broadcast)
    key = when(col("id") < 200, col("id") % 2).otherwise(col("id")).alias("key")
    df = spark.range(210).select(key, "id")
    lookup = spark.createDataFrame([(0, "hot"), (205, "rare")], "key long, name string")
    df, lookup = joins.cut_into_tiles(
        df, lookup, "key", ["id"], ["key"], rows_per_tile=10
    )
    joined_rows = df.join(lookup, ["key", "tile_row", "tile_column"], "left").collect()
    assert sorted(row.id for row in joined_rows) == list(range(210))
    assert Counter(row.name for row in joined_rows) == {
        "hot": 100,
        "rare": 1,
        None: 109,
    }
    assert max(Counter((row.key, row.tile_row) for row in joined_rows).values()) < 25


def test_pair_features_spread_skewed_product_across_partitions(
    spark, data_dir, monkeypatch
):
    data = training.prepare_training_data(spark, data_dir, DEFAULT_SETTINGS)
    best_seller = data.retrieval.popularity_lists.first().product_id
    pairs = data.pairs.select("customer_unique_id", "product_id", "cf_signal")
    pairs = pairs.union(pairs.withColumn("product_id", lit(best_seller)))
    expected = ranking.build_pair_matrix(pairs, data.features).toArrow().to_pylist()

    lookup_results = []

    def look_up_spy(*args):
        lookup_results.append(joins.look_up(*args, rows_per_tile=50))
        return lookup_results[-1]

    monkeypatch.setattr(ranking, "look_up", look_up_spy)
    assert_same_rows(ranking.build_pair_matrix(pairs, data.features), expected)
    with shuffled_joins(spark):
        sizes = [
            n
            for _, n in lookup_results[0]
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(sizes) < len(expected) / 4


def test_ranking_metrics_match_known_values(spark):
    recommendations = spark.createDataFrame(
        [
            (customer, rank, product)
            for customer in "uv"
            for rank, product in enumerate("ecia", 1)
        ],
        "customer_unique_id string, rank int, product_id string",
    )
    ground_truth = spark.createDataFrame(
        [("u", "c"), ("v", "z")], "customer_unique_id string, product_id string"
    )
    assert_same_rows(
        compute_ranking_metrics(recommendations, ground_truth, [], depths=(1, 2)),
        [
            {
                "hit_1": 0,
                "hit_2": 1,
                "recall_2": 1.0,
                "mrr": 0.5,
                "ndcg_10": 1 / math.log2(3),
            },
            {"hit_1": 0, "hit_2": 0, "recall_2": 0.0, "mrr": 0.0, "ndcg_10": 0.0},
        ],
    )


def test_classification_metrics_handle_ties_and_single_class(spark):
    scored = spark.createDataFrame(
        [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.2, 0)],
        "key string, score double, label int",
    )
    assert_same_rows(
        compute_classification_metrics(scored, ["key"], threshold=0.5),
        [
            {"key": "a", "roc_auc": 0.875, "average_precision": 5 / 6, "f1": 0.8},
            {"key": "b", "roc_auc": None, "average_precision": None, "f1": 0.0},
        ],
    )


@pytest.mark.parametrize("strategy", ["broadcast", "cells", "a cell per category"])
def test_top_k_search_matches_brute_force(spark, monkeypatch, strategy):
    monkeypatch.setattr(
        block_search, "PRODUCTS_PER_BLOCK", 32 if strategy == "broadcast" else 4
    )
    if strategy != "broadcast":
        monkeypatch.setattr(vector_search, "MAX_BROADCAST_PRODUCTS", 0)
        monkeypatch.setattr(vector_search, "PRODUCTS_PER_CELL", 16)
        monkeypatch.setattr(vector_search, "CELLS_PER_RUN", 4)
        monkeypatch.setattr(vector_search, "ROWS_PER_DENSE_TILE", 10)
    if strategy == "a cell per category":
        monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", 300)

    # A third of the products are duplicates. Some products and one query have zero vectors.
    rng, k = np.random.default_rng(1), 5
    vectors = rng.normal(size=(600, 3))
    weights = rng.random(600)
    categories = rng.choice(list("abcd"), 600, p=[0.7, 0.2, 0.09, 0.01])
    vectors[:200], weights[:200], categories[:200] = 1.5, 0.5, "a"
    vectors[200:220], weights[200:220] = 0.0, 0.0
    ids = [f"p{number:03d}" for number in rng.permutation(600)]
    query_vectors = np.vstack([rng.normal(size=(59, 3)), np.zeros(3)])
    affinities = [{"abcz"[query % 4]: float(rng.random())} for query in range(60)]

    products = pa.table(
        {
            "product_id": ids,
            "category": categories,
            "category_weight": weights,
            "vector": list(vectors),
        }
    )
    queries = spark.createDataFrame(
        list(zip(range(60), affinities, query_vectors.tolist())),
        "query int, affinities map<string, double>, vector array<double>",
    )
    expected = []
    for query, (query_vector, affinity) in enumerate(zip(query_vectors, affinities)):
        scores = vectors @ query_vector + weights * [
            affinity.get(name, 0) for name in categories
        ]
        top_k = sorted(range(600), key=lambda p: (-round(scores[p], 9), ids[p]))[:k]
        expected += [
            {
                "query": query,
                "rank": rank,
                "product_id": ids[p],
                "score": float(scores[p]),
            }
            for rank, p in enumerate(top_k, 1)
        ]
    index = materialise(
        vector_search.build_product_index(spark.createDataFrame(products), k), "index"
    )
    assert_same_rows(vector_search.search_top_k(queries, index, ["query"], k), expected)


def test_scored_fraction_decreases_as_catalog_grows():
    rng = np.random.default_rng(0)
    k = 50
    scored_fractions = []
    for n_products in (3_000, 30_000, 300_000):
        points = np.column_stack(
            [np.ones(n_products), rng.exponential(size=(n_products, 7)) - 1]
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        weights, vectors, categories = (
            points[:, 0],
            points[:, 1:],
            rng.geometric(0.06, n_products),
        )
        products = {
            "product_id": np.arange(n_products),
            "category": categories.astype(str),
            "category_weight": weights,
            "vector": from_matrix(vectors),
        }
        affinities = [
            {str(category): weight}
            for category, weight in zip(categories[:100], weights)
        ]
        queries = {
            "query": np.arange(100),
            "affinities": pa.array(affinities, pa.map_(pa.string(), pa.float64())),
            "vector": from_matrix(vectors[:100]),
            "floor": np.full(100, -np.inf),
        }
        expected = np.array(
            [
                np.sort(
                    vectors @ vectors[q]
                    + (categories == categories[q]) * weights * weights[q]
                )[: -k - 1 : -1]
                for q in range(100)
            ]
        )

        search = block_search.BlockSearch(pa.table(products))
        top_k = pa.Table.from_batches(search.best(pa.table(queries), ["query"], k))
        scored_fractions.append(search.n_scored / 100 / n_products)
        assert np.allclose(
            top_k["score"].to_numpy().reshape(100, k), expected, rtol=0, atol=2e-9
        )
    assert scored_fractions[0] > 2 * scored_fractions[1] > 4 * scored_fractions[2]


def test_cell_batch_returns_one_top_k_list_per_query(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_PRODUCTS", 0)
    monkeypatch.setattr(vector_search, "PRODUCTS_PER_CELL", 16)
    rng, k = np.random.default_rng(3), 20
    products = spark.createDataFrame(
        [(f"p{p:03d}", "a", 0.0, rng.normal(size=6).tolist()) for p in range(120)],
        "product_id string, category string, category_weight double, vector array<double>",
    )
    queries = spark.createDataFrame(
        [(query, {}, rng.normal(size=6).tolist(), -math.inf) for query in range(10)],
        "query int, affinities map<string, double>, vector array<double>, floor double",
    )
    index = vector_search.build_product_index(products, k)
    assert index.filter(col("shelf") == "*").count() == 8
    assert (
        vector_search.find_top_k_candidates(queries, index, ["query"], k).count()
        == 10 * k
    )


def test_quantiles_avoid_single_task_for_large_groups(spark, monkeypatch):
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", 10)
    df = spark.range(101).select((col("id") > 0).alias("key"), "id")
    medians = statistics.exact_quantiles(df, ["key"], "id", [0.5])
    assert dict(medians.collect()) == {False: [0.0], True: [50.5]}
    (anti_join,) = [
        line for line in get_physical_plan(medians).splitlines() if "LeftAnti" in line
    ]
    assert "BroadcastHashJoin" in anti_join


def test_candidates_are_not_duplicated_across_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_PRODUCTS", 0)
    monkeypatch.setattr(vector_search, "PRODUCTS_PER_CELL", 32)
    vectors = np.random.default_rng(4).normal(size=(600, 3))
    k = 25
    products = spark.createDataFrame(
        [
            (f"p{p:03d}", "ab"[p % 2], 1.0, vector)
            for p, vector in enumerate(vectors.tolist())
        ],
        "product_id string, category string, category_weight double, vector array<double>",
    )
    queries = spark.createDataFrame(
        [
            (query, {"a": 0.5}, vectors[query].tolist(), -math.inf)
            for query in range(20)
        ],
        "query int, affinities map<string, double>, vector array<double>, floor double",
    )
    index = vector_search.build_product_index(products, k)
    actual = [
        row[:2]
        for row in vector_search.find_top_k_candidates(
            queries, index, ["query"], k
        ).collect()
    ]
    top_k = np.argsort(-vectors[:20] @ vectors.T - 0.5 * (np.arange(600) % 2 == 0))[
        :, :k
    ]
    assert {
        (query, f"p{p:03d}") for query, ids in enumerate(top_k) for p in ids
    } <= set(actual)
    assert len(actual) == len(set(actual))
