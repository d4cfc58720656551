"""Test the quantised index against dense scoring on synthetic catalogs with skewed categories."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aislerank.functions import quantised_search
from aislerank.functions.block_search import BlockSearch
from aislerank.functions.matrices import from_matrix, to_matrix
from aislerank.functions.quantised_search import (
    is_quantised,
    quantise_products,
    search_quantised_index,
)
from aislerank.functions.vector_search import broadcast_cones
from aislerank.operators import candidates
from aislerank.settings import DEFAULT_SETTINGS
from aislerank.sources.storage import materialise
from tests.test_candidates import CATALOG_SCHEMA

N_QUERIES = 100


def make_synthetic_products(n_products: int) -> pa.Table:
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [np.ones(n_products), rng.exponential(size=(n_products, 7)) - 1]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return pa.table(
        {
            "product_id": np.char.zfill(np.arange(n_products).astype(str), 6),
            "category": rng.geometric(0.06, n_products).astype(str),
            "category_weight": points[:, 0],
            "vector": from_matrix(points[:, 1:]),
        }
    )


def make_query_profiles(products: pa.Table) -> pa.Table:
    """Build queries from the first N_QUERIES products, adding an unknown category to each."""
    seed_products = products.slice(0, N_QUERIES)
    affinities = [
        {p["category"]: p["category_weight"], "gone": 1.0}
        for p in seed_products.to_pylist()
    ]
    return pa.table(
        {
            "query": np.arange(len(seed_products)),
            "affinities": pa.array(affinities, pa.map_(pa.string(), pa.float64())),
            "vector": seed_products["vector"],
        }
    )


def compute_dense_scores(products: pa.Table) -> np.ndarray:
    vectors = to_matrix(products["vector"])
    weights = products["category_weight"].to_numpy()
    category_codes = (
        products["category"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    same_category = category_codes[:N_QUERIES, None] == category_codes
    return vectors[:N_QUERIES] @ vectors.T + same_category * np.outer(
        weights[:N_QUERIES], weights
    )


def collect_shortlists(
    spark, products: pa.Table, index, k: int, **options
) -> pd.DataFrame:
    queries = spark.createDataFrame(make_query_profiles(products))
    results = search_quantised_index(queries, index, "query", k, **options).toPandas()
    return results.sort_values(["query", "rank"], ignore_index=True)


@pytest.mark.parametrize("n_products", [3_000, 30_000, 300_000])
def test_shortlists_have_high_recall(spark, n_products):
    products = make_synthetic_products(n_products)
    k = 50
    index = quantise_products(spark.createDataFrame(products), k)
    retrieved_ids = (
        collect_shortlists(spark, products, index, k)
        .product_id.astype(int)
        .to_numpy()
        .reshape(-1, k)
    )
    dense_scores = compute_dense_scores(products)
    kth_score = np.partition(dense_scores, -k, axis=1)[:, [-k]]
    assert all(len(set(ids)) == k for ids in retrieved_ids)
    assert (
        np.take_along_axis(dense_scores, retrieved_ids, axis=1) >= kth_score - 1e-9
    ).mean() >= 0.93

    if n_products == 300_000:
        queries = make_query_profiles(products)
        exact_search = BlockSearch(products)
        list(
            exact_search.best(
                queries.append_column("floor", [np.full(N_QUERIES, -np.inf)]),
                ["query"],
                k,
            )
        )
        cell_sizes = dict(index.selectExpr("cell", "size(product_ids)").collect())
        cones = broadcast_cones(index).value
        n_probes = quantised_search.N_PROBES
        probes = pa.concat_tables(
            quantised_search.select_probes(queries, cones, "query", n_probes)
        )
        assert (
            sum(cell_sizes.get(cell, 0) for cell in probes["cell"].to_pylist())
            < exact_search.n_scored / 2
        )


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(quantised_search, "MIN_PRODUCTS_PER_CELL", 16)
    monkeypatch.setattr(quantised_search, "PRODUCTS_PER_RUN", 200)


def test_full_scan_scores_are_within_quantisation_error(spark, small_cells):
    products, k = make_synthetic_products(900), 5
    index = materialise(quantise_products(spark.createDataFrame(products), k), "index")
    results = collect_shortlists(spark, products, index, k, n_probes=10**6)
    dense_scores = compute_dense_scores(products)
    # Each coordinate is off by at most half of 2/255, and queries are unit vectors.
    tolerance = np.sqrt(8) / 255
    assert (
        np.abs(
            results.score
            - dense_scores[results["query"], results.product_id.astype(int)]
        ).max()
        < tolerance
    )
    assert (
        np.abs(
            results.score.to_numpy().reshape(-1, k) + np.sort(-dense_scores)[:, :k]
        ).max()
        < tolerance
    )


def test_results_match_with_and_without_index_broadcast(
    spark, small_cells, monkeypatch
):
    # A third of the products duplicate one listing, making it the most common query target.
    products = make_synthetic_products(900)
    with_duplicates = products.take(
        np.where(np.arange(900) % 3 == 0, 0, np.arange(900))
    )
    products = with_duplicates.set_column(0, "product_id", products["product_id"])
    index = quantise_products(spark.createDataFrame(products), 5)
    broadcast_results = collect_shortlists(spark, products, index, 5, n_probes=3)
    assert broadcast_results.product_id[:5].astype(int).tolist() == [0, 3, 6, 9, 12]

    monkeypatch.setattr(quantised_search, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(quantised_search, "ROWS_PER_DENSE_TILE", 8)
    index = quantise_products(spark.createDataFrame(products).repartition(5), 5)
    pd.testing.assert_frame_equal(
        collect_shortlists(spark, products, index, 5, n_probes=3), broadcast_results
    )


@pytest.mark.parametrize("n_products", [0, 1, 4])
def test_returns_all_products_when_catalog_is_smaller_than_k(spark, n_products):
    products = make_synthetic_products(4)
    index = quantise_products(spark.createDataFrame(products).limit(n_products), 5)
    results = collect_shortlists(spark, products, index, 5)
    assert (
        len(results)
        == len(results.drop_duplicates(["query", "product_id"]))
        == 4 * n_products
    )


def test_fitted_retrieval_reuses_quantised_index(spark, monkeypatch):
    rng = np.random.default_rng(3)
    settings = replace(DEFAULT_SETTINGS, exact_search=False, list_length=5)
    catalog = [
        (f"p{p:02d}", f"c{p % 3}", *rng.normal(size=7).tolist()) for p in range(40)
    ]
    order_lines = spark.createDataFrame(
        [(f"u{n % 9}", f"p{n * 7 % 40:02d}", "South") for n in range(20)],
        "customer_unique_id string, product_id string, region string",
    )
    customer_regions = order_lines.select("customer_unique_id", "region").distinct()
    retrieval = candidates.build_retrieval(
        order_lines,
        spark.createDataFrame(catalog, CATALOG_SCHEMA),
        customer_regions,
        settings,
    )
    materialised = replace(
        retrieval, content_index=materialise(retrieval.content_index, "index")
    )
    assert is_quantised(materialised.content_index)

    monkeypatch.delattr(candidates, "quantise_products")
    assert (
        candidates.retrieve_candidates(
            customer_regions, materialised, settings
        ).personal.count()
        == 9 * 5
    )


@pytest.mark.parametrize("max_bytes", [0, 2**26])
def test_score_floor_only_drops_results_below_threshold(
    spark, small_cells, monkeypatch, max_bytes
):
    monkeypatch.setattr(quantised_search, "MAX_BROADCAST_BYTES", max_bytes)
    points = np.random.default_rng(1).normal(size=(320, 3)).tolist()
    products = spark.createDataFrame(
        [(f"p{n}", "toys", 0.5, point) for n, point in enumerate(points[20:])],
        "product_id string, category string, category_weight double, vector array<double>",
    )
    queries = spark.createDataFrame(
        [(n, {"toys": 0.5}, point, n / 3) for n, point in enumerate(points[:20])],
        "asker long, affinities map<string, double>, vector array<double>, floor double",
    )
    index = quantise_products(products, 8)
    unfiltered = search_quantised_index(
        queries.drop("floor"), index, "asker", 8
    ).collect()
    expected = sorted(row for row in unfiltered if row.score >= row.asker / 3)
    assert 0 < len(expected) < len(unfiltered)
    assert (
        sorted(search_quantised_index(queries, index, "asker", 8).collect()) == expected
    )
