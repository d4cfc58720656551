"""Tests for customers who bought several best sellers with neighbour lists too long to scan."""

import numpy as np
import pytest

from aislerank.functions import joins, shared_neighbours
from aislerank.operators import candidates
from tests.comparison import assert_same_rows
from tests.test_candidates import CATALOG_SCHEMA, HISTORY_SCHEMA

N_BEST_SELLERS = 12
K = 3


def make_synthetic_purchases(
    n_tail_products: int, n_mixed_customers: int
) -> np.ndarray:
    """Build a boolean customer-by-product purchase matrix.

    Each long-tail product is co-purchased with one best seller, or two for every tenth product.
    Mixed customers buy two to four best sellers.
    """
    rng = np.random.default_rng(7)
    purchases = np.zeros(
        (n_tail_products + n_mixed_customers, N_BEST_SELLERS + n_tail_products), bool
    )
    for tail_idx in range(n_tail_products):
        best_sellers = rng.choice(
            N_BEST_SELLERS, 1 + (tail_idx % 10 == 0), replace=False
        )
        purchases[tail_idx, [*best_sellers, N_BEST_SELLERS + tail_idx]] = True
    for customer in range(n_tail_products, len(purchases)):
        purchases[
            customer, rng.choice(N_BEST_SELLERS, rng.integers(2, 5), replace=False)
        ] = True
    return purchases


def fit(spark, purchases: np.ndarray) -> tuple:
    rows = [(f"u{customer}", f"p{p:04d}") for customer, p in np.argwhere(purchases)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA).checkpoint()
    return (
        *candidates.deduplicate_histories(history),
        candidates.compute_item_similarity(history).checkpoint(),
    )


def compute_dense_copurchase_scores(purchases: np.ndarray) -> np.ndarray:
    cooccurrence = purchases.T.astype(float) @ purchases
    norms = np.sqrt(np.maximum(np.diag(cooccurrence), 1))
    return purchases @ (
        (cooccurrence - np.diag(np.diag(cooccurrence))) / np.outer(norms, norms)
    )


def get_top_k_rows(scores: np.ndarray) -> list[dict]:
    return [
        {
            "customer_unique_id": f"u{customer}",
            "rank": rank,
            "product_id": f"p{p:04d}",
            "score": s[p],
        }
        for customer, s in enumerate(scores)
        for rank, p in enumerate(np.argsort(-s.round(9), kind="stable")[:K], 1)
    ]


@pytest.fixture(scope="module")
def bought() -> np.ndarray:
    """Return a purchase matrix with two edge-case customers.

    One bought more than MAX_ANCHORS best sellers; the other bought a product with no neighbours.
    """
    purchases = np.pad(make_synthetic_purchases(300, 25), [(0, 2), (0, 1)])
    purchases[-2, : candidates.MAX_ANCHORS + 3], purchases[-1, -1] = True, True
    return purchases


def test_copurchase_ranking_equals_dense_scoring_with_tiled_pairs(
    spark, bought, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 4)
    members, baskets, similarity = fit(spark, bought)
    ranked = candidates.rank_by_copurchase(baskets, similarity, K)
    expected = [
        row
        for row in get_top_k_rows(compute_dense_copurchase_scores(bought))
        if row["score"] > 0
    ]
    assert_same_rows(members.join(ranked, "profile").toArrow().to_pylist(), expected)


def test_blend_equals_dense_scoring(spark, bought):
    rng = np.random.default_rng(8)
    n_products = bought.shape[1]
    attributes = rng.normal(size=(n_products, 7))
    categories = rng.integers(4, size=n_products)
    vectors = np.hstack(
        [np.eye(4)[categories], (attributes - attributes.mean(0)) / attributes.std(0)]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    content_scores = bought @ vectors @ vectors.T / bought.sum(axis=1, keepdims=True)
    cf_scores, content_scores = [
        np.array([(s - s.mean()) / s.std() if s.std() else s for s in scores])
        for scores in (compute_dense_copurchase_scores(bought), content_scores)
    ]

    rows = [
        (f"p{p:04d}", f"c{categories[p]}", *attributes[p].tolist())
        for p in range(n_products)
    ]
    embeddings = candidates.embed_catalog(
        spark.createDataFrame(rows, CATALOG_SCHEMA)
    ).checkpoint()
    members, baskets, similarity = fit(spark, bought)
    ranked = candidates.rank_by_hybrid_score(
        baskets, similarity, embeddings, K, [0.25, 0.6]
    )
    actual = members.join(ranked, "profile").toArrow().to_pylist()
    for weight in (0.25, 0.6):
        rows_for_weight = [row for row in actual if row["weight"] == weight]
        assert_same_rows(
            rows_for_weight,
            get_top_k_rows(weight * cf_scores + (1 - weight) * content_scores),
        )


def test_candidate_count_scales_linearly_with_history_size(spark):
    def get_row_counts(scale: int) -> np.ndarray:
        purchases = make_synthetic_purchases(300 * scale, 25 * scale)
        _, baskets, similarity = fit(spark, purchases)
        counts = []
        for long_list_threshold in (candidates.HEADS_PER_LONG_LIST * K, np.inf):
            anchors = candidates.select_anchors(
                baskets, similarity, long_list_threshold
            ).checkpoint()
            counts.append(
                candidates.generate_copurchase_candidates(
                    baskets, anchors, similarity, K
                ).count()
            )
        return np.array([purchases.sum(), *counts])

    history_growth, pruned_growth, single_anchor_growth = get_row_counts(
        6
    ) / get_row_counts(1)
    assert pruned_growth < 1.25 * history_growth
    assert single_anchor_growth > 2.5 * history_growth


@pytest.mark.parametrize("exact", [True, False])
def test_blend_does_not_checkpoint_one_row_per_recommendation(
    spark, monkeypatch, exact
):
    rng = np.random.default_rng(9)
    k = 20
    purchases = np.eye(200, dtype=bool)
    purchases[:60, 0] = True
    rows = [
        (f"p{p:04d}", f"c{p % 4}", *rng.normal(size=7).tolist())
        for p in range(len(purchases))
    ]
    embeddings = candidates.embed_catalog(
        spark.createDataFrame(rows, CATALOG_SCHEMA)
    ).checkpoint()
    _, baskets, similarity = fit(spark, purchases)
    index = candidates.index_catalog(embeddings, k, exact)
    checkpointed_dfs = []
    original_checkpoint = type(baskets).checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(type(baskets), "checkpoint", record_checkpoint)
    ranked = candidates.rank_by_hybrid_score(
        baskets, similarity, embeddings, k, [0.25], exact, index
    )
    assert ranked.count() == k * len(purchases)
    assert max(df.count() for df in checkpointed_dfs) < 2 * len(purchases)


def test_rankings_are_exact_across_shards_and_tiles(spark, bought, monkeypatch):
    monkeypatch.setattr(shared_neighbours, "ENTRIES_PER_SHARD", 300)
    monkeypatch.setattr(shared_neighbours, "LISTS_PER_TILE", 400)
    test_blend_equals_dense_scoring(spark, bought)


def test_large_neighbour_overlap_yields_only_top_k_candidates(spark):
    similarity = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') product_id",
        "string(id div 2) other_product_id",
        "1 / (2 + id div 2) similarity",
    )
    baskets = spark.createDataFrame(
        [("u", "a"), ("u", "b")], "profile string, product_id string"
    )
    anchors = candidates.select_anchors(baskets, similarity, K).checkpoint()
    candidate_rows = candidates.generate_copurchase_candidates(
        baskets, anchors, similarity, K
    ).collect()
    expected = [
        ("u", str(p), n_lists / (2 + p)) for p in range(K) for n_lists in (1, 1, 2)
    ]
    assert sorted(candidate_rows) == expected
