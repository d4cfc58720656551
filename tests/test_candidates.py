"""Test candidate generators against dense matrices on histories skewed by resellers and best sellers."""

import json

import numpy as np
import pandas as pd
import pytest

from aislerank.functions import joins, vector_search
from aislerank.operators import candidates, exploration
from aislerank.sources.schemas import PRODUCT_ATTRIBUTES
from tests.comparison import assert_same_rows, run_sql

HISTORY_SCHEMA = "customer_unique_id string, product_id string"
CATALOG_SCHEMA = "product_id string, category string, " + ", ".join(
    f"{a} double" for a in PRODUCT_ATTRIBUTES
)


def collect_blended_lists(spark, history, catalog, k, weights) -> list[dict]:
    history = spark.createDataFrame(history, HISTORY_SCHEMA).checkpoint()
    vectors = candidates.embed_catalog(
        spark.createDataFrame(catalog, CATALOG_SCHEMA)
    ).checkpoint()
    members, baskets = candidates.deduplicate_histories(history)
    similarity = candidates.compute_item_similarity(history).checkpoint()
    top_k = candidates.rank_by_hybrid_score(baskets, similarity, vectors, k, weights)
    return members.join(top_k, "profile").toArrow().to_pylist()


def test_hybrid_scores_match_dense_reference_when_skewed_keys_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 8)
    monkeypatch.setattr(vector_search, "ROWS_PER_DENSE_TILE", 8)
    rng = np.random.default_rng(2)
    k = 4
    weights = [0.0, 0.25, 0.9]
    purchases = rng.random((150, 80)) < 0.03
    purchases[:50, 0], purchases[20:60, 1], purchases[-1, :60], purchases[:, 70:] = (
        True,
        True,
        True,
        False,
    )
    attributes = rng.normal(size=(80, 7))
    categories = rng.integers(4, size=80)
    attributes[65:], categories[65:] = attributes[0], categories[0]

    cooccurrence = purchases.T.astype(float) @ purchases
    norms = np.sqrt(np.maximum(np.diag(cooccurrence), 1))
    similarity = (cooccurrence - np.diag(np.diag(cooccurrence))) / np.outer(
        norms, norms
    )
    vectors = np.hstack(
        [np.eye(4)[categories], (attributes - attributes.mean(0)) / attributes.std(0)]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for customer in np.flatnonzero(purchases.any(axis=1)):
        cf, content = purchases[customer] @ similarity, vectors @ vectors[
            purchases[customer]
        ].mean(0)
        cf, content = [
            (s - s.mean()) / s.std() if s.std() else s for s in (cf, content)
        ]
        for weight in weights:
            scores = weight * cf + (1 - weight) * content
            for rank, p in enumerate(
                np.argsort(-scores.round(9), kind="stable")[:k], 1
            ):
                row = (f"u{customer}", str(weight), rank, f"p{p:02d}", float(scores[p]))
                expected.append(
                    dict(
                        zip(
                            [
                                "customer_unique_id",
                                "weight",
                                "rank",
                                "product_id",
                                "score",
                            ],
                            row,
                        )
                    )
                )

    history = [(f"u{customer}", f"p{p:02d}") for customer, p in np.argwhere(purchases)]
    catalog = [
        (f"p{p:02d}", f"c{categories[p]}", *attributes[p].tolist()) for p in range(80)
    ]
    actual = collect_blended_lists(spark, history, catalog, k, weights)
    assert_same_rows([row | {"weight": str(row["weight"])} for row in actual], expected)


def test_merging_best_sellers_reduces_candidates_and_preserves_ranking(spark):
    rng, k = np.random.default_rng(5), 5
    purchases = rng.random((300, 200)) < 0.01
    purchases[:200, 0], purchases[50:220, 1], purchases[120:240, 2] = True, True, True
    history = [(f"u{customer}", f"p{p:03d}") for customer, p in np.argwhere(purchases)]
    history = spark.createDataFrame(history, HISTORY_SCHEMA).checkpoint()
    members, baskets = candidates.deduplicate_histories(history)
    similarity = candidates.compute_item_similarity(history).checkpoint()

    def count_candidates(baskets, similarity) -> int:
        anchors = candidates.select_anchors(baskets, similarity).checkpoint()
        return candidates.generate_copurchase_candidates(
            baskets, anchors, similarity, k
        ).count()

    merged = candidates.merge_best_sellers(baskets, similarity, k)
    assert count_candidates(*merged) < count_candidates(baskets, similarity) / 3

    cooccurrence = purchases.T.astype(float) @ purchases
    norms = np.sqrt(np.maximum(np.diag(cooccurrence), 1))
    scores = purchases @ (
        (cooccurrence - np.diag(np.diag(cooccurrence))) / np.outer(norms, norms)
    )
    expected = [
        {
            "customer_unique_id": f"u{customer}",
            "rank": rank,
            "product_id": f"p{p:03d}",
            "score": s[p],
        }
        for customer, s in enumerate(scores)
        for rank, p in enumerate(np.argsort(-s.round(9), kind="stable")[:k], 1)
        if s[p] > 0
    ]
    top_k = candidates.rank_by_copurchase(baskets, similarity, k)
    assert_same_rows(members.join(top_k, "profile").toArrow().to_pylist(), expected)


def test_zero_variance_scores_are_not_standardised(spark):
    catalog = [(product, "same", *[None] * 7) for product in "ab"]
    assert_same_rows(
        collect_blended_lists(spark, [("u", "a"), ("u", "b")], catalog, 50, [0.25]),
        [
            {"rank": 1, "product_id": "a", "score": 1.0},
            {"rank": 2, "product_id": "b", "score": 1.0},
        ],
    )


def test_approximate_top_k_has_exact_scores_and_high_recall(spark, data_dir):
    actual = candidates.hybrid_topk_approx(spark, data_dir).toPandas()
    scores = pd.DataFrame(
        run_sql(data_dir, "SELECT * FROM catalog_scores WHERE basis = 'feature'")
    )
    kth_scores = scores.groupby("customer_unique_id").hybrid.apply(
        lambda s: s.nlargest(50).min()
    )
    joined = actual.merge(
        scores, on=["customer_unique_id", "product_id"], validate="one_to_one"
    )
    assert len(joined) == 50 * len(kth_scores)
    assert np.allclose(joined.score, joined.hybrid, rtol=0, atol=1e-9)
    assert (
        joined.score >= joined.customer_unique_id.map(kth_scores) - 1e-9
    ).mean() >= 0.9


def test_pca_scree_matches_product_feature_eigenvalues(spark, data_dir):
    products = pd.DataFrame(run_sql(data_dir, "SELECT * FROM product_features"))
    values = products[exploration.PCA_COLUMNS].astype(float)
    standardised = ((values - values.mean()) / values.std(ddof=0)).fillna(0)
    variances = np.linalg.eigvalsh(standardised.cov())[::-1]
    scree = (
        exploration.product_pca_scree(spark, data_dir)
        .toPandas()
        .sort_values("component")
    )
    assert np.allclose(
        scree.variance_ratio, variances / variances.sum(), rtol=0, atol=1e-9
    )
    assert scree.needed_for_90.sum() == (scree.cumulative_ratio < 0.9).sum() + 1


def test_duplicate_histories_share_a_compact_profile_key(spark):
    rows = [(f"u{n}", f"p{p}") for n in range(60) for p in (n % 20, 20 + n % 4)]
    history = spark.createDataFrame(rows, ["customer_unique_id", "product_id"])
    members, baskets = candidates.deduplicate_histories(history)
    profiles = {row.profile for row in members.collect()}
    assert len(profiles) == 20 and max(map(len, profiles)) <= 8
    restored = members.join(baskets, "profile").select(history.columns)
    assert sorted(map(tuple, restored.collect())) == sorted(rows)
