"""Test that a popularity penalty sweep shuffles each scored pair once, regardless of sweep size."""

from aislerank.operators.fairness import apply_popularity_penalties
from tests.query_plans import get_physical_plan


def test_pairs_are_exploded_by_penalty_after_last_shuffle(spark):
    scored = spark.createDataFrame(
        [("u", "hit", 0.6), ("u", "rare", 0.5)],
        "customer_unique_id string, product_id string, score double",
    )
    popularity = spark.createDataFrame(
        [("hit", 1.0)], "product_id string, pop_pct double"
    )
    reranked = apply_popularity_penalties(scored, popularity, (0.0, 0.4))
    top_by_penalty = {
        row.penalty: row.product_id for row in reranked.collect() if row.rank == 1
    }
    assert top_by_penalty == {0.0: "hit", 0.4: "rare"}

    plan_after_explode, _ = get_physical_plan(reranked).split("Generate", 1)
    assert "Exchange" not in plan_after_explode
