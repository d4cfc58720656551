"""Test that long recommendation lists are evaluated against purchases with minimal shuffling."""

import pytest
from pyspark.sql.functions import lit
from aislerank.functions.metrics import prune_definite_misses, compute_ranking_metrics
from aislerank.operators import cleaning, monitoring
from aislerank.settings import DEFAULT_SETTINGS
from tests.query_plans import get_physical_plan


def test_ranking_metrics_avoid_sort_and_extra_shuffle(spark):
    recommendations = spark.createDataFrame(
        [(customer, rank, f"p{rank}") for customer in "uvw" for rank in range(1, 21)],
        "customer_unique_id string, rank int, product_id string",
    ).withColumn("generator", lit("any"))
    ground_truth = spark.createDataFrame(
        [("u", "p4"), ("u", "p15"), ("u", None), ("v", None)],
        "customer_unique_id string, product_id string",
    )
    metrics = compute_ranking_metrics(recommendations, ground_truth, ["generator"])
    actual = {
        row.customer_unique_id: (row.hit_10, row.recall_10, row.mrr)
        for row in metrics.collect()
    }
    assert actual == {"u": pytest.approx((1, 1 / 3, 0.25)), "v": (0, 0, 0)}

    plan = get_physical_plan(metrics)
    assert plan.count("Exchange") == 2 and "Sort" not in plan


def test_pruning_definite_misses_reduces_rows_and_preserves_metrics(spark):
    rows = [(f"u{n}", rank, f"p{rank}") for n in range(200) for rank in range(1, 101)]
    recommendations = spark.createDataFrame(
        [*rows, ("empty", None, None)],
        "customer_unique_id string, rank int, product_id string",
    )
    ground_truth = spark.createDataFrame(
        [*[(f"u{n}", f"p{n}") for n in range(200)], ("empty", "p1"), ("u7", None)],
        "customer_unique_id string, product_id string",
    )
    pruned = prune_definite_misses(recommendations, ground_truth)
    assert pruned.count() < len(rows) / 20
    expected = sorted(
        compute_ranking_metrics(recommendations, ground_truth, [], (10, 100)).collect()
    )
    assert len(expected) == 201
    assert (
        sorted(compute_ranking_metrics(pruned, ground_truth, [], (10, 100)).collect())
        == expected
    )


def test_slots_are_filtered_before_joining_orders(spark, tiny_dir):
    slots = (
        cleaning.buyer_lines(spark, tiny_dir, DEFAULT_SETTINGS.holdout_window)
        .selectExpr(
            "customer_unique_id", "product_id", "order_purchase_timestamp served_at"
        )
        .dropna()
    )
    unconverted = slots.withColumn("product_id", lit("unsold"))
    converted = monitoring.filter_converted_slots(
        spark, tiny_dir, slots.union(unconverted)
    )
    assert "filter_bits" in get_physical_plan(converted)
    assert sorted(converted.collect()) == sorted(slots.collect()) != []
