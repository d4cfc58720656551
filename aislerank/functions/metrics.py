"""Exact ranking and classification metrics for datasets of any size."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    get,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    try_divide,
    when,
)

from aislerank.functions.joins import add_bloom_filter_flag
from aislerank.functions.statistics import column_quantiles, add_running_totals
from aislerank.settings import TIE_DECIMALS

TOP_N = 10
THRESHOLD_LEVELS = [0.5 + 0.025 * step for step in range(19)]


def collect_purchases_by_person(purchases: DataFrame) -> DataFrame:
    """Aggregate distinct purchases per customer into the product set `held` and its size `n_held`.

    Joining this to recommendations on the customer alone keeps each list in one partition, and the
    shuffle hash join avoids a sort.
    """
    return (
        purchases.groupBy("customer_unique_id")
        .agg(count("*").alias("n_held"), collect_set("product_id").alias("held"))
        .hint("shuffle_hash")
    )


def is_purchased() -> Column:
    """Check whether the row's product is in `held` from `collect_purchases_by_person`.

    The result is false if the customer has no purchases.
    """
    return coalesce(array_contains("held", col("product_id")), lit(False))


def prune_definite_misses(
    recommendations: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Keep only each list's first row and its possible hits.

    This leaves far fewer rows without changing the result of `compute_ranking_metrics`.
    """
    return (
        add_bloom_filter_flag(
            recommendations, ground_truth, ["customer_unique_id", "product_id"]
        )
        .filter(col("may_match") | (coalesce("rank", lit(1)) == 1))
        .drop("may_match")
    )


def compute_ranking_metrics(
    recommendations: DataFrame,
    ground_truth: DataFrame,
    keys: list[str],
    depths: tuple[int, ...] = (TOP_N,),
) -> DataFrame:
    """Evaluate each customer's recommendations against their subsequent purchases.

    Args:
        recommendations: the keys, `customer_unique_id`, 1-based `rank` and `product_id`.
        ground_truth: distinct pairs of `customer_unique_id` and `product_id`. Customers with no
            pairs are not evaluated.

    Returns:
        Per keys and customer, `hit_K` and `recall_K` for each depth K, `mrr` and `ndcg_10`.
    """
    hit_rank = col("hit_rank")
    hit_stats = (
        recommendations.join(
            collect_purchases_by_person(ground_truth), "customer_unique_id"
        )
        .withColumn("hit_rank", when(is_purchased(), col("rank")))
        .groupBy(*keys, "customer_unique_id", "n_held")
        .agg(
            *[count_if(hit_rank <= depth).alias(f"found_{depth}") for depth in depths],
            F.min(hit_rank).alias("first_hit"),
            F.sum(when(hit_rank <= TOP_N, 1 / log2(hit_rank + 1))).alias("dcg"),
        )
    )
    ideal_dcgs = itertools.accumulate(
        1 / math.log2(rank + 1) for rank in range(1, TOP_N + 1)
    )
    idcg = element_at(lit(list(ideal_dcgs)), least("n_held", lit(TOP_N)).cast("int"))
    return hit_stats.select(
        *keys,
        "customer_unique_id",
        *[
            (col(f"found_{depth}") > 0).cast("int").alias(f"hit_{depth}")
            for depth in depths
        ],
        *[
            (col(f"found_{depth}") / col("n_held")).alias(f"recall_{depth}")
            for depth in depths
        ],
        coalesce(1 / col("first_hit"), lit(0.0)).alias("mrr"),
        coalesce(col("dcg") / idcg, lit(0.0)).alias(f"ndcg_{TOP_N}"),
    )


def compute_score_curve(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Count `pos` and `neg` labels per distinct score, with running totals by descending score.

    Scores are rounded to nine decimals before grouping. The result is a cheap view of a checkpoint.
    """
    counts = predictions.groupBy(
        *keys, F.round("score", TIE_DECIMALS).alias("score")
    ).agg(
        count_if(col("label") == 1).alias("pos"),
        count_if(col("label") != 1).alias("neg"),
    )
    return add_running_totals(
        counts.withColumn("depth", -col("score")), keys, ["depth"], ["pos", "neg"]
    )


def compute_classification_metrics(
    predictions: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    """Compute ROC AUC, average precision and threshold metrics per group from `score` and `label`.

    The areas are exact: tied scores count half in the ROC AUC, and nothing is binned or
    interpolated. Undefined metrics are null, except F1, which defaults to 0.
    """
    pos, neg = col("pos"), col("neg")
    cumulative_pos = col("pos_before") + pos
    cumulative_neg = col("neg_before") + neg
    is_selected = col("score") >= round(threshold, TIE_DECIMALS)
    totals = (
        compute_score_curve(predictions, keys)
        .groupBy(*keys)
        .agg(
            F.sum(pos).alias("n_pos"),
            F.sum(neg).alias("n_neg"),
            F.sum(when(is_selected, pos)).alias("true_pos"),
            F.sum(when(is_selected, neg)).alias("false_pos"),
            F.sum(neg * (col("pos_before") + pos / 2)).alias("ordered_pairs"),
            F.sum(pos * (cumulative_pos / (cumulative_pos + cumulative_neg))).alias(
                "precisions"
            ),
        )
        .fillna(0, ["n_pos", "n_neg", "true_pos", "false_pos"])
    )
    n_pos, n_neg = col("n_pos"), col("n_neg")
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    tpr = try_divide(true_pos, n_pos)
    return totals.select(
        *keys,
        (n_pos + n_neg).alias("n"),
        "n_pos",
        "true_pos",
        try_divide("ordered_pairs", n_pos.cast("double") * n_neg).alias("roc_auc"),
        try_divide("precisions", n_pos).alias("average_precision"),
        coalesce(
            try_divide(2 * true_pos, true_pos + false_pos + n_pos), lit(0.0)
        ).alias("f1"),
        ((tpr + 1 - try_divide(false_pos, n_neg)) / 2).alias("balanced_accuracy"),
        try_divide(true_pos + false_pos, n_pos + n_neg).alias("selection_rate"),
        tpr.alias("tpr"),
    )


def evaluate_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute F1 at 19 quantiles of the checkpointed scores and flag the first maximum as `chosen`."""
    thresholds = column_quantiles(predictions, ["score"], THRESHOLD_LEVELS)["score"]
    is_selected = col("score") >= F.round("tau", TIE_DECIMALS)
    threshold_counts = (
        predictions.groupBy(F.round("score", TIE_DECIMALS).alias("score"))
        .agg(count("*").alias("n"), F.sum("label").alias("pos"))
        .select(
            "*", posexplode(lit(thresholds).cast("array<double>")).alias("step", "tau")
        )
        .groupBy("step", "tau")
        .agg(
            F.sum(when(is_selected, col("n")).otherwise(0)).alias("n_selected"),
            F.sum(when(is_selected, col("pos")).otherwise(0)).alias("true_pos"),
            F.sum("pos").alias("n_pos"),
        )
    )
    f1 = try_divide(2 * col("true_pos"), col("n_selected") + col("n_pos"))
    return threshold_counts.select(
        "step",
        get(lit(THRESHOLD_LEVELS), "step").alias("quantile_level"),
        "tau",
        "n_selected",
        coalesce(f1, lit(0.0)).alias("f1"),
    ).withColumn("chosen", row_number().over(Window.orderBy(desc("f1"), "step")) == 1)
