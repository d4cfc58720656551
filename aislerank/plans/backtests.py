"""Rolling-origin backtest: rebuild the recommender and evaluate policies at several cutoffs.

A policy can win on a single holdout window by chance, so it should only ship if it also performs
well on others. Orders are cleaned and joined once for all cutoffs and partitioned by month, so each
cutoff reads only the partitions it needs.
"""

import functools
import json
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.metrics import TOP_N, compute_ranking_metrics
from aislerank.functions.statistics import bootstrap_paired_intervals
from aislerank.operators.cleaning import (
    assert_before_cutoff,
    buyer_lines,
    complete_catalog,
    customer_geo,
    reviews_before,
    zip_centroids,
)
from aislerank.operators.fairness import (
    EXPOSURE_METRICS,
    audit_recommendation_lists,
    build_backtest_catalog,
    reserve_exploration_slots,
)
from aislerank.operators.ranking import (
    AdditiveRanker,
    Backtest,
    Ranker,
    fit_retrieval_and_features,
)
from aislerank.settings import DEFAULT_SETTINGS, Period, Settings
from aislerank.sources.storage import new_run_directory, write_document

CUTOFFS = (date(2017, 9, 1), date(2017, 12, 1), date(2018, 3, 1))
POLICIES = ["stage1", "cold_only", "reserved"]
METRICS = ["hit_10", "recall_10", "ndcg_10", "mrr"]


def add_months(day: date, n_months: int) -> date:
    """Add months to a date, rolling over to the 1st of the next month if the day doesn't exist."""
    year, month = divmod(12 * day.year + day.month - 1 + n_months, 12)
    try:
        return date(year, month + 1, day.day)
    except ValueError:
        return date(year, month + 2, 1)


def write_monthly_lines(
    spark: SparkSession, data_dir: str, period: Period, path: str
) -> DataFrame:
    """Write the period's delivered lines with buyer and latest review, partitioned by `month`."""
    lines = (
        buyer_lines(spark, data_dir, period)
        .join(reviews_before(spark, data_dir, period.end), "order_id", "left")
        .withColumn("month", trunc(to_date("order_purchase_timestamp"), "month"))
    )
    lines.hint("rebalance", "month").write.mode("overwrite").partitionBy(
        "month"
    ).parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def lines_in(monthly_lines: DataFrame, period: Period) -> DataFrame:
    """Filter order lines to a period, using partition pruning to skip other months."""
    month = col("month")
    purchased_at = col("order_purchase_timestamp")
    return (
        monthly_lines.filter(
            (month >= period.start.replace(day=1)) & (month < period.end)
        )
        .filter((purchased_at >= period.start) & (purchased_at < period.end))
        .drop("month")
    )


def get_lines_as_of_cutoff(monthly_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the feature window's order lines, checkpointed and checked for data leakage.

    Reviews created on or after the cutoff are set to null.
    """
    is_before_cutoff = col("review_creation_date") < settings.cutoff
    review_cols = ["review_score", "review_creation_date"]
    lines = (
        lines_in(monthly_lines, settings.feature_window)
        .withColumns({name: when(is_before_cutoff, col(name)) for name in review_cols})
        .checkpoint()
    )
    assert_before_cutoff(
        lines, ["order_purchase_timestamp", "review_creation_date"], settings.cutoff
    )
    return lines


def build_policy_lists(backtest: Backtest, settings: Settings) -> DataFrame:
    """Build the top-10 recommendation lists for each `variant`.

    'baseline' re-ranks for all customers, 'stage1' skips re-ranking, 'cold_only' re-ranks only for
    cold-start customers, and 'reserved' uses their last three slots for exploration.
    """
    retrieval_rank = col("stage1_rank") + 1
    is_warm = col("route") == "hybrid_only"
    ranks = {
        "baseline": col("rank"),
        "stage1": retrieval_rank,
        "cold_only": when(is_warm, retrieval_rank).otherwise(col("rank")),
    }
    keys = ["customer_unique_id", "product_id"]
    reserved = reserve_exploration_slots(backtest, settings).select(
        *keys, lit("reserved"), "slot"
    )
    return (
        backtest.scored.select(
            *keys, *[rank.alias(name) for name, rank in ranks.items()]
        )
        .unpivot(keys, list(ranks), "variant", "rank")
        .filter(col("rank") <= TOP_N)
        .union(reserved)
    )


def _compute_metrics_by_customer(slots: DataFrame, backtest: Backtest) -> DataFrame:
    """Return one row per buyer and `metric`, with a column per variant. Empty lists are misses."""
    variants = ["baseline", *POLICIES]
    pivoted_metrics = (
        compute_ranking_metrics(slots, backtest.purchases, ["variant"])
        .groupBy("customer_unique_id")
        .pivot("variant", variants)
        .agg(*[F.max(metric).cast("double").alias(metric) for metric in METRICS])
    )
    metric_structs = [
        struct(lit(m).alias("metric"), *[col(f"{v}_{m}").alias(v) for v in variants])
        for m in METRICS
    ]
    return (
        backtest.candidates.routes.join(pivoted_metrics, "customer_unique_id", "left")
        .fillna(0)
        .select(inline(array(metric_structs)))
    )


def run_rolling_backtests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: tuple[date, ...] = CUTOFFS,
    n_months: int = 3,
    ranker: Ranker | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest three policies against baseline re-ranking over the `n_months` after each cutoff.

    Returns one row per `cutoff` and `metric` with the baseline mean over that window's buyers and
    each policy's difference from it, all with 95% bootstrap intervals paired by customer. These
    are null if the window has no buyers. The job fails if a feature would use data from on or
    after its cutoff.

    Writes the top-10 lists to `lists` and their exposure metrics to `exposure.json`.
    """
    if not cutoffs or n_months < 1:
        raise ValueError("a backtest needs a cutoff, and at least one month after it")
    output_dir = output_dir or new_run_directory(spark, "fresh_windows")
    ranker = ranker or AdditiveRanker.load(spark, f"{data_dir}/ranker_terms.parquet")
    cutoffs = sorted(set(cutoffs))
    full_period = Period(settings.feature_start, add_months(cutoffs[-1], n_months))
    monthly_lines, *lookups = run_concurrently(
        spark,
        lambda: write_monthly_lines(
            spark, data_dir, full_period, f"{output_dir}/monthly_lines"
        ),
        lambda: complete_catalog(spark, data_dir).checkpoint(),
        customer_geo(spark, data_dir).checkpoint,
        zip_centroids(spark, data_dir).checkpoint,
    )

    def run_fold(cutoff: date) -> tuple[DataFrame, list[dict]]:
        # No ranker is trained here, so the label window serves as the evaluation window.
        end = add_months(cutoff, n_months)
        fold_settings = replace(
            settings, label_start=cutoff, holdout_start=end, holdout_end=date.max
        )
        eval_pairs = lines_in(monthly_lines, fold_settings.label_window).select(
            "customer_unique_id", "product_id"
        )
        lines, purchases = run_concurrently(
            spark,
            lambda: get_lines_as_of_cutoff(monthly_lines, fold_settings),
            eval_pairs.dropna().distinct().checkpoint,
        )
        buyers = purchases.select("customer_unique_id").distinct()
        stages = fit_retrieval_and_features(
            spark, data_dir, lines, *lookups, buyers, fold_settings
        )
        backtest = Backtest(*stages, ranker, purchases)

        def write_lists() -> DataFrame:
            lists = build_policy_lists(backtest, fold_settings)
            path = f"{output_dir}/lists/cutoff={cutoff}"
            lists.write.mode("overwrite").parquet(path)
            return spark.read.schema(lists.schema).parquet(path)

        slots, products = run_concurrently(
            spark, write_lists, lambda: build_backtest_catalog(backtest)
        )
        (small_seller_share,) = products.agg(
            avg(col("is_small_sold").cast("int"))
        ).first()
        audit = audit_recommendation_lists(
            slots, ["baseline", *POLICIES], purchases, products
        )
        audit = audit.select(
            "variant", "n_persons", "n_slots", *EXPOSURE_METRICS
        ).collect()
        return (
            _compute_metrics_by_customer(slots, backtest).withColumn(
                "cutoff", lit(cutoff)
            ),
            [
                row.asDict() | {"catalog_small_share": small_seller_share}
                for row in sorted(audit)
            ],
        )

    metrics, audits = zip(
        *run_concurrently(
            spark, *[functools.partial(run_fold, cutoff) for cutoff in cutoffs]
        )
    )
    exposure = dict(zip(map(str, cutoffs), audits))
    write_document(spark, f"{output_dir}/exposure.json", json.dumps(exposure, indent=2))

    keys = ["cutoff", "metric"]
    intervals = bootstrap_paired_intervals(
        functools.reduce(DataFrame.union, metrics),
        keys,
        "baseline",
        POLICIES,
        settings.seed,
    )
    aliases = {
        "baseline.mean": "mean_value",
        "baseline.lo": "mean_lo",
        "baseline.hi": "mean_hi",
    }
    for policy in POLICIES:
        for field, suffix in [("mean", "diff"), ("lo", "lo"), ("hi", "hi")]:
            aliases[f"{policy}.{field}"] = f"{policy}_{suffix}"
    return (
        spark.range(1)
        .select(explode(lit(cutoffs)).alias("cutoff"))
        .withColumn("metric", explode(lit(METRICS)))
        .join(intervals, keys, "left")
        .select(
            *keys,
            coalesce("n", lit(0)).alias("n_persons"),
            *[col(field).alias(name) for field, name in aliases.items()],
        )
    )
