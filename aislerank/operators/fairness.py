"""Audit recommendation fairness and exposure, and evaluate mitigations.

Customers are compared by region, the only proxy for income in the data. Sellers are compared
by their exposure in top-10 lists. Recommendations come from the request log (what was actually
served) or from a backtest (what the rebuilt recommender would serve).
"""

import functools
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.joins import ROWS_PER_LOOKUP_TILE, cut_into_tiles
from aislerank.functions.metrics import (
    TOP_N,
    is_purchased,
    collect_purchases_by_person,
    compute_ranking_metrics,
    compute_score_curve,
    compute_classification_metrics,
    evaluate_thresholds,
)
from aislerank.functions.statistics import (
    bootstrap_interval,
    bootstrap_interval_from_counts,
)
from aislerank.operators.candidates import (
    Candidates,
    count_buyers,
    run_first_stage,
    add_popularity_percentile,
)
from aislerank.operators.cleaning import buyer_lines, customer_geo, purchases_in
from aislerank.operators.features import get_primary_sellers, compute_seller_sizes
from aislerank.operators.models import Boosting, fit_model
from aislerank.operators.ranking import (
    RANKER_FEATURES,
    REGION_FEATURES,
    AdditiveRanker,
    Backtest,
    build_retrieval_and_features,
    build_labelled_matrix,
    build_pair_matrix,
    run_backtest,
)
from aislerank.operators.training import prepare_training_data
from aislerank.settings import DEFAULT_SETTINGS, TIE_DECIMALS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import materialise

# Rates for groups below these sizes are too noisy to report.
MIN_GROUP_ROWS = 30
MIN_GROUP_POSITIVES = 20

TPR_STEPS = 1000
GEOGRAPHY_FEATURES = [*REGION_FEATURES, "same_state", "distance_km"]

PENALTIES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4)
MIN_PERCENT_OF_HITS = 95
N_EXPLORED = 15
N_RESERVED = 3
LORENZ_POINTS = 100

EXPOSURE_METRICS = [
    "hit_10",
    "ndcg_10",
    "gini",
    "longtail_share",
    "coverage",
    "small_seller_share",
]


# Served recommendations


def _label_logged_lists(
    spark: SparkSession, data_dir: str, purchases: DataFrame
) -> DataFrame:
    """Return each buyer's first served list, ranked by score and labelled with their purchases."""
    requests = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    first_request = min_by(
        struct("request_id", "route", "shown"), struct("served_at", "request_id")
    )
    rank_window = Window.partitionBy("customer_unique_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        requests.filter(col("http_status") == 200)
        .groupBy("customer_unique_id")
        .agg(first_request.alias("first"))
        .join(purchases, "customer_unique_id", "left_semi")
        .join(customer_geo(spark, data_dir), "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            "region",
            "first.request_id",
            "first.route",
            inline("first.shown"),
        )
        .dropna(subset=["product_id", "score"])
        .groupBy("customer_unique_id", "product_id", "request_id", "route", "region")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .join(
            purchases.withColumn("label", lit(1)),
            ["customer_unique_id", "product_id"],
            "left",
        )
        .select(
            "customer_unique_id",
            "product_id",
            "request_id",
            "route",
            "score",
            "rank",
            coalesce("label", lit(0)).alias("label"),
            coalesce("region", lit("unknown")).alias("region"),
        )
    )


def label_logged_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each holdout buyer's first served list with their holdout purchases."""
    purchases = purchases_in(spark, data_dir, settings.holdout_window).checkpoint()
    return _label_logged_lists(spark, data_dir, purchases)


def evaluate_served_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute classification metrics for the served scores against holdout purchases."""
    scored = label_logged_candidates(spark, data_dir, settings)
    return compute_classification_metrics(scored, [], settings.threshold).select(
        "n", "n_pos", "roc_auc", "average_precision", "f1", "balanced_accuracy"
    )


def select_f1_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the threshold that maximises F1 among 19 quantiles of the served scores."""
    scored = label_logged_candidates(spark, data_dir, settings)
    return evaluate_thresholds(scored.select("score", "label").checkpoint())


# Regional fairness


def compute_retrieval_metrics_by_region(
    candidates: Candidates, purchases: DataFrame
) -> DataFrame:
    """Compute the candidate purchase rate and first-stage recall for each region."""
    join_keys = ["customer_unique_id", "product_id"]
    candidate_counts = (
        candidates.rows()
        .join(purchases.withColumn("bought", lit(True)), join_keys, "left")
        .groupBy("region")
        .agg(count("*").alias("n_pairs"), count("bought").alias("n_pos"))
    )
    return (
        purchases.groupBy("customer_unique_id")
        .agg(count("*").alias("n"))
        .join(candidates.routes, "customer_unique_id")
        .groupBy("region")
        .agg(count("*").alias("n_persons"), F.sum("n").alias("n_purchases"))
        .join(candidate_counts, "region", "left")
        .fillna({"n_pairs": 0, "n_pos": 0})
        .withColumn("base_rate", try_divide("n_pos", "n_pairs"))
        .withColumn("stage1_recall", col("n_pos") / col("n_purchases"))
    )


def report_regional_retrieval_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report first-stage retrieval recall on holdout purchases by region."""
    purchases = purchases_in(spark, data_dir, settings.holdout_window).checkpoint()
    buyers = purchases.select("customer_unique_id").distinct()
    _, candidates = run_first_stage(spark, data_dir, buyers, settings)
    return compute_retrieval_metrics_by_region(candidates, purchases)


def audit_groups(scored: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    """Compute each group's rates at the threshold and its AUC; null if the group is too small."""
    n = col("n")
    n_pos = col("n_pos")
    true_pos = col("true_pos")
    has_min_rows = n >= MIN_GROUP_ROWS
    has_min_positives = has_min_rows & (n_pos >= MIN_GROUP_POSITIVES)
    tpr_interval = bootstrap_interval_from_counts(
        lit(0), n_pos - true_pos, true_pos, settings.seed
    )
    return (
        compute_classification_metrics(scored, keys, settings.threshold)
        .withColumn("interval", tpr_interval)
        .select(
            *keys,
            "n",
            "n_pos",
            (n_pos / n).alias("base_rate"),
            when(has_min_rows, col("selection_rate")).alias("selection_rate"),
            when(has_min_positives, col("tpr")).alias("tpr"),
            when(has_min_positives, col("interval.lo")).alias("tpr_lo"),
            when(has_min_positives, col("interval.hi")).alias("tpr_hi"),
            when(has_min_positives, col("roc_auc")).alias("auc"),
        )
    )


def audit_regions(scored: DataFrame, settings: Settings) -> DataFrame:
    """Run `audit_groups` by region.

    If any region is too small to report a TPR, also include a grouping that merges North and
    Northeast.
    """
    region = col("region")
    merged_region = when(region.isin("North", "Northeast"), "N+NE").otherwise(region)
    groups = explode(create_map(lit("regions"), region, lit("merged"), merged_region))
    audit = audit_groups(
        scored.select("score", "label", groups.alias("grouping_name", "group_name")),
        ["grouping_name", "group_name"],
        settings,
    )
    is_region_grouping = col("grouping_name") == "regions"
    # The unpartitioned window is safe because the audit has at most 11 rows.
    any_suppressed = bool_or(is_region_grouping & col("tpr").isNull()).over(
        Window.partitionBy()
    )
    return (
        audit.withColumn("shown", is_region_grouping | any_suppressed)
        .filter(col("shown"))
        .drop("shown")
    )


def audit_served_scores_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit the served scores by region: selection rate, true positive rate and AUC."""
    return audit_regions(label_logged_candidates(spark, data_dir, settings), settings)


def summarise_fairness_gaps(audit: DataFrame) -> DataFrame:
    """Compute fairness gaps between the reportable groups of each `audit_regions` grouping."""
    n_selection_groups = count("selection_rate")
    n_tpr_groups = count("tpr")
    min_rate = F.min("selection_rate")
    max_rate = F.max("selection_rate")
    return audit.groupBy("grouping_name").agg(
        n_selection_groups.cast("int").alias("n_selection_groups"),
        n_tpr_groups.cast("int").alias("n_tpr_groups"),
        when(n_selection_groups > 1, max_rate - min_rate).alias("dp_difference"),
        when(n_selection_groups > 1, try_divide(min_rate, max_rate)).alias("di_ratio"),
        when(n_tpr_groups > 1, F.max("tpr") - F.min("tpr")).alias("tpr_gap"),
    )


def report_parity_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report demographic parity, disparate impact and equal opportunity metrics across regions."""
    return summarise_fairness_gaps(
        audit_served_scores_by_region(spark, data_dir, settings)
    )


def backtest_both_windows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Backtest, Backtest]:
    """Return label-window and holdout backtests that share one feature build and retrieval run."""
    ranker = AdditiveRanker.load(spark, f"{data_dir}/ranker_terms.parquet")
    label_purchases, holdout_purchases = run_concurrently(
        spark,
        purchases_in(spark, data_dir, settings.label_window).checkpoint,
        purchases_in(spark, data_dir, settings.holdout_window).checkpoint,
    )
    buyers = (
        label_purchases.unionByName(holdout_purchases)
        .select("customer_unique_id")
        .distinct()
    )
    retrieval, candidates, features = build_retrieval_and_features(
        spark, data_dir, buyers, settings
    )
    label_backtest = Backtest(
        retrieval, candidates.of(label_purchases), features, ranker, label_purchases
    )
    return label_backtest, replace(
        label_backtest,
        candidates=candidates.of(holdout_purchases),
        purchases=holdout_purchases,
    )


def fit_equal_tpr_thresholds(scored: DataFrame) -> tuple[float, dict[str, float]]:
    """Return the common TPR that maximises balanced accuracy, and each region's threshold.

    Regions without positives get no threshold; their predictions are the same at every target TPR.
    """
    cumulative_pos = col("pos_before") + col("pos")
    first_step = floor(TPR_STEPS * col("pos_before") / col("pos_total")) + 1
    last_step = floor(TPR_STEPS * cumulative_pos / col("pos_total"))
    # Each step maps to exactly one score per region, so only a few thousand rows are collected.
    roc_points = (
        compute_score_curve(scored, ["region"])
        .filter(col("pos") > 0)
        .select(
            "region",
            "score",
            cumulative_pos.alias("true_pos"),
            (col("neg_before") + col("neg")).alias("false_pos"),
            explode(
                when(first_step <= last_step, sequence(first_step, last_step))
            ).alias("step"),
        )
        .collect()
    )
    n_pos, n_neg = scored.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    # Balanced accuracy increases with TP / P - FP / N. Use integers to avoid rounding errors.
    objective_by_step = dict.fromkeys(range(1, TPR_STEPS + 1), 0)
    for point in roc_points:
        objective_by_step[point.step] += (
            point.true_pos * n_neg - point.false_pos * n_pos
        )
    best_step = max(objective_by_step, key=objective_by_step.get)
    return best_step / TPR_STEPS, {
        point.region: point.score for point in roc_points if point.step == best_step
    }


def equalise_tpr(
    train_scores: DataFrame, eval_scores: DataFrame, settings: Settings
) -> DataFrame:
    """Fit equal-TPR thresholds on `train_scores` and report their effect on `eval_scores`."""
    target_tpr, thresholds = fit_equal_tpr_thresholds(train_scores)
    threshold = coalesce(
        *[when(col("region") == region, value) for region, value in thresholds.items()],
        lit(settings.threshold),
    )
    score = F.round("score", TIE_DECIMALS)
    is_positive = col("label") == 1
    decision_rules = {
        "before": score >= settings.threshold,
        "after": score >= col("threshold"),
    }
    counts = (
        eval_scores.withColumn("threshold", threshold)
        .groupBy("region", "threshold")
        .agg(
            count("*").alias("n"),
            count_if(is_positive).alias("n_pos"),
            *[
                count_if(rule & is_positive).alias(f"tp_{phase}")
                for phase, rule in decision_rules.items()
            ],
            *[
                count_if(rule & ~is_positive).alias(f"fp_{phase}")
                for phase, rule in decision_rules.items()
            ],
        )
    )

    n = col("n")
    n_pos = col("n_pos")
    global_window = Window.partitionBy()
    has_min_rows = n >= MIN_GROUP_ROWS
    selection_cols = []
    tpr_cols = []
    balanced_accuracy_cols = []
    for phase in decision_rules:
        tp = col(f"tp_{phase}")
        fp = col(f"fp_{phase}")
        overall_tpr = try_divide(
            F.sum(tp).over(global_window), F.sum(n_pos).over(global_window)
        )
        overall_fpr = try_divide(
            F.sum(fp).over(global_window), F.sum(n - n_pos).over(global_window)
        )
        selection_cols.append(
            when(has_min_rows, (tp + fp) / n).alias(f"selection_{phase}")
        )
        tpr_cols.append(
            when(has_min_rows & (n_pos >= MIN_GROUP_POSITIVES), tp / n_pos).alias(
                f"tpr_{phase}"
            )
        )
        balanced_accuracy_cols.append(
            ((overall_tpr + 1 - overall_fpr) / 2).alias(f"balanced_{phase}")
        )
    return counts.select(
        "region",
        lit(target_tpr).alias("target_tpr"),
        "threshold",
        "n",
        *selection_cols,
        *tpr_cols,
        *balanced_accuracy_cols,
    )


def regional_scores(backtest: Backtest) -> DataFrame:
    """Materialise each candidate's `region`, `label` and `score`. Omitting rank avoids a sort."""
    return materialise(
        backtest.ranked_and_labelled().select("region", "label", "score"),
        "regional_scores",
    )


def evaluate_equal_tpr_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit regional equal-TPR thresholds on the label window and evaluate them on the holdout."""
    label_backtest, holdout_backtest = backtest_both_windows(spark, data_dir, settings)
    scored = run_concurrently(
        spark,
        lambda: regional_scores(label_backtest),
        lambda: regional_scores(holdout_backtest),
    )
    return equalise_tpr(*scored, settings)


def audit_geography_ablation(
    spark: SparkSession,
    data_dir: str,
    setting: Boosting = Boosting(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the ranker with and without geographic features; compare accuracy and regional gaps."""
    training_data = prepare_training_data(spark, data_dir, settings)
    variants = {
        "with_geography": RANKER_FEATURES,
        "without_geography": [
            name for name in RANKER_FEATURES if name not in GEOGRAPHY_FEATURES
        ],
    }
    matrix, *models = run_concurrently(
        spark,
        lambda: build_labelled_matrix(
            training_data.candidates,
            training_data.features,
            training_data.holdout_purchases,
        ),
        *[
            functools.partial(
                fit_model,
                training_data.training_pairs,
                features,
                setting,
                settings.seed,
            )
            for features in variants.values()
        ],
    )
    for variant, model in zip(variants, models):
        matrix = model.score(matrix).withColumnRenamed("score", variant)
    # Materialise the scores because the audit reads them more than once. IDs are not needed.
    scored = (
        materialise(matrix.select("region", "label", *variants), "variant_scores")
        .withColumn("region", explode(array("region", lit("all"))))
        .unpivot(["region", "label"], list(variants), "variant", "score")
    )

    is_total = col("region") == "all"
    variant_window = Window.partitionBy("variant")
    regional_tpr = when(~is_total, col("tpr"))
    tpr_gap = when(
        is_total & (count(regional_tpr).over(variant_window) > 1),
        F.max(regional_tpr).over(variant_window)
        - F.min(regional_tpr).over(variant_window),
    )
    return audit_groups(scored, ["variant", "region"], settings).select(
        "variant",
        "region",
        "n",
        "n_pos",
        "selection_rate",
        "tpr",
        "auc",
        tpr_gap.alias("tpr_gap"),
    )


# Exposure


def flag_small_seller_products(
    products: DataFrame, primary_sellers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add an `is_small_sold` flag marking products whose primary seller is small."""
    small_sellers = sellers.filter(col("is_small")).select(
        col("seller_id").alias("main_seller_id")
    )
    small_seller_products = primary_sellers.join(
        small_sellers, "main_seller_id"
    ).select("product_id", lit(True).alias("is_small_sold"))
    return products.join(small_seller_products, "product_id", "left").fillna(
        {"is_small_sold": False}
    )


def group_by_exposure(
    slots: DataFrame, products: DataFrame, keys: list[str]
) -> DataFrame:
    """Aggregate slots by `keys` and product `exposure`, which is 0 for non-catalog products.

    T slots yield fewer than sqrt(2T) + 1 exposure levels, so one task can sort them regardless
    of catalog size. `below` is the total slot count of catalog products with lower exposure.
    """
    in_catalog = col("is_small_sold").isNotNull()
    n = col("n")
    exposure_window = Window.partitionBy(*keys).orderBy("exposure")
    catalog_slots = col("exposure") * col("n_products")
    return (
        slots.groupBy(*keys, "product_id")
        .agg(count("*").alias("n"))
        .join(products, "product_id", "left")
        .groupBy(*keys, when(in_catalog, n).otherwise(0).alias("exposure"))
        .agg(
            count_if(in_catalog).alias("n_products"),
            F.sum(n).alias("n_slots"),
            F.sum(when(~col("is_head"), n).otherwise(0)).alias("tail_slots"),
            F.sum(when(col("is_small_sold"), n).otherwise(0)).alias("small_slots"),
        )
        .withColumn("below", F.sum(catalog_slots).over(exposure_window) - catalog_slots)
    )


def compute_exposure_metrics(
    slots: DataFrame, products: DataFrame, groups: DataFrame, key: str
) -> DataFrame:
    """Add catalog exposure metrics to each row of `groups`. `products` should be checkpointed."""
    n_catalog = products.count()
    exposure = col("exposure")
    n_products = col("n_products").cast("double")
    # Cumulative sums within a level form an arithmetic series; unexposed products contribute zero.
    cumulative_exposure_sum = F.sum(
        n_products * (col("below") + exposure * (n_products + 1) / 2)
    )
    total_exposure = F.sum(exposure * n_products)
    metrics = (
        group_by_exposure(slots, products, [key])
        .groupBy(key)
        .agg(
            F.sum("n_slots").alias("n_slots"),
            when(
                total_exposure > 0,
                (n_catalog + 1 - 2 * cumulative_exposure_sum / total_exposure)
                / n_catalog,
            ).alias("gini"),
            try_divide(F.sum("tail_slots"), total_exposure).alias("longtail_share"),
            F.sum("n_products").alias("coverage"),
            (F.sum("small_slots") / F.sum("n_slots")).alias("small_seller_share"),
        )
    )
    return (
        groups.join(metrics, key, "left")
        .fillna({"n_slots": 0, "gini": 0.0, "coverage": 0})
        .withColumn("coverage", try_divide("coverage", lit(n_catalog)))
    )


def audit_recommendation_lists(
    slots: DataFrame, variants: list[str], purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute top-10 accuracy and exposure per `variant`. `slots` should be checkpointed."""
    accuracy = (
        compute_ranking_metrics(slots, purchases, ["variant"])
        .groupBy("variant")
        .agg(
            count("*").alias("n_persons"),
            F.sum("hit_10").alias("n_hits"),
            avg("hit_10").alias("hit_10"),
            avg("ndcg_10").alias("ndcg_10"),
        )
    )
    groups = (
        slots.sparkSession.range(1)
        .select(explode(lit(variants)).alias("variant"))
        .join(accuracy, "variant", "left")
        .fillna({"n_persons": 0, "n_hits": 0})
    )
    return compute_exposure_metrics(slots, products, groups, "variant")


def _load_logged_exposure_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load logged candidates, holdout purchases and the catalog with popularity and seller size."""
    catalog = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )

    def load_candidates_and_purchases() -> tuple[DataFrame, DataFrame]:
        purchases = purchases_in(spark, data_dir, settings.holdout_window).checkpoint()
        return _label_logged_lists(spark, data_dir, purchases).checkpoint(), purchases

    def enrich_catalog() -> DataFrame:
        order_lines = (
            buyer_lines(spark, data_dir, settings.feature_window)
            .select("order_id", "product_id", "seller_id", "customer_unique_id")
            .checkpoint()
        )
        purchase_pairs = (
            order_lines.select("customer_unique_id", "product_id").dropna().distinct()
        )
        buyer_counts, sellers = run_concurrently(
            spark,
            count_buyers(purchase_pairs, catalog).checkpoint,
            lambda: compute_seller_sizes(order_lines),
        )
        return flag_small_seller_products(
            add_popularity_percentile(buyer_counts),
            get_primary_sellers(order_lines),
            sellers,
        ).checkpoint()

    (logged_candidates, purchases), products = run_concurrently(
        spark, load_candidates_and_purchases, enrich_catalog
    )
    return logged_candidates, purchases, products


def build_backtest_catalog(backtest: Backtest) -> DataFrame:
    """Build the catalog with the backtest's product popularity and small-seller flags."""
    primary_sellers = backtest.features.product_features.select(
        "product_id", "main_seller_id"
    )
    popularity = backtest.retrieval.product_popularity
    return flag_small_seller_products(
        popularity, primary_sellers, backtest.features.seller_features
    ).checkpoint()


def audit_served_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit the served top-10 lists for accuracy and for product and seller exposure."""
    logged_candidates, purchases, products = _load_logged_exposure_inputs(
        spark, data_dir, settings
    )
    slots = logged_candidates.filter(col("rank") <= TOP_N).withColumn(
        "variant", lit("served")
    )
    (catalog_small_share,) = products.agg(avg(col("is_small_sold").cast("int"))).first()
    return audit_recommendation_lists(slots, ["served"], purchases, products).select(
        "n_persons",
        "n_slots",
        *EXPOSURE_METRICS,
        lit(catalog_small_share).cast("double").alias("catalog_small_share"),
    )


def compute_lorenz_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cumulative top-10 exposure share by catalog share, least exposed products first."""
    catalog = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    slots = label_logged_candidates(spark, data_dir, settings).filter(
        col("rank") <= TOP_N
    )
    exposures = slots.groupBy("product_id").agg(count("*").alias("exposure"))
    # T slots yield fewer than sqrt(2T) + 1 exposure levels, which bounds the unpartitioned windows.
    exposure_window = Window.orderBy("exposure")
    global_window = Window.partitionBy()
    exposure_levels = (
        catalog.join(exposures, "product_id", "left")
        .groupBy(coalesce("exposure", lit(0)).alias("exposure"))
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "products_before": F.sum("n").over(exposure_window) - col("n"),
                "n_catalog": F.sum("n").over(global_window),
                "total": F.sum(col("n") * col("exposure")).over(global_window),
            }
        )
    )
    n_products = floor(col("point") * (col("n_catalog") - 1) / (LORENZ_POINTS - 1)) + 1
    n_included = least(
        greatest(col("n_products") - col("products_before"), lit(0)), col("n")
    )
    exposure_share = try_divide(F.sum(n_included * col("exposure")), F.max("total"))
    return (
        exposure_levels.withColumn(
            "point", explode(sequence(lit(0), lit(LORENZ_POINTS - 1)))
        )
        .withColumn("n_products", n_products)
        .groupBy("point", "n_products")
        .agg(
            (col("n_products") / F.max("n_catalog")).alias("catalog_share"),
            coalesce(exposure_share, lit(0.0)).alias("exposure_share"),
        )
    )


# Mitigations


def apply_popularity_penalties(
    scored: DataFrame, popularity: DataFrame, penalties: tuple[float, ...]
) -> DataFrame:
    """Return each customer's top 10 per `penalty`, ranked by `score - penalty * pop_pct`."""
    rank_window = Window.partitionBy("customer_unique_id", "penalty").orderBy(
        F.round("adjusted_score", TIE_DECIMALS).desc(), "product_id"
    )
    scored, popularity = cut_into_tiles(
        scored,
        popularity,
        "product_id",
        ["customer_unique_id"],
        ["product_id"],
        ROWS_PER_LOOKUP_TILE,
    )
    return (
        scored.join(popularity, ["product_id", "tile_row", "tile_column"], "left")
        # Repartition by customer before exploding by penalty to avoid shuffling the extra rows.
        .repartition("customer_unique_id")
        .select(
            "customer_unique_id",
            "product_id",
            "score",
            coalesce("pop_pct", lit(0.0)).alias("pop_pct"),
            explode(lit([float(penalty) for penalty in penalties])).alias("penalty"),
        )
        .withColumn("adjusted_score", col("score") - col("penalty") * col("pop_pct"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= TOP_N)
    )


def rerank_with_popularity_penalty(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 0.4,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Re-rank each served list with a popularity penalty to increase long-tail exposure."""
    catalog = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    logged_candidates, buyer_counts = run_concurrently(
        spark,
        lambda: label_logged_candidates(spark, data_dir, settings),
        count_buyers(
            purchases_in(spark, data_dir, settings.feature_window), catalog
        ).checkpoint,
    )
    return apply_popularity_penalties(
        logged_candidates, add_popularity_percentile(buyer_counts), (penalty,)
    ).select(
        "customer_unique_id", "rank", "product_id", "score", "pop_pct", "adjusted_score"
    )


def sweep_penalties(
    scored: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Audit the re-ranked lists for each penalty.

    `chosen` marks the largest penalty that retains at least `MIN_PERCENT_OF_HITS` percent of the
    unpenalised hits.
    """
    slots = apply_popularity_penalties(scored, products, PENALTIES).select(
        col("penalty").cast("string").alias("variant"),
        "customer_unique_id",
        "rank",
        "product_id",
    )
    audit = audit_recommendation_lists(
        slots.checkpoint(), [str(p) for p in PENALTIES], purchases, products
    )
    penalty = col("penalty")
    global_window = Window.partitionBy()
    unpenalised_hits = F.max(when(penalty == 0, col("n_hits"))).over(global_window)
    max_eligible_penalty = F.max(when(col("affordable"), penalty)).over(global_window)
    return (
        audit.withColumn("penalty", col("variant").cast("double"))
        .withColumn(
            "affordable", 100 * col("n_hits") >= MIN_PERCENT_OF_HITS * unpenalised_hits
        )
        .select(
            "penalty",
            *EXPOSURE_METRICS,
            (penalty == max_eligible_penalty).alias("chosen"),
        )
    )


def run_penalty_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the served lists' accuracy-exposure trade-off across six popularity penalties."""
    return sweep_penalties(*_load_logged_exposure_inputs(spark, data_dir, settings))


def sample_exploration_products(
    routes: DataFrame, popularity_lists: DataFrame, n_samples: int, settings: Settings
) -> DataFrame:
    """Sample a `drawn` product array for each regionally routed customer with a large enough pool.

    Products ranked below the candidate cutoff are sampled uniformly without replacement. Floyd's
    algorithm needs one random number per sample, whereas shuffling would need one per product.
    """
    sorted_products = sort_array(collect_list(struct("rank", "product_id")))
    pools = (
        popularity_lists.filter(col("rank") > settings.list_length)
        .groupBy("list_name")
        .agg(sorted_products["product_id"].alias("pool"))
        .filter(size("pool") > n_samples)
    )

    def seeded_hash(salt: str, step: Column) -> Column:
        return xxhash64(
            lit(f"{settings.seed} {salt} {n_samples}"), "customer_unique_id", step
        )

    def append_sampled_index(acc: Column, max_index: Column) -> Column:
        index = pmod(seeded_hash("place", max_index), max_index + 1).cast("int")
        return array_append(
            acc, when(array_contains(acc, index), max_index).otherwise(index)
        )

    steps = sequence(size("pool") - n_samples, size("pool") - 1)
    sampled_indices = aggregate(steps, array().cast("array<int>"), append_sampled_index)
    shuffled = sort_array(
        transform(
            sampled_indices,
            lambda index: struct(
                seeded_hash("slot", index), get("pool", index).alias("id")
            ),
        )
    )
    # Broadcast the pools: there are only five, each of bounded size.
    return routes.join(broadcast(pools), "list_name").select(
        "customer_unique_id", shuffled["id"].alias("drawn")
    )


def _replace_tail(slots: DataFrame, samples: DataFrame, n_retained: int) -> DataFrame:
    """Replace slots after the first `n_retained` with sampled products, flagged `is_drawn`.

    Customers without samples keep all their slots.
    """
    exploration_customers = samples.select(
        "customer_unique_id", lit(True).alias("explores")
    )
    retained_slots = (
        slots.join(exploration_customers, "customer_unique_id", "left")
        .filter(col("explores").isNull() | (col("slot") <= n_retained))
        .select(*slots.columns, lit(False).alias("is_drawn"))
    )
    sampled_slots = samples.select(
        "customer_unique_id", posexplode("drawn").alias("place", "product_id")
    ).select(
        "customer_unique_id",
        (col("place") + n_retained + 1).alias("slot"),
        "product_id",
        lit(True).alias("is_drawn"),
    )
    return retained_slots.unionByName(sampled_slots, allowMissingColumns=True)


def exploration_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace cold-start customers' lowest-ranked candidates with regional exploration samples."""
    purchases = purchases_in(spark, data_dir, settings.holdout_window)
    buyers = purchases.select("customer_unique_id").distinct()
    retrieval, candidates = run_first_stage(spark, data_dir, buyers, settings)
    samples = sample_exploration_products(
        candidates.routes, retrieval.popularity_lists, N_EXPLORED, settings
    )
    slots = candidates.rows().select(
        "customer_unique_id", (col("stage1_rank") + 1).alias("slot"), "product_id"
    )
    updated_candidates = _replace_tail(
        slots, samples, settings.list_length - N_EXPLORED
    )
    return updated_candidates.withColumnRenamed("is_drawn", "is_exploration")


def rank_with_exploration(backtest: Backtest, settings: Settings) -> DataFrame:
    """Return each customer's top 10 after ranking the `exploration_candidates` set."""
    popularity_lists = backtest.retrieval.popularity_lists
    samples = sample_exploration_products(
        backtest.candidates.routes, popularity_lists, N_EXPLORED, settings
    )
    # At most N_EXPLORED candidates are replaced, so none can move up by more than that many ranks.
    scored = backtest.scored.filter(col("rank") <= TOP_N + N_EXPLORED).select(
        "customer_unique_id",
        (col("stage1_rank") + 1).alias("slot"),
        "product_id",
        "score",
    )
    updated_candidates = _replace_tail(
        scored, samples, settings.list_length - N_EXPLORED
    )
    # Only cold-start customers get samples; with no history, they have no co-purchase signal.
    sampled_pairs = updated_candidates.filter(col("is_drawn")).select(
        "customer_unique_id", "product_id", lit(0.0).alias("cf_signal")
    )
    columns = ["customer_unique_id", "product_id", "score"]
    rank_window = Window.partitionBy("customer_unique_id").orderBy(
        F.round("score", TIE_DECIMALS).desc(), "product_id"
    )
    return (
        backtest.ranker.score(build_pair_matrix(sampled_pairs, backtest.features))
        .select(columns)
        .unionByName(updated_candidates.filter(~col("is_drawn")).select(columns))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= TOP_N)
    )


def reserve_exploration_slots(backtest: Backtest, settings: Settings) -> DataFrame:
    """Return the top-10 lists with cold-start customers' last slots filled by sampled products.

    Samples come from outside the candidate set, so they never duplicate a ranked product.
    """
    popularity_lists = backtest.retrieval.popularity_lists
    samples = sample_exploration_products(
        backtest.candidates.routes, popularity_lists, N_RESERVED, settings
    )
    ranked = backtest.scored.filter(col("rank") <= TOP_N).select(
        "customer_unique_id", col("rank").alias("slot"), "product_id"
    )
    return _replace_tail(ranked, samples, TOP_N - N_RESERVED).withColumnRenamed(
        "is_drawn", "is_reserved"
    )


def reserved_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reserve cold-start customers' last three top-10 slots for exploration, after ranking."""
    return reserve_exploration_slots(run_backtest(spark, data_dir, settings), settings)


def compare_mitigations(
    backtest: Backtest, products: DataFrame, settings: Settings
) -> DataFrame:
    """Audit the top-10 lists without exploration and with pre- or post-ranking exploration."""
    variants = {
        "unmitigated": backtest.scored.filter(col("rank") <= TOP_N),
        "exploration_candidates": rank_with_exploration(backtest, settings),
        "reserved_slot_injection": reserve_exploration_slots(
            backtest, settings
        ).withColumnRenamed("slot", "rank"),
    }
    slots = functools.reduce(
        DataFrame.unionByName,
        [
            df.select(
                lit(name).alias("variant"), "customer_unique_id", "rank", "product_id"
            )
            for name, df in variants.items()
        ],
    )
    baseline_hit_rate = F.max(when(col("variant") == "unmitigated", col("hit_10")))
    return audit_recommendation_lists(
        slots.checkpoint(), list(variants), backtest.purchases, products
    ).select(
        "variant",
        "n_persons",
        *EXPOSURE_METRICS,
        (try_divide("hit_10", baseline_hit_rate.over(Window.partitionBy())) - 1).alias(
            "hit_change"
        ),
    )


def run_mitigation_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare both exploration strategies with the baseline on accuracy and exposure."""
    backtest = run_backtest(spark, data_dir, settings)
    products, _ = run_concurrently(
        spark, lambda: build_backtest_catalog(backtest), lambda: backtest.scored
    )
    return compare_mitigations(backtest, products, settings)


def compute_exploration_cost_by_region(
    backtest: Backtest, settings: Settings
) -> DataFrame:
    """Compute each region's hit rate and mean popularity with and without reserved slots."""
    key_cols = ["customer_unique_id", "product_id"]
    is_after = col("is_after")
    baseline_slots = backtest.scored.filter(col("rank") <= TOP_N).select(
        *key_cols, lit(False).alias("is_after")
    )
    mitigated_slots = reserve_exploration_slots(backtest, settings).select(
        *key_cols, lit(True).alias("is_after")
    )
    phase_filters = {"before": ~is_after, "after": is_after}
    slots, popularity = cut_into_tiles(
        baseline_slots.unionByName(mitigated_slots).checkpoint(),
        backtest.retrieval.product_popularity,
        "product_id",
        ["customer_unique_id"],
        ["product_id"],
        ROWS_PER_LOOKUP_TILE,
    )
    customer_metrics = (
        slots.join(popularity, ["product_id", "tile_row", "tile_column"])
        .join(
            collect_purchases_by_person(backtest.purchases),
            "customer_unique_id",
            "left",
        )
        .groupBy("customer_unique_id")
        .agg(
            *[
                struct(
                    (count_if(in_phase & is_purchased()) > 0).cast("int").alias("hit"),
                    F.sum(when(in_phase, col("pop_pct"))).alias("popularity"),
                    count_if(in_phase).alias("n_slots"),
                ).alias(phase)
                for phase, in_phase in phase_filters.items()
            ]
        )
    )
    hit_delta = col("after.hit") - col("before.hit")
    is_reportable = col("n_persons") >= MIN_GROUP_ROWS
    return (
        customer_metrics.join(backtest.candidates.routes, "customer_unique_id")
        .groupBy("region")
        .agg(
            count("*").alias("n_persons"),
            *[avg(f"{phase}.hit").alias(f"hit_{phase}") for phase in phase_filters],
            *[
                (F.sum(f"{phase}.popularity") / F.sum(f"{phase}.n_slots")).alias(
                    f"pop_pct_{phase}"
                )
                for phase in phase_filters
            ],
            avg(hit_delta).alias("delta_hit"),
            bootstrap_interval(hit_delta, settings.seed).alias("interval"),
        )
        .withColumns(
            {
                "delta_hit": when(is_reportable, col("delta_hit")),
                "delta_lo": when(is_reportable, col("interval.lo")),
                "delta_hi": when(is_reportable, col("interval.hi")),
            }
        )
        .drop("interval")
    )


def report_regional_exploration_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the hit-rate cost of reserved slots by region, with paired confidence intervals."""
    return compute_exploration_cost_by_region(
        run_backtest(spark, data_dir, settings), settings
    )
