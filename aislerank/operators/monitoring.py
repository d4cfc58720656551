"""Monitor the live service from its request log: routing, scores, hit rate, exposure and health.

A request may be logged more than once, always with identical rows. Each job therefore selects its
columns and deduplicates to one row per request id, which also avoids skew from high-volume callers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    date_sub,
    explode,
    first,
    greatest,
    lit,
    log,
    size,
    to_date,
    trunc,
    try_divide,
    when,
    zip_with,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.joins import add_bloom_filter_flag
from aislerank.functions.metrics import TOP_N
from aislerank.functions.statistics import exact_quantiles, add_running_totals
from aislerank.operators.candidates import (
    rank_best_sellers,
    count_buyers,
    route_persons,
)
from aislerank.operators.cleaning import (
    buyer_lines,
    customer_geo,
    delivered_orders,
    purchases_in,
    sold_lines,
)
from aislerank.operators.fairness import (
    flag_small_seller_products,
    compute_exposure_metrics,
)
from aislerank.operators.features import get_primary_sellers, compute_seller_sizes
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas

ROUTES = ["two_stage", "regional_popularity", "global_popularity"]
PSI_BINS = 10
MIN_BIN_SHARE = 1e-6
HIT_HORIZON = timedelta(days=7)


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return trunc(to_date(timestamp_col), "week")


def compute_baseline_route_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each route's count and share of holdout buyers, the baseline for routing drift.

    Only route assignments are needed, so no recommendations are scored.
    """
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    order_lines = (
        buyer_lines(spark, data_dir, settings.feature_window)
        .join(products, "product_id", "left_semi")
        .select("customer_unique_id", "product_id", "region")
        .checkpoint()
    )
    history = order_lines.select("customer_unique_id", "product_id").dropna().distinct()
    best_sellers = rank_best_sellers(
        order_lines, count_buyers(history, products), settings
    )
    purchases = purchases_in(spark, data_dir, settings.holdout_window)
    buyers = purchases.select("customer_unique_id").distinct()

    n_persons = col("n_persons")
    return (
        route_persons(buyers, history, customer_geo(spark, data_dir), best_sellers)
        # Return no rows if the catalog is empty, since no customer can be served.
        .filter(lit(not products.isEmpty()))
        .groupBy("route")
        .agg(count("*").alias("n_persons"))
        .withColumn("share", n_persons / F.sum(n_persons).over(Window.partitionBy()))
    )


def compute_route_share_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare weekly route shares with the offline baseline to detect shifts in customer mix."""
    serve_log = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    serving_route = when(col("route") == "hybrid_only", "two_stage").otherwise(
        col("route")
    )
    baseline = compute_baseline_route_shares(spark, data_dir, settings).select(
        serving_route.alias("route"), col("share").alias("baseline_share")
    )
    route_counts = (
        serve_log.filter((col("http_status") == 200) & col("route").isNotNull())
        .select("request_id", week_start("served_at").alias("week_start"), "route")
        .distinct()
        .groupBy("week_start", "route")
        .count()
    )
    # Include all three known routes in every week, even those with no requests.
    listed_route = explode(array_union(lit(ROUTES), array("route"))).alias("listed")
    n_requests = col("n_requests")
    return (
        route_counts.select("*", listed_route)
        .groupBy("week_start", col("listed").alias("route"))
        .agg(
            F.sum(when(col("listed") == col("route"), col("count")).otherwise(0)).alias(
                "n_requests"
            )
        )
        .withColumn(
            "share",
            n_requests / F.sum(n_requests).over(Window.partitionBy("week_start")),
        )
        .join(broadcast(baseline), "route", "left")
        .fillna({"baseline_share": 0.0})
        .select(
            "week_start",
            "route",
            "n_requests",
            "share",
            "baseline_share",
            (col("share") - col("baseline_share")).alias("drift"),
        )
    )


def compute_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly population stability index of scores against each route's first week."""
    serve_log = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    score_counts = (
        serve_log.filter((col("http_status") == 200) & col("route").isNotNull())
        .select(
            "request_id",
            "route",
            week_start("served_at").alias("week_start"),
            "shown.score",
        )
        .distinct()
        .select("route", "week_start", explode("score").alias("score"))
        .filter(col("score").isNotNull())
        .groupBy("route", "week_start", "score")
        .agg(count("*").alias("n"))
        .checkpoint()
    )

    first_weeks = score_counts.groupBy("route").agg(
        F.min("week_start").alias("week_start")
    )
    baseline = add_running_totals(
        score_counts.join(first_weeks, ["route", "week_start"]),
        ["route"],
        ["score"],
        ["n"],
    )
    deciles = [
        F.max(when(PSI_BINS * col("n_before") < j * col("n_total"), col("score")))
        for j in range(1, PSI_BINS)
    ]
    bin_edges = baseline.groupBy("route").agg(array(*deciles).alias("edges"))

    bin_index = size(F.filter("edges", lambda edge: edge < col("score")))
    bin_shares = [
        greatest(
            F.sum(when(col("bin") == i, col("n"))) / F.sum("n"), lit(MIN_BIN_SHARE)
        )
        for i in range(PSI_BINS)
    ]
    expected_shares = first("shares").over(
        Window.partitionBy("route").orderBy("week_start")
    )
    psi_terms = zip_with("shares", "expected", lambda p, q: (p - q) * log(p / q))
    return (
        score_counts.join(bin_edges, "route")
        .withColumn("bin", bin_index)
        .groupBy("route", "week_start")
        .agg(F.sum("n").alias("n_scores"), array(*bin_shares).alias("shares"))
        .withColumn("expected", expected_shares)
        .select(
            "route",
            "week_start",
            "n_scores",
            aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
    )


def get_answered_requests(serve_log: DataFrame) -> DataFrame:
    """Return one row per successful request, with its customer, timestamp and top ten products."""
    return (
        serve_log.filter(col("http_status") == 200)
        .select(
            "request_id",
            "customer_unique_id",
            "served_at",
            F.slice("shown.product_id", 1, TOP_N).alias("top"),
        )
        .distinct()
    )


def filter_converted_slots(
    spark: SparkSession, data_dir: str, slots: DataFrame
) -> DataFrame:
    """The slots whose `customer_unique_id` bought the `product_id` within a week of `served_at`."""
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    # The attribution window ends in the next calendar week, so a slot converts if the same week's
    # last purchase is at or after the request, or the next week's first is within the window.
    # Precomputing both per week turns the range join into an equi-join with no row fan-out.
    purchased_at = col("order_purchase_timestamp")
    week = week_start("order_purchase_timestamp")
    purchase_bounds = (
        delivered_orders(spark, data_dir)
        .filter(col("customer_unique_id").isNotNull())
        .join(items, "order_id")
        .withColumn("week_start", explode(array(week, date_sub(week, 7))))
        .groupBy("customer_unique_id", "product_id", "week_start")
        .agg(
            F.max(when(col("week_start") == week, purchased_at)).alias(
                "last_this_week"
            ),
            F.min(when(col("week_start") < week, purchased_at)).alias(
                "first_next_week"
            ),
        )
        .checkpoint()
    )
    served_at = col("served_at")
    join_keys = ["customer_unique_id", "product_id", "week_start"]
    return (
        add_bloom_filter_flag(
            slots.withColumn("week_start", week_start("served_at")),
            purchase_bounds,
            join_keys,
        )
        .filter(col("may_match"))
        .join(purchase_bounds, join_keys)
        .filter(
            (col("last_this_week") >= served_at)
            | (col("first_next_week") < served_at + HIT_HORIZON)
        )
        .select(slots.columns)
    )


def compute_online_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of requests with a top-ten product purchased within a week."""
    serve_log = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    requests = get_answered_requests(serve_log).checkpoint()
    hits = (
        filter_converted_slots(
            spark, data_dir, requests.withColumn("product_id", explode("top"))
        )
        .groupBy("customer_unique_id")
        .agg(count_distinct("request_id").alias("n_hits"))
    )

    by_region = (
        requests.groupBy("customer_unique_id")
        .agg(count("*").alias("n_requests"))
        .join(hits, "customer_unique_id", "left")
        .join(customer_geo(spark, data_dir), "customer_unique_id", "left")
        .groupBy(coalesce("region", lit("unknown")).alias("region"))
        .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_hits").alias("n_hits"))
        .checkpoint()
    )
    overall = by_region.agg(
        lit("all").alias("region"), F.sum("n_requests"), F.sum("n_hits")
    )
    return (
        by_region.union(overall)
        .fillna(0)
        .withColumn("hit_rate", try_divide("n_hits", "n_requests"))
    )


def compute_monthly_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly exposure concentration, an early indicator of feedback loops."""
    serve_log = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    catalog = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    requests = (
        serve_log.filter(col("http_status") == 200)
        .select(
            "request_id",
            date_format("served_at", "yyyy-MM").alias("served_month"),
            F.slice("shown.product_id", 1, TOP_N).alias("top"),
        )
        .distinct()
    )

    def build_product_flags() -> DataFrame:
        order_lines = sold_lines(spark, data_dir, settings.feature_window)
        order_lines = order_lines.select(
            "order_id", "product_id", "seller_id"
        ).checkpoint()
        # Long-tail share isn't reported here, so `is_head` can be False for every product.
        base_products = catalog.select("product_id", lit(False).alias("is_head"))
        return flag_small_seller_products(
            base_products,
            get_primary_sellers(order_lines),
            compute_seller_sizes(order_lines),
        ).checkpoint()

    requests, products = run_concurrently(
        spark, requests.checkpoint, build_product_flags
    )
    monthly_counts = requests.groupBy("served_month").agg(
        count("*").alias("n_requests")
    )
    slots = requests.select("served_month", explode("top").alias("product_id")).dropna()
    return compute_exposure_metrics(
        slots, products, monthly_counts, "served_month"
    ).drop("longtail_share")


def report_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily server error rate and exact p95 latency."""
    serve_log = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    request_counts = (
        serve_log.select(
            "request_id",
            to_date("served_at").alias("served_day"),
            "http_status",
            "latency_ms",
        )
        .distinct()
        .groupBy("served_day", "latency_ms")
        .agg(
            count("*").alias("n"),
            count_if(col("http_status").between(500, 599)).alias("n_errors"),
        )
        .checkpoint()
    )
    latency_quantiles = exact_quantiles(
        request_counts, ["served_day"], "latency_ms", [0.95], weight="n"
    )
    return (
        request_counts.groupBy("served_day")
        .agg(F.sum("n").alias("n_requests"), F.sum("n_errors").alias("n_errors"))
        .join(latency_quantiles, "served_day", "left")
        .select(
            "served_day",
            "n_requests",
            "n_errors",
            (col("n_errors") / col("n_requests")).alias("error_rate"),
            col("quantiles")[0].alias("p95_latency_ms"),
        )
    )
