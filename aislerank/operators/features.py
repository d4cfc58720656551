"""Build customer, product and seller features as of the end of the feature window.

Each table is computed from the window's order lines by a single function. The job named after a
table reads only that table's inputs; `build_features` reads the inputs once for all tables.
Aggregations roll up from lines to orders to the target key, so skewed product and seller keys
benefit from map-side partial aggregation. All medians are exact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    extract,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.geography import haversine_km
from aislerank.functions.joins import ROWS_PER_LOOKUP_TILE, cut_into_tiles
from aislerank.functions.statistics import column_quantiles, exact_quantiles
from aislerank.operators.cleaning import (
    assert_before_cutoff,
    buyer_lines,
    categorised_products,
    complete_catalog,
    reviews_before,
    sold_lines,
    zip_centroids,
)
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas

PRICE_CAP_QUANTILE = 0.99
PRICE_BAND_QUANTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
MAX_FREIGHT_RATIO = 5.0
MIN_SATISFIED_REVIEW_SCORE = 4


@dataclass(frozen=True)
class FeatureTables:
    """Lookup tables that provide the ranking features for any customer-product pair."""

    customer_features: DataFrame
    product_features: DataFrame
    seller_features: DataFrame
    category_shares: DataFrame
    customer_geo: DataFrame
    geo_centroids: DataFrame
    cold_fill_stats: DataFrame


def load_feature_window_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Checkpoint the window's order lines with customer and review data, and check for leakage."""
    lines = (
        buyer_lines(spark, data_dir, settings.feature_window)
        .join(reviews_before(spark, data_dir, settings.cutoff), "order_id", "left")
        .checkpoint()
    )
    assert_before_cutoff(
        lines, ["order_purchase_timestamp", "review_creation_date"], settings.cutoff
    )
    return lines


def aggregate_customer_behaviour(
    lines: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Return each customer's RFM metrics, payment and review averages, and latest address."""
    lines = lines.filter(col("customer_unique_id").isNotNull())
    installments = payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("installments")
    )
    orders = (
        lines.groupBy(
            "order_id",
            "customer_unique_id",
            "order_purchase_timestamp",
            "customer_state",
            "customer_zip_code_prefix",
            "region",
            "review_score",
        )
        .agg(F.sum("price").alias("order_value"))
        .join(installments, "order_id", "left")
    )
    recency_key = struct(
        "order_purchase_timestamp",
        "order_id",
        "customer_state",
        "customer_zip_code_prefix",
        "region",
    )
    customer_stats = orders.groupBy("customer_unique_id").agg(
        count("*").alias("frequency"),
        F.sum("order_value").alias("monetary"),
        avg("installments").alias("avg_installments"),
        avg("review_score").alias("avg_review_given"),
        F.max(recency_key).alias("latest"),
    )
    median_prices = exact_quantiles(lines, ["customer_unique_id"], "unit_price", [0.5])

    # Recency counts full 24-hour periods; datediff would count calendar-day boundaries instead.
    elapsed = lit(settings.cutoff).cast("timestamp_ntz") - col(
        "latest.order_purchase_timestamp"
    )
    return customer_stats.join(median_prices, "customer_unique_id").select(
        "customer_unique_id",
        "frequency",
        "monetary",
        extract(lit("DAY"), elapsed).alias("recency_days"),
        (col("monetary") / col("frequency")).alias("avg_order_value"),
        col("quantiles")[0].alias("median_item_price"),
        "avg_installments",
        "avg_review_given",
        col("latest.customer_state").alias("state"),
        col("latest.customer_zip_code_prefix").alias("zip_code_prefix"),
        "latest.region",
    )


def build_customer_features(
    lines: DataFrame, catalog: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Extend `aggregate_customer_behaviour` with each customer's top category by line count."""
    sort_key = struct((-col("n_lines")).alias("rarity"), "category")
    tiled_lines, tiled_categories = cut_into_tiles(
        lines.filter(col("customer_unique_id").isNotNull()),
        catalog.select("product_id", "category"),
        "product_id",
        ["order_id"],
        ["product_id"],
        ROWS_PER_LOOKUP_TILE,
    )
    preferred_categories = (
        tiled_lines.join(tiled_categories, ["product_id", "tile_row", "tile_column"])
        .groupBy("customer_unique_id", "category")
        .agg(count("*").alias("n_lines"))
        .groupBy("customer_unique_id")
        .agg(F.min(sort_key)["category"].alias("preferred_category"))
    )
    return (
        aggregate_customer_behaviour(lines, payments, settings)
        .join(preferred_categories, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            "frequency",
            "monetary",
            "recency_days",
            "avg_order_value",
            "median_item_price",
            "avg_installments",
            "avg_review_given",
            "preferred_category",
            "state",
            "zip_code_prefix",
            "region",
        )
    )


def customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build RFM, preference and address features for each customer in the feature window."""
    payments = spark.read.schema(schemas.ORDER_PAYMENTS_SCHEMA).parquet(
        f"{data_dir}/order_payments.parquet"
    )
    lines = load_feature_window_lines(spark, data_dir, settings)
    return build_customer_features(
        lines, categorised_products(spark, data_dir), payments, settings
    )


def get_primary_sellers(lines: DataFrame) -> DataFrame:
    """Return each sold product's top seller by line count, breaking ties by lowest seller ID."""
    sort_key = struct((-col("n_lines")).alias("rarity"), "seller_id")
    return (
        lines.groupBy("product_id", "seller_id")
        .agg(count("*").alias("n_lines"))
        .groupBy("product_id")
        .agg(F.min(sort_key)["seller_id"].alias("main_seller_id"))
    )


def aggregate_product_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich the catalog with per-product sales, price, freight and review statistics.

    Unsold products are imputed with the category median price (falling back to the catalog median)
    and the catalog median freight. Products without reviews get the global mean review score.
    """
    # Count each review once per order and product, even if several sellers shipped the product.
    product_orders = lines.groupBy("product_id", "order_id", "review_score").agg(
        count("*").alias("n_lines"), F.sum("freight_value").alias("freight")
    )
    sales = product_orders.groupBy("product_id").agg(
        count("*").alias("popularity"),
        (F.sum("freight") / F.sum("n_lines")).alias("mean_freight"),
        avg("review_score").alias("review_mean"),
        count("review_score").alias("n_reviews"),
        count_if(col("review_score") >= MIN_SATISFIED_REVIEW_SCORE).alias(
            "n_satisfied"
        ),
    )
    median_prices = exact_quantiles(lines, ["product_id"], "unit_price", [0.5]).select(
        "product_id", col("quantiles")[0].alias("median_price")
    )
    products = (
        catalog.join(sales, "product_id", "left")
        .join(median_prices, "product_id", "left")
        .join(get_primary_sellers(lines), "product_id", "left")
        .checkpoint()
    )

    category_prices = exact_quantiles(products, ["category"], "median_price", [0.5])
    imputed_products = (
        products.join(category_prices, "category", "left")
        .withColumn("median_price", coalesce("median_price", col("quantiles")[0]))
        .drop("quantiles")
        .checkpoint()
    )
    medians, (global_review_mean,) = run_concurrently(
        lines.sparkSession,
        lambda: column_quantiles(
            imputed_products, ["median_price", "mean_freight"], [0.5]
        ),
        product_orders.agg(avg("review_score")).first,
    )
    return imputed_products.withColumns(
        {
            "has_sales": col("popularity").isNotNull().cast("int"),
            "popularity": coalesce("popularity", lit(0)),
            "median_price": coalesce("median_price", lit(medians["median_price"][0])),
            "mean_freight": coalesce("mean_freight", lit(medians["mean_freight"][0])),
            "review_mean": coalesce("review_mean", lit(global_review_mean)),
        }
    )


def report_product_sales_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales statistics for every catalog product, imputing values for unsold products."""
    lines = (
        sold_lines(spark, data_dir, settings.feature_window)
        .join(reviews_before(spark, data_dir, settings.cutoff), "order_id", "left")
        .checkpoint()
    )
    catalog = categorised_products(spark, data_dir).select("product_id", "category")
    return aggregate_product_sales(lines, catalog).select(
        "product_id",
        "popularity",
        "has_sales",
        "median_price",
        "mean_freight",
        "review_mean",
        "main_seller_id",
    )


def build_product_features(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extend `aggregate_product_sales` with derived price and satisfaction features.

    Adds the winsorised price, freight ratio, price band and category satisfaction rate. Winsorising
    prevents a few high-priced outliers from distorting the scale of every price-derived feature.
    """
    products = aggregate_product_sales(lines, catalog)
    satisfaction = products.groupBy("category").agg(
        try_divide(F.sum("n_satisfied"), F.sum("n_reviews")).alias("rate")
    )
    (price_cap,), (mean_satisfaction_rate,) = run_concurrently(
        lines.sparkSession,
        lambda: column_quantiles(products, ["median_price"], [PRICE_CAP_QUANTILE])[
            "median_price"
        ],
        satisfaction.agg(avg("rate")).first,
    )
    products = products.withColumn(
        "median_price_w", least("median_price", lit(price_cap))
    )
    price = col("median_price_w")
    freight = col("mean_freight")

    # Bin by value rather than by rank so that equal prices always fall in the same band.
    edges = column_quantiles(products, ["median_price_w"], PRICE_BAND_QUANTILES)[
        "median_price_w"
    ]
    edges = array_distinct(
        array(*[F.round(lit(edge).cast("double"), 6) for edge in edges])
    )
    n_edges_below = size(F.filter(edges, lambda edge: edge < F.round(price, 6)))
    price_band = when(price.isNotNull(), greatest(n_edges_below - 1, lit(0)))

    freight_ratio = (
        when(price == 0, when(freight > 0, MAX_FREIGHT_RATIO))
        .when(freight / price > MAX_FREIGHT_RATIO, MAX_FREIGHT_RATIO)
        .otherwise(freight / price)
    )

    return products.join(satisfaction, "category").select(
        "product_id",
        "category",
        *schemas.PRODUCT_ATTRIBUTES,
        "popularity",
        "has_sales",
        "median_price",
        "mean_freight",
        "review_mean",
        "main_seller_id",
        "median_price_w",
        freight_ratio.alias("freight_ratio"),
        price_band.alias("price_band"),
        coalesce("rate", lit(mean_satisfaction_rate)).alias(
            "category_satisfaction_rate"
        ),
    )


def product_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the feature table for all catalog products, including unsold ones."""
    lines = (
        sold_lines(spark, data_dir, settings.feature_window)
        .join(reviews_before(spark, data_dir, settings.cutoff), "order_id", "left")
        .checkpoint()
    )
    return build_product_features(lines, complete_catalog(spark, data_dir))


def compute_seller_sizes(lines: DataFrame) -> DataFrame:
    """Count distinct orders per active seller and flag sellers below the median as small."""
    counts = lines.groupBy("seller_id").agg(
        count_distinct("order_id").alias("seller_order_count")
    )
    # F.median buffers only distinct values, and counts summing to T have fewer than sqrt(2T).
    (median,) = counts.agg(F.median("seller_order_count")).first()
    return counts.withColumn("is_small", col("seller_order_count") < lit(median))


def build_seller_features(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Extend `compute_seller_sizes` with each seller's mean review score and location.

    Sellers without reviews get the global mean review score.
    """
    reviews = lines.select("seller_id", "order_id", "review_score").dropna().distinct()
    (global_review_mean,) = reviews.agg(avg("review_score")).first()
    ratings = reviews.groupBy("seller_id").agg(avg("review_score").alias("rating"))
    return (
        compute_seller_sizes(lines)
        .join(ratings, "seller_id", "left")
        .join(sellers, "seller_id", "left")
        .select(
            "seller_id",
            "seller_order_count",
            coalesce("rating", lit(global_review_mean)).alias("seller_review_mean"),
            "seller_state",
            "seller_zip_code_prefix",
            "is_small",
        )
    )


def seller_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build order volume, review and location features for active sellers, and flag small ones."""
    sellers = spark.read.schema(schemas.SELLERS_SCHEMA).parquet(
        f"{data_dir}/sellers.parquet"
    )
    lines = (
        sold_lines(spark, data_dir, settings.feature_window)
        .join(reviews_before(spark, data_dir, settings.cutoff), "order_id", "left")
        .select("seller_id", "order_id", "review_score")
        .checkpoint()
    )
    return build_seller_features(lines, sellers)


def compute_cold_start_defaults(
    lines: DataFrame, sellers: DataFrame, centroids: DataFrame, settings: Settings
) -> DataFrame:
    """Return a single row of defaults for imputing a customer-product pair's missing features."""
    customer_coords = centroids.select(
        col("zip_code_prefix").alias("customer_zip_code_prefix"),
        col("lat").alias("buyer_lat"),
        col("lng").alias("buyer_lng"),
    )
    seller_coords = sellers.join(
        centroids, col("seller_zip_code_prefix") == col("zip_code_prefix")
    ).select("seller_id", "lat", "lng")
    distance = haversine_km(col("buyer_lat"), col("buyer_lng"), col("lat"), col("lng"))
    # Pre-aggregate by route to limit join skew: each seller has at most one row per zip prefix.
    routes = (
        lines.groupBy("customer_zip_code_prefix", "seller_id")
        .agg(count("*").alias("n_lines"))
        .join(customer_coords, "customer_zip_code_prefix")
        .join(seller_coords, "seller_id")
        .select(lit("all").alias("scope"), distance.alias("distance_km"), "n_lines")
        .checkpoint()
    )
    median_row = exact_quantiles(
        routes, ["scope"], "distance_km", [0.5], weight="n_lines"
    ).first()
    median_distance = median_row and median_row.quantiles[0]
    window_days = (settings.cutoff - settings.feature_start).days
    return (
        lines.select("order_id", "review_score")
        .distinct()
        .agg(
            lit(float(window_days)).alias("recency_days"),
            avg("review_score").alias("avg_review_given"),
            avg("review_score").alias("seller_review_mean"),
            lit(median_distance).cast("double").alias("distance_km"),
        )
    )


def cold_fill_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cold-start defaults once per window so no feature depends on the scoring batch."""
    sellers = spark.read.schema(schemas.SELLERS_SCHEMA).parquet(
        f"{data_dir}/sellers.parquet"
    )
    lines = load_feature_window_lines(spark, data_dir, settings)
    return compute_cold_start_defaults(
        lines, sellers, zip_centroids(spark, data_dir), settings
    )


def compute_category_shares(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `n_lines` and `line_share` per category, counting only lines for catalog products."""
    n_lines = col("n_lines")
    return (
        lines.groupBy("product_id")
        .agg(count("*").alias("n_lines"))
        .join(catalog, "product_id")
        .groupBy("category")
        .agg(F.sum(n_lines).alias("n_lines"))
        .withColumn("line_share", n_lines / F.sum(n_lines).over(Window.partitionBy()))
    )


def category_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Frequency-encode each category as its share of the feature window's order lines."""
    lines = sold_lines(spark, data_dir, settings.feature_window)
    return compute_category_shares(lines, categorised_products(spark, data_dir))


def build_features(
    spark: SparkSession,
    data_dir: str,
    lines: DataFrame,
    catalog: DataFrame,
    homes: DataFrame,
    centroids: DataFrame,
    settings: Settings,
) -> FeatureTables:
    """Compute and checkpoint all feature tables.

    Args:
        lines: order lines from `load_feature_window_lines`.
        catalog: product catalog from `complete_catalog`.
        homes: customer locations from `customer_geo`.
        centroids: zip prefix centroids from `zip_centroids`.
    """
    sellers = spark.read.schema(schemas.SELLERS_SCHEMA).parquet(
        f"{data_dir}/sellers.parquet"
    )
    payments = spark.read.schema(schemas.ORDER_PAYMENTS_SCHEMA).parquet(
        f"{data_dir}/order_payments.parquet"
    )
    products, customers, active_sellers, shares, defaults = run_concurrently(
        spark,
        lambda: build_product_features(lines, catalog).checkpoint(),
        lambda: build_customer_features(
            lines, catalog, payments, settings
        ).checkpoint(),
        lambda: build_seller_features(lines, sellers).checkpoint(),
        compute_category_shares(lines, catalog).checkpoint,
        lambda: compute_cold_start_defaults(
            lines, sellers, centroids, settings
        ).checkpoint(),
    )
    return FeatureTables(
        customers, products, active_sellers, shares, homes, centroids, defaults
    )
