"""Clean the raw marketplace tables and split purchases into time windows for downstream jobs.

`data_dir` is the directory containing the raw tables, each stored as `NAME.parquet`. Jobs that log
row counts have a lazy counterpart, which other jobs can reuse without triggering those counts.
"""

import logging
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from aislerank.functions.geography import state_to_region
from aislerank.functions.statistics import column_quantiles
from aislerank.settings import DEFAULT_SETTINGS, Period, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import new_run_directory

log = logging.getLogger(__name__)


class LeakageError(ValueError):
    """Raised when a feature input has a timestamp at or after the cutoff."""


def delivered_orders(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return delivered orders with their customer, address and region (null if unmatched)."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    if period:
        purchased_at = col("order_purchase_timestamp")
        orders = orders.filter(
            (purchased_at >= period.start) & (purchased_at < period.end)
        )
    return (
        orders.filter(col("order_status") == "delivered")
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_state",
            state_to_region(col("customer_state")).alias("region"),
        )
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to delivered orders, join their customers, and log how many orders were dropped."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    n_raw, n_delivered = orders.agg(
        count("*"), count_if(col("order_status") == "delivered")
    ).first()
    log.info("orders: %d raw, %d dropped as not delivered", n_raw, n_raw - n_delivered)
    return delivered_orders(spark, data_dir)


def keep_latest_review(reviews: DataFrame) -> DataFrame:
    """Return each order's most recently answered review, breaking ties on the other columns."""
    sort_key = struct(
        "review_answer_timestamp", "review_id", "review_creation_date", "review_score"
    )
    return (
        reviews.groupBy("order_id")
        .agg(F.max(sort_key).alias("latest"))
        .select(
            "order_id",
            "latest.review_id",
            "latest.review_score",
            "latest.review_creation_date",
            "latest.review_answer_timestamp",
        )
    )


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest review per order, since neither review nor order IDs are unique."""
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    n_raw, n_orders = reviews.agg(count("*"), count_distinct("order_id")).first()
    log.info(
        "reviews: %d raw, %d dropped as superseded or repeated", n_raw, n_raw - n_orders
    )
    return keep_latest_review(reviews)


def reviews_before(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Return each order's latest review, provided it was created before the cutoff.

    An order in the feature window can be reviewed after the cutoff, so features need both filters.
    """
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    return (
        keep_latest_review(reviews)
        .filter(col("review_creation_date") < cutoff)
        .select("order_id", "review_score", "review_creation_date")
    )


def aggregate_order_lines(items: DataFrame, *order_columns: str) -> DataFrame:
    """Aggregate items by order, product and seller into quantity, totals and mean unit price.

    `order_columns` are added to the grouping keys, so orders can be joined and filtered first.
    """
    return items.groupBy("order_id", "product_id", "seller_id", *order_columns).agg(
        count("*").alias("quantity"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"),
        avg("price").alias("unit_price"),
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit rows into order lines, so downstream jobs count purchases instead of units."""
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    lines = aggregate_order_lines(items).checkpoint()
    n_units, n_lines = lines.agg(F.sum("quantity"), count("*")).first()
    log.info("items: %d unit rows in %d lines", n_units or 0, n_lines)
    return lines


def categorised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an English `category`, falling back to the original, then 'unknown'."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    translation = spark.read.schema(schemas.CATEGORY_TRANSLATION_SCHEMA).parquet(
        f"{data_dir}/category_translation.parquet"
    )
    return (
        products.fillna({"product_category_name": "unknown"})
        .join(translation, "product_category_name", "left")
        .select(
            "product_id",
            coalesce("product_category_name_english", "product_category_name").alias(
                "category"
            ),
            *schemas.PRODUCT_ATTRIBUTES,
        )
    )


def complete_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `categorised_products` with missing attributes imputed with the column median."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    medians = column_quantiles(products, schemas.PRODUCT_ATTRIBUTES, [0.5])
    return categorised_products(spark, data_dir).withColumns(
        {name: coalesce(name, lit(median)) for name, (median,) in medians.items()}
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed catalog and log how many categories and attributes were missing."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    n_uncategorised, n_imputed = products.agg(
        count_if(isnull("product_category_name")),
        sum(count_if(isnull(name)) for name in schemas.PRODUCT_ATTRIBUTES),
    ).first()
    log.info(
        "products: %d without a category, %d values imputed", n_uncategorised, n_imputed
    )
    return complete_catalog(spark, data_dir)


def customer_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent address, breaking ties by lowest state and zip prefix.

    An address is known at sign-up, so this uses orders of any date and status.
    """
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    sort_key = struct(
        (-col("n_uses")).alias("rarity"),
        col("customer_state").alias("state"),
        col("customer_zip_code_prefix").alias("zip_code_prefix"),
        "n_uses",
    )
    return (
        customers.groupBy(
            "customer_unique_id", "customer_state", "customer_zip_code_prefix"
        )
        .agg(count("*").alias("n_uses"))
        .groupBy("customer_unique_id")
        .agg(F.min(sort_key).alias("home"))
        .select(
            "customer_unique_id",
            "home.state",
            "home.zip_code_prefix",
            state_to_region(col("home.state")).alias("region"),
            "home.n_uses",
        )
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latitude and longitude of each zip prefix."""
    points = spark.read.schema(schemas.GEOLOCATION_SCHEMA).parquet(
        f"{data_dir}/geolocation.parquet"
    )
    return points.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    ).agg(
        avg("geolocation_lat").alias("lat"),
        avg("geolocation_lng").alias("lng"),
        count("*").alias("n_points"),
    )


def geo_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one centroid per zip prefix, the small lookup table used to compute all distances."""
    output_dir = output_dir or new_run_directory(spark, "geo_centroids")
    zip_centroids(spark, data_dir).write.mode("overwrite").parquet(
        f"{output_dir}/geo_centroids"
    )
    centroids = spark.read.parquet(f"{output_dir}/geo_centroids")
    log.info("wrote %d centroids to %s", centroids.count(), output_dir)
    return centroids


def sold_lines(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the order lines of delivered orders purchased in the period."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    purchased_at = col("order_purchase_timestamp")
    delivered = orders.filter(
        (col("order_status") == "delivered")
        & (purchased_at >= period.start)
        & (purchased_at < period.end)
    )
    return aggregate_order_lines(
        items.join(delivered, "order_id"), "order_purchase_timestamp"
    )


def buyer_lines(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the same lines as `sold_lines`, enriched with each order's customer and address."""
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    orders = delivered_orders(spark, data_dir, period).drop(
        "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    return aggregate_order_lines(
        items.join(orders, "order_id"), *orders.drop("order_id").columns
    )


def purchases_in(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the distinct customer-product pairs for purchases in the period."""
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    return (
        delivered_orders(spark, data_dir, period)
        .filter(col("customer_unique_id").isNotNull())
        .join(items, "order_id")
        .select("customer_unique_id", "product_id")
        .distinct()
    )


def window_name(timestamp: Column, settings: Settings) -> Column:
    """Map a timestamp to 'feature', 'label' or 'holdout', or to null outside those windows."""
    return (
        when(timestamp < settings.feature_start, None)
        .when(timestamp < settings.label_start, "feature")
        .when(timestamp < settings.holdout_start, "label")
        .when(timestamp < settings.holdout_end, "holdout")
    )


def window_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign delivered order lines to the feature, label and holdout windows."""
    return buyer_lines(spark, data_dir, settings.all_windows).select(
        "order_id",
        "product_id",
        "seller_id",
        window_name(col("order_purchase_timestamp"), settings).alias("window_name"),
        "customer_unique_id",
        "order_purchase_timestamp",
        "customer_state",
        "customer_zip_code_prefix",
        "region",
        "quantity",
        "price",
        "freight_value",
        "unit_price",
    )


def purchase_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct customer-product pairs in each window.

    These serve as the purchase histories, training positives and holdout ground truth.
    """
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    return (
        window_interactions(spark, data_dir, settings)
        .filter(col("customer_unique_id").isNotNull())
        .select("window_name", "customer_unique_id", "product_id")
        .distinct()
        .join(
            products.select("product_id", lit(True).alias("in_catalog")),
            "product_id",
            "left",
        )
        .fillna({"in_catalog": False})
        .select("window_name", "customer_unique_id", "product_id", "in_catalog")
    )


def assert_before_cutoff(df: DataFrame, columns: list[str], cutoff: date) -> None:
    """Raise `LeakageError` if any timestamp in `columns` is at or after the cutoff."""
    max_timestamps = df.agg(*[F.max(column) for column in columns]).first()
    for column, timestamp in zip(columns, max_timestamps):
        if timestamp is not None and timestamp >= datetime.combine(cutoff, time.min):
            raise LeakageError(
                f"{column} reaches {timestamp}, but the cutoff is {cutoff}"
            )


def leakage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Verify that all feature inputs predate the cutoff, and count the rows the cutoff excludes."""
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    feature_lines = sold_lines(spark, data_dir, settings.feature_window).select(
        "order_id", "order_purchase_timestamp"
    )
    assert_before_cutoff(
        feature_lines.join(
            reviews_before(spark, data_dir, settings.cutoff), "order_id", "left"
        ),
        ["order_purchase_timestamp", "review_creation_date"],
        settings.cutoff,
    )

    def audit_input(input_name: str, df: DataFrame, timestamp: Column) -> DataFrame:
        is_used = timestamp < settings.cutoff
        max_used = F.max(when(is_used, timestamp))
        return df.agg(
            lit(input_name).alias("input_name"),
            count_if(is_used).alias("n_used"),
            count_if(~is_used).alias("n_excluded"),
            avg((~is_used).cast("int")).alias("excluded_share"),
            max_used.alias("max_used"),
            (max_used.isNull() | (max_used < settings.cutoff)).alias("passed"),
        )

    all_lines = sold_lines(spark, data_dir, settings.all_windows)
    feature_reviews = keep_latest_review(reviews).join(
        feature_lines, "order_id", "left_semi"
    )
    return audit_input(
        "purchases", all_lines, col("order_purchase_timestamp")
    ).unionByName(audit_input("reviews", feature_reviews, col("review_creation_date")))
