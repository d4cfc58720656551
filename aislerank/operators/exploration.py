"""Exploratory analyses for feature selection: outliers, preferences, cohorts and redundancy."""

import itertools
import math

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from aislerank.functions.geography import REGION_SLUGS
from aislerank.functions.statistics import exact_quantiles, compute_histogram
from aislerank.operators.cleaning import (
    buyer_lines,
    categorised_products,
    keep_latest_review,
    sold_lines,
)
from aislerank.operators.features import (
    aggregate_customer_behaviour,
    load_feature_window_lines,
    product_features,
)
from aislerank.operators.ranking import (
    CUSTOMER_COLUMNS,
    PAIR_FEATURES,
    build_logged_pair_matrix,
)
from aislerank.settings import DEFAULT_SETTINGS, TIE_DECIMALS, Settings
from aislerank.sources import schemas

HISTOGRAM_BINS = {"price": 100, "freight_value": 100, "delivery_days": 60}
N_TOP_CATEGORIES = 20
N_MIXED_CATEGORIES = 10
N_TOP_CORRELATED_PAIRS = 8

COHORT_COLUMNS = [
    "monetary",
    "avg_order_value",
    "median_item_price",
    "avg_review_given",
    "avg_installments",
]
PCA_COLUMNS = [
    "popularity",
    "median_price_w",
    "freight_ratio",
    "review_mean",
    "category_satisfaction_rate",
    "has_sales",
    *schemas.PRODUCT_ATTRIBUTES,
]
EXPLAINED_VARIANCE_TARGET = 0.9


def delivery_days() -> Column:
    """Return 24-hour periods from purchase to delivery, rounded down (-1 hour gives -1)."""
    elapsed = col("order_delivered_customer_date") - col("order_purchase_timestamp")
    return floor(elapsed.cast("decimal(24, 6)").cast("double") / 86_400)


def _unpivot_order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit price, unit freight and order delivery time as (`measure`, `value`) rows."""
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    durations = orders.filter(col("order_status") == "delivered").select(
        lit("delivery_days").alias("measure"),
        delivery_days().cast("double").alias("value"),
    )
    amounts = items.unpivot([], ["price", "freight_value"], "measure", "value")
    return amounts.unionByName(durations).filter(col("value").isNotNull())


def outlier_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute quantiles and outlier counts for uncapped prices, freight and delivery time."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    lines = sold_lines(spark, data_dir, settings.feature_window).select(
        "product_id", "unit_price"
    )
    product_prices = (
        exact_quantiles(lines.checkpoint(), ["product_id"], "unit_price", [0.5])
        .join(products, "product_id", "left_semi")
        .select(
            lit("product_price").alias("measure"), col("quantiles")[0].alias("value")
        )
    )
    value_counts = (
        _unpivot_order_measures(spark, data_dir)
        .unionByName(product_prices)
        .groupBy("measure", "value")
        .count()
    )
    value_counts = value_counts.checkpoint()

    q25, median, q75, p99 = (col("quantiles")[i] for i in range(4))
    thresholds = exact_quantiles(
        value_counts, ["measure"], "value", [0.25, 0.5, 0.75, 0.99], weight="count"
    ).select(
        "measure",
        q25.alias("q25"),
        median.alias("median_value"),
        q75.alias("q75"),
        p99.alias("p99"),
        (q75 + 1.5 * (q75 - q25)).alias("fence"),
    )

    def count_above(threshold_col: str) -> Column:
        return F.sum(
            when(F.round("value", 6) > F.round(threshold_col, 6), col("count"))
        )

    outlier_stats = (
        value_counts.join(broadcast(thresholds), "measure")
        .groupBy(thresholds.columns)
        .agg(
            F.sum("count").alias("n"),
            F.max("value").alias("max_value"),
            count_above("fence").alias("n_above_fence"),
            count_above("p99").alias("n_above_p99"),
        )
    )
    return (
        spark.range(1)
        .select(explode(lit([*HISTOGRAM_BINS, "product_price"])).alias("measure"))
        .join(outlier_stats, "measure", "left")
        .fillna(0, ["n", "n_above_fence", "n_above_p99"])
        .select(
            "measure",
            "n",
            "q25",
            "median_value",
            "q75",
            "p99",
            "max_value",
            "fence",
            "n_above_fence",
            try_divide("n_above_fence", "n").alias("share_above_fence"),
            "n_above_p99",
        )
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of unit price, freight and delivery time."""
    return compute_histogram(
        _unpivot_order_measures(spark, data_dir), "measure", HISTOGRAM_BINS
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 translated categories by units sold."""
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    translation = spark.read.schema(schemas.CATEGORY_TRANSLATION_SCHEMA).parquet(
        f"{data_dir}/category_translation.parquet"
    )
    sort_order = [desc("n_units"), "category"]
    return (
        items.groupBy("product_id")
        .count()
        .join(products, "product_id")
        .join(translation, "product_category_name")
        .groupBy(col("product_category_name_english").alias("category"))
        .agg(F.sum("count").alias("n_units"))
        .orderBy(sort_order)
        .limit(N_TOP_CATEGORIES)
        .select(
            row_number().over(Window.orderBy(sort_order)).alias("rank"),
            "category",
            "n_units",
        )
    )


def delivery_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery time and review scores by segment.

    Each order belongs to two segments: its review score, and late or on time.
    """
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    delivered_at = col("order_delivered_customer_date")
    segments = array(
        concat(lit("score_"), col("review_score")),
        when(delivered_at > col("order_estimated_delivery_date"), "late").otherwise(
            "on_time"
        ),
    )
    n, n_orders = col("count"), col("n_orders")
    # Delivery days have low cardinality, so pre-aggregate and compute the median from the counts.
    return (
        orders.filter((col("order_status") == "delivered") & delivered_at.isNotNull())
        .join(keep_latest_review(reviews), "order_id")
        .select(
            explode(segments).alias("segment"),
            delivery_days().alias("days"),
            "review_score",
        )
        .groupBy("segment", "days", "review_score")
        .count()
        .groupBy("segment")
        .agg(
            F.sum(n).alias("n_orders"),
            percentile("days", 0.5, n).alias("median_delivery_days"),
            (F.sum(n * col("review_score")) / F.sum(n)).alias("mean_score"),
        )
        .select(
            "segment",
            "n_orders",
            (2 * n_orders / F.sum(n_orders).over(Window.partitionBy())).alias("share"),
            "median_delivery_days",
            "mean_score",
        )
    )


def repeat_vs_oneshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare spend, payments and reviews of repeat and one-time buyers in the feature window."""
    payments = spark.read.schema(schemas.ORDER_PAYMENTS_SCHEMA).parquet(
        f"{data_dir}/order_payments.parquet"
    )
    n_persons = col("n_persons")
    return (
        aggregate_customer_behaviour(
            load_feature_window_lines(spark, data_dir, settings), payments, settings
        )
        .groupBy(
            when(col("frequency") > 1, "repeat").otherwise("one-shot").alias("cohort")
        )
        .agg(
            count("*").alias("n_persons"),
            *[avg(name).alias(name) for name in COHORT_COLUMNS],
        )
        .select(
            "cohort",
            "n_persons",
            (n_persons / F.sum(n_persons).over(Window.partitionBy())).alias("share"),
            *COHORT_COLUMNS,
        )
    )


def category_region_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each region's distribution of order lines across the top 10 categories."""
    slugs = list(REGION_SLUGS.values())
    n = col("count")
    return (
        buyer_lines(spark, data_dir, settings.feature_window)
        .groupBy("product_id", "region")
        .count()
        .join(categorised_products(spark, data_dir), "product_id")
        .groupBy("category")
        .agg(
            F.sum(n).alias("n_lines"),
            *[
                F.sum(when(col("region") == region, n)).alias(slug)
                for region, slug in REGION_SLUGS.items()
            ],
        )
        .orderBy(desc("n_lines"), "category")
        .limit(N_MIXED_CATEGORIES)
        .withColumns(
            {slug: col(slug) / F.sum(slug).over(Window.partitionBy()) for slug in slugs}
        )
        .withColumn("spread", greatest(*slugs) - least(*slugs))
    )


def feature_describe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the customer features, and the shipping distance of the logged pairs."""
    pairs, features = build_logged_pair_matrix(spark, data_dir, settings)
    customer_features = features.customer_features.select(
        *[col(name).cast("double") for name in CUSTOMER_COLUMNS]
    )
    values = (
        customer_features.unpivot([], CUSTOMER_COLUMNS, "feature", "value")
        .unionByName(pairs.unpivot([], ["distance_km"], "feature", "value"))
        .checkpoint()
    )
    summary_stats = values.groupBy("feature").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        F.stddev("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        spark.range(1)
        .select(explode(lit([*CUSTOMER_COLUMNS, "distance_km"])).alias("feature"))
        .join(summary_stats, "feature", "left")
        .join(
            exact_quantiles(values, ["feature"], "value", [0.25, 0.5, 0.75]),
            "feature",
            "left",
        )
        .select(
            "feature",
            coalesce("n", lit(0)).alias("n"),
            "mean",
            "std",
            "min_value",
            *[
                col("quantiles")[i].alias(name)
                for i, name in enumerate(["q25", "q50", "q75"])
            ],
            "max_value",
        )
    )


def standardise(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Return a z-score expression for each non-constant column, with nulls mapped to 0."""
    column_stats = df.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        ]
    ).first()
    return {
        name: coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, (mean, stddev, has_variance) in zip(columns, column_stats)
        if has_variance
    }


def _standardised_vectors(
    df: DataFrame, columns: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the standardised non-constant columns assembled into `vector`, and their names."""
    standardised = standardise(df, columns)
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="vector")
    return assembler.transform(df.withColumns(standardised)).select("vector"), list(
        standardised
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise ranking feature correlations, flagging the strongest to show redundancy."""
    pairs, _ = build_logged_pair_matrix(spark, data_dir, settings)
    vectors, non_constant_cols = _standardised_vectors(
        pairs.select(PAIR_FEATURES).checkpoint(), PAIR_FEATURES
    )
    correlations = {}
    if non_constant_cols:
        matrix = Correlation.corr(vectors, "vector").first()[0].toArray()
        correlations = {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in itertools.combinations(
                enumerate(non_constant_cols), 2
            )
        }
    ranked_pairs = sorted(
        correlations,
        key=lambda pair: (-round(abs(correlations[pair]), TIE_DECIMALS), pair),
    )
    return spark.createDataFrame(
        [
            (
                *pair,
                correlations.get(pair),
                pair in ranked_pairs[:N_TOP_CORRELATED_PAIRS],
            )
            for pair in itertools.combinations(PAIR_FEATURES, 2)
        ],
        "feature_a string, feature_b string, correlation double, is_strongest boolean",
    )


def product_pca_scree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute explained variance per principal component to measure product feature redundancy."""
    products = (
        product_features(spark, data_dir, settings).select(PCA_COLUMNS).checkpoint()
    )
    vectors, non_constant_cols = _standardised_vectors(products, PCA_COLUMNS)
    rows = []
    if non_constant_cols:
        model = PCA(
            k=len(non_constant_cols), inputCol="vector", outputCol="components"
        ).fit(vectors)
        ratios = model.explainedVariance.toArray().tolist() + [0.0] * (
            len(PCA_COLUMNS) - len(non_constant_cols)
        )
        for component, ratio in enumerate(ratios, 1):
            prev_cumulative = math.fsum(ratios[: component - 1])
            rows.append(
                (
                    component,
                    ratio,
                    prev_cumulative + ratio,
                    round(prev_cumulative, TIE_DECIMALS) < EXPLAINED_VARIANCE_TARGET,
                )
            )
    return spark.createDataFrame(
        rows,
        "component int, variance_ratio double, cumulative_ratio double, needed_for_90 boolean",
    )
