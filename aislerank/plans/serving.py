"""Build and write the feature tables and the serving bundle, and serve recommendations in batch."""

import dataclasses
import functools
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.operators.candidates import RetrievalTables, retrieve_candidates
from aislerank.operators.cleaning import complete_catalog, keep_latest_review
from aislerank.operators.explanations import N_EXPLAINED, read_cache_log
from aislerank.operators.features import (
    FeatureTables,
    build_customer_features,
    build_product_features,
    build_seller_features,
    load_feature_window_lines,
)
from aislerank.operators.ranking import (
    RANKER_FEATURES,
    AdditiveRanker,
    Ranker,
    build_retrieval_and_features,
    recommend,
)
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import (
    commit,
    read_latest_commit,
    new_run_directory,
    materialise,
)

log = logging.getLogger(__name__)

DEFAULT_K = 10
MAX_K = 50

# The column summed as each artifact's checksum, used with the row count to compare builds.
CHECKSUM_COLUMNS = {
    "copurchase_similarity": "similarity",
    "content_vectors": "w_category",
    "product_popularity": "n_buyers",
    "popularity_lists": "n",
    "customer_geo": "n_uses",
    "customer_features": "monetary",
    "product_features": "median_price_w",
    "seller_features": "seller_order_count",
    "geo_centroids": "n_points",
    "cold_fill_stats": "distance_km",
    "history": None,
}


def materialise_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the customer, product and seller feature tables, and return data quality counts.

    Fails before writing if any purchase or review they use is dated on or after the cutoff.
    """
    output_dir = output_dir or new_run_directory(spark, "feature_tables")
    orders = spark.read.schema(schemas.MARKET_ORDERS_SCHEMA).parquet(
        f"{data_dir}/market_orders.parquet"
    )
    items = spark.read.schema(schemas.ORDER_ITEMS_SCHEMA).parquet(
        f"{data_dir}/order_items.parquet"
    )
    reviews = spark.read.schema(schemas.ORDER_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/order_reviews.parquet"
    )
    payments = spark.read.schema(schemas.ORDER_PAYMENTS_SCHEMA).parquet(
        f"{data_dir}/order_payments.parquet"
    )
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    sellers = spark.read.schema(schemas.SELLERS_SCHEMA).parquet(
        f"{data_dir}/sellers.parquet"
    )
    lines, catalog = run_concurrently(
        spark,
        lambda: load_feature_window_lines(spark, data_dir, settings),
        lambda: complete_catalog(spark, data_dir).checkpoint(),
    )

    def write_table(name: str, table: DataFrame) -> dict[str, int]:
        table.write.mode("overwrite").parquet(f"{output_dir}/{name}")
        return {
            name: spark.read.schema(table.schema)
            .parquet(f"{output_dir}/{name}")
            .count()
        }

    rule_counts = [
        orders.agg(
            count("*").alias("orders_raw"),
            count_if(col("order_status") != "delivered").alias("dropped_not_delivered"),
        ),
        items.agg(
            count("*").alias("item_rows_raw"),
            count_distinct("order_id", "product_id", "seller_id").alias(
                "item_lines_after_unit_dedupe"
            ),
        ),
        reviews.agg(
            count("*").alias("reviews_raw"),
            (count("*") - count_distinct("order_id")).alias(
                "dropped_duplicate_reviews"
            ),
        ),
        products.agg(
            count_if(isnull("product_category_name")).alias("missing_category"),
            sum(count_if(isnull(name)) for name in schemas.PRODUCT_ATTRIBUTES).alias(
                "imputed_attribute_values"
            ),
        ),
        keep_latest_review(reviews)
        .filter(col("review_creation_date") >= settings.cutoff)
        .join(lines, "order_id", "left_semi")
        .agg(count("*").alias("late_reviews_excluded")),
    ]
    reports = run_concurrently(
        spark,
        lambda: {
            name: n
            for counts in rule_counts
            for name, n in counts.first().asDict().items()
        },
        lambda: write_table(
            "customer_features",
            build_customer_features(lines, catalog, payments, settings),
        ),
        lambda: write_table("product_features", build_product_features(lines, catalog)),
        lambda: write_table("seller_features", build_seller_features(lines, sellers)),
    )
    metrics = {name: n for report in reports for name, n in report.items()}
    log.info("feature tables in %s: %s", output_dir, metrics)
    return spark.createDataFrame(list(metrics.items()), "measure string, n long")


def save_bundle(
    location: str,
    retrieval: RetrievalTables,
    features: FeatureTables,
    settings: Settings,
) -> None:
    """Write all serving tables to a new directory, then commit the manifest to mark it ready."""
    spark = retrieval.history.sparkSession
    build_dir = f"builds/{uuid.uuid4().hex}"
    tables = {**vars(features), **vars(retrieval)}
    run_concurrently(
        spark,
        *[
            functools.partial(table.write.parquet, f"{location}/{build_dir}/{name}")
            for name, table in tables.items()
        ],
    )
    manifest = {
        "folder": build_dir,
        "settings": settings.to_document(),
        "feature_columns": RANKER_FEATURES,
        "schemas": {name: table.schema.toDDL() for name, table in tables.items()},
    }
    while not commit(
        spark, location, read_latest_commit(spark, location)[0] + 1, manifest
    ):
        log.info("another build was committed to %s meanwhile", location)
    log.info("the bundle in %s is ready", location)


def load_bundle(
    spark: SparkSession, location: str
) -> tuple[RetrievalTables, FeatureTables, Settings]:
    """Load the latest committed bundle from `location`, ignoring incomplete builds."""
    _, manifest = read_latest_commit(spark, location)
    if manifest is None:
        raise FileNotFoundError(f"no bundle in {location} is ready")
    if manifest["feature_columns"] != RANKER_FEATURES:
        raise ValueError(f"the bundle in {location} was built for other features")
    tables = {
        name: spark.read.schema(schema).parquet(
            f"{location}/{manifest['folder']}/{name}"
        )
        for name, schema in manifest["schemas"].items()
    }
    return (
        RetrievalTables(
            *[tables[field.name] for field in dataclasses.fields(RetrievalTables)]
        ),
        FeatureTables(
            *[tables[field.name] for field in dataclasses.fields(FeatureTables)]
        ),
        Settings.from_document(manifest["settings"]),
    )


def build_serving_artifacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the bundle from the feature window and return artifact row counts and checksums."""
    output_dir = output_dir or new_run_directory(spark, "serving_artifacts")
    retrieval, _, features = build_retrieval_and_features(
        spark, data_dir, None, settings
    )
    save_bundle(output_dir, retrieval, features, settings)

    retrieval, features, _ = load_bundle(spark, output_dir)
    artifacts = {**vars(features), **vars(retrieval)}
    checksums = [
        artifacts[name].agg(
            lit(name).alias("artifact"),
            count("*").alias("n_rows"),
            coalesce(F.sum(column or lit(1)).cast("double"), lit(0.0)).alias("total"),
        )
        for name, column in CHECKSUM_COLUMNS.items()
    ]
    return functools.reduce(DataFrame.unionByName, checksums)


def serve(
    spark: SparkSession,
    data_dir: str,
    customers: DataFrame,
    k: int,
    bundle_dir: str | None,
    ranker: Ranker | None,
    settings: Settings,
    layout: Callable[..., DataFrame] = recommend,
) -> DataFrame:
    """The best k for each distinct `customer_unique_id`, known or not.

    Without a bundle, the recommender is rebuilt from the raw tables. Without a ranker, the saved
    one among those tables is used. The `layout` is `recommend` or `recommend_lists`.
    """
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must be from 1 to {MAX_K}, not {k}")
    ranker = ranker or AdditiveRanker.load(spark, f"{data_dir}/ranker_terms.parquet")
    customer_ids = customers.select("customer_unique_id").distinct()
    if bundle_dir:
        retrieval, features, settings = load_bundle(spark, bundle_dir)
        candidates = retrieve_candidates(customer_ids, retrieval, settings)
    else:
        _, candidates, features = build_retrieval_and_features(
            spark, data_dir, customer_ids, settings
        )
    return layout(candidates, features, ranker, k)


def get_known_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ids from orders and recommendation requests, including duplicates."""
    customers = spark.read.schema(schemas.ORDER_CUSTOMERS_SCHEMA).parquet(
        f"{data_dir}/order_customers.parquet"
    )
    requests = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    return customers.select("customer_unique_id").unionByName(
        requests.select("customer_unique_id")
    )


def generate_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customers: DataFrame | None = None,
    k: int = DEFAULT_K,
    bundle_dir: str | None = None,
    ranker: Ranker | None = None,
    cache_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recommend k products per customer (default: all known ids) and write a response for each.

    Numbers are rounded in the JSON Lines output in `responses`, but not in the returned rows. If
    `cache_path` is set, the first three items of each response include their cached `explanation`.
    """
    output_dir = output_dir or new_run_directory(spark, "recommendations")
    customers = (
        get_known_customer_ids(spark, data_dir) if customers is None else customers
    )
    top_k = materialise(
        serve(spark, data_dir, customers, k, bundle_dir, ranker, settings), "served"
    )
    item_struct = struct(
        "rank",
        "product_id",
        F.round("score", 4).alias("score"),
        "category",
        F.round("price_brl", 2).alias("price_brl"),
        "popularity",
    )
    items = top_k
    if cache_path:
        explanations = read_cache_log(spark, cache_path).select(
            "cache_key", "explanation"
        )
        cache_key = concat_ws(":", "customer_unique_id", "product_id")
        items = top_k.withColumn("cache_key", cache_key).join(
            explanations, "cache_key", "left"
        )
        item_struct = item_struct.withField(
            "explanation", when(col("rank") <= N_EXPLAINED, col("explanation"))
        )
    (
        items.groupBy("customer_unique_id", "route")
        .agg(lit(k).alias("k"), sort_array(collect_list(item_struct)).alias("items"))
        .write.mode("overwrite")
        .json(f"{output_dir}/responses", ignoreNullFields=False)
    )
    return top_k


def generate_explained_recommendations(
    spark: SparkSession,
    data_dir: str,
    cache_path: str | None = None,
    bundle_dir: str | None = None,
    ranker: Ranker | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join cached explanations to each customer's top three items without changing the ranking."""
    top_k, cache = run_concurrently(
        spark,
        lambda: serve(
            spark,
            data_dir,
            get_known_customer_ids(spark, data_dir),
            N_EXPLAINED,
            bundle_dir,
            ranker,
            settings,
        ),
        lambda: read_cache_log(
            spark, cache_path or f"{data_dir}/explanation_cache.parquet"
        ),
    )
    explanations = cache.select(
        "cache_key", "explanation", lit("cache").alias("explanation_source")
    )
    return (
        top_k.withColumn(
            "cache_key", concat_ws(":", "customer_unique_id", "product_id")
        )
        .join(explanations, "cache_key", "left")
        .select(
            "customer_unique_id",
            "rank",
            "product_id",
            "route",
            "explanation",
            "explanation_source",
        )
    )
