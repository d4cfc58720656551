"""Second-stage ranking: build features for customer-product pairs, score them and keep the top k.

Features are looked up from the feature-window tables, and missing values are imputed with constants
computed alongside those tables, so no value depends on which other pairs are in the batch.
"""

import json
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from aislerank.functions.concurrency import run_concurrently, tasks_for
from aislerank.functions.geography import REGION_SLUGS, haversine_km
from aislerank.functions.joins import cut_into_tiles, look_up, add_bloom_filter_flag
from aislerank.functions.metrics import is_purchased, collect_purchases_by_person
from aislerank.operators.candidates import (
    Candidates,
    RetrievalTables,
    build_retrieval,
    retrieve_candidates,
)
from aislerank.operators.cleaning import (
    complete_catalog,
    customer_geo,
    purchases_in,
    zip_centroids,
)
from aislerank.operators.features import (
    FeatureTables,
    build_features,
    load_feature_window_lines,
)
from aislerank.operators.models import load_model
from aislerank.settings import DEFAULT_SETTINGS, TIE_DECIMALS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import read_document, materialise, write_document

CUSTOMER_COLUMNS = [
    "frequency",
    "monetary",
    "recency_days",
    "avg_order_value",
    "median_item_price",
    "avg_installments",
    "avg_review_given",
]
PRODUCT_COLUMNS = [
    "popularity",
    "median_price_w",
    "freight_ratio",
    "review_mean",
    "price_band",
    "has_sales",
    "category_satisfaction_rate",
    "product_photos_qty",
    "product_description_lenght",
    "product_weight_g",
]
SELLER_COLUMNS = ["seller_order_count", "seller_review_mean"]

PAIR_FEATURES = [
    *[f"c_{name}" for name in CUSTOMER_COLUMNS],
    *[f"p_{name}" for name in PRODUCT_COLUMNS],
    *[f"s_{name}" for name in SELLER_COLUMNS],
    "category_match",
    "price_delta",
    "same_state",
    "distance_km",
    "has_history",
]
REGION_FEATURES = [f"region_{slug}" for slug in REGION_SLUGS.values()]

# The 32 numeric ranker features, in training order.
RANKER_FEATURES = [
    *PAIR_FEATURES,
    "cf_signal",
    "has_cf_signal",
    "p_category_freq",
    *REGION_FEATURES,
]

# The features of this many products take about 25 MB.
MAX_BROADCAST_PRODUCTS = 100_000


class Ranker(Protocol):
    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, the purchase probability, to pairs that have the ranker features."""


@dataclass(frozen=True)
class AdditiveRanker:
    """An additive model of decision stumps, where each feature's bin determines its contribution."""

    terms: list[Row]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveRanker":
        """Load the terms, one per feature, and validate their feature names and bin counts."""
        terms = spark.read.schema(schemas.RANKER_TERMS_SCHEMA).parquet(path).collect()
        for term in terms:
            if term.feature not in RANKER_FEATURES:
                raise ValueError(
                    f"the ranker in {path} needs the unknown feature {term.feature}"
                )
            if len(term.points) != len(term.cuts) + 1:
                raise ValueError(
                    f"{term.feature} in {path} needs one more point than cuts"
                )
        return cls(sorted(terms, key=lambda term: term.feature_index))

    def save(self, spark: SparkSession, path: str) -> None:
        terms = spark.createDataFrame(self.terms, schemas.RANKER_TERMS_SCHEMA)
        terms.write.mode("overwrite").parquet(f"{path}/terms")
        write_document(spark, f"{path}/model.json", json.dumps({"family": "additive"}))

    def points(self) -> dict[str, Column]:
        """Return each feature's log-odds contribution as a native Spark expression."""
        contributions = {}
        for term in self.terms:
            value, case_expr = col(term.feature), None
            for threshold, points in zip(term.cuts, term.points):
                case_expr = (F if case_expr is None else case_expr).when(
                    value < threshold, points
                )
            last_bin = lit(term.points[-1])
            contributions[term.feature] = (
                last_bin if case_expr is None else case_expr.otherwise(last_bin)
            )
        return contributions

    def score(self, pairs: DataFrame) -> DataFrame:
        margin = sum(self.points().values(), lit(0.0))
        return pairs.withColumn("score", 1 / (1 + exp(-margin)))


def load_ranker(spark: SparkSession, path: str) -> Ranker:
    """Load a saved ranker of any model family."""
    if read_document(spark, f"{path}/model.json")["family"] == "additive":
        return AdditiveRanker.load(spark, f"{path}/terms")
    return load_model(spark, path)


def _get_cold_start_fill_values(features: FeatureTables) -> dict[str, float]:
    """Return the fill value for each ranker feature: a feature-window statistic, or 0."""
    fill_stats, unknown_category = run_concurrently(
        features.cold_fill_stats.sparkSession,
        features.cold_fill_stats.first,
        features.category_shares.filter(col("category") == "unknown").first,
    )
    fill_values = {
        "c_recency_days": fill_stats.recency_days,
        "c_avg_review_given": fill_stats.avg_review_given,
        "s_seller_review_mean": fill_stats.seller_review_mean,
        "distance_km": fill_stats.distance_km,
        # Products missing from the catalog are treated as category 'unknown'.
        "p_category_freq": unknown_category and unknown_category.line_share,
    }
    return {name: fill_values.get(name) or 0.0 for name in RANKER_FEATURES}


def _with_customer_features(
    df: DataFrame,
    features: FeatureTables,
    fill_values: dict[str, float],
    n_partitions: int = 0,
) -> DataFrame:
    """Add imputed customer features and the raw columns needed to compute pair features."""
    # Every buyer has a location row, so this table covers all known customers.
    locations = features.customer_geo.join(
        features.geo_centroids, "zip_code_prefix", "left"
    ).select(
        "customer_unique_id",
        col("state").alias("home_state"),
        col("region").alias("home_region"),
        col("lat").alias("home_lat"),
        col("lng").alias("home_lng"),
    )
    if n_partitions:
        # Repartition both sides, or the planner reshuffles the input to match the customer join.
        df, locations = (
            side.repartition(n_partitions, "customer_unique_id")
            for side in (df, locations)
        )
    purchase_stats = features.customer_features.drop(
        "state", "zip_code_prefix", "region"
    )
    customers = locations.join(purchase_stats, "customer_unique_id", "left")
    return df.join(customers, "customer_unique_id", "left").select(
        *df.columns,
        *[
            coalesce(c, lit(fill_values[f"c_{c}"])).alias(f"c_{c}")
            for c in CUSTOMER_COLUMNS
        ],
        isnotnull("frequency").cast("double").alias("has_history"),
        *[
            when(col("home_region") == region, 1.0)
            .otherwise(0.0)
            .alias(f"region_{slug}")
            for region, slug in REGION_SLUGS.items()
        ],
        coalesce("home_region", lit("unknown")).alias("c_region"),
        "preferred_category",
        "median_item_price",
        "home_state",
        "home_lat",
        "home_lng",
    )


def _with_product_features(
    df: DataFrame | None, features: FeatureTables, fill_values: dict[str, float]
) -> DataFrame:
    """Add imputed and raw product and main-seller features to `df`, or to the catalog if None."""
    sellers = features.seller_features.join(
        features.geo_centroids,
        col("seller_zip_code_prefix") == col("zip_code_prefix"),
        "left",
    )
    # Unsold products bypass the join to avoid skew on their null seller key.
    has_seller = col("main_seller_id").isNotNull()
    products = (
        features.product_features.filter(has_seller)
        .join(sellers, col("main_seller_id") == col("seller_id"), "left")
        .unionByName(
            features.product_features.filter(~has_seller), allowMissingColumns=True
        )
        .join(features.category_shares, "category", "left")
        .fillna({"line_share": 0.0})
    )
    if df is not None:
        products = look_up(df, products, ["product_id"], ["customer_unique_id"])
    return products.select(
        *(["product_id"] if df is None else df.columns),
        *[
            coalesce(c, lit(fill_values[f"p_{c}"])).alias(f"p_{c}")
            for c in PRODUCT_COLUMNS
        ],
        *[
            coalesce(c, lit(fill_values[f"s_{c}"])).alias(f"s_{c}")
            for c in SELLER_COLUMNS
        ],
        coalesce("line_share", lit(fill_values["p_category_freq"])).alias(
            "p_category_freq"
        ),
        coalesce("category", lit("unknown")).alias("p_category"),
        "category",
        "median_price_w",
        "seller_state",
        col("lat").alias("seller_lat"),
        col("lng").alias("seller_lng"),
    )


def _with_pair_features(pairs: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Add customer-product interaction features, using raw values so imputed ones never match."""
    conditions = {
        "category_match": col("preferred_category") == col("category"),
        "same_state": col("home_state") == col("seller_state"),
        "has_cf_signal": col("cf_signal") > 0,
    }
    differences = {
        "price_delta": col("median_price_w") - col("median_item_price"),
        "distance_km": haversine_km(
            col("home_lat"), col("home_lng"), col("seller_lat"), col("seller_lng")
        ),
    }
    return pairs.withColumns(
        {
            name: when(condition, 1.0).otherwise(0.0)
            for name, condition in conditions.items()
        }
        | {
            name: coalesce(value, lit(fill_values[name]))
            for name, value in differences.items()
        }
    )


def add_copurchase_signal(
    pairs: DataFrame, history: DataFrame, similarity: DataFrame
) -> DataFrame:
    """Add `cf_signal`, the summed similarity of each product to the customer's past purchases."""
    query_pairs = (
        add_bloom_filter_flag(pairs, history, ["customer_unique_id"])
        .filter(col("may_match"))
        .select("customer_unique_id", "product_id")
        .distinct()
        .checkpoint()
    )
    past_purchases = history.select(
        "customer_unique_id", col("product_id").alias("other_product_id")
    )
    query_pairs, past_purchases = cut_into_tiles(
        query_pairs,
        past_purchases,
        "customer_unique_id",
        ["product_id"],
        ["other_product_id"],
    )
    signals = (
        query_pairs.join(
            past_purchases, ["customer_unique_id", "tile_row", "tile_column"]
        )
        .join(similarity, ["product_id", "other_product_id"])
        .groupBy("customer_unique_id", "product_id")
        .agg(F.sum("similarity").alias("cf_signal"))
    )
    return pairs.join(signals, ["customer_unique_id", "product_id"], "left").fillna(
        {"cf_signal": 0.0}
    )


def build_pair_matrix(pairs: DataFrame, features: FeatureTables) -> DataFrame:
    """Add the ranker features to pairs that have a `cf_signal`, imputing values for unknown IDs."""
    fill_values, pairs = run_concurrently(
        pairs.sparkSession,
        lambda: _get_cold_start_fill_values(features),
        pairs.checkpoint,
    )
    # Size partitions by row count: product features repeat, so shuffle size understates sort cost.
    n_partitions = tasks_for(pairs.sparkSession, pairs.count())
    joined = _with_customer_features(
        _with_product_features(pairs, features, fill_values),
        features,
        fill_values,
        n_partitions,
    )
    passthrough_columns = [name for name in pairs.columns if name != "cf_signal"]
    return _with_pair_features(joined, fill_values).select(
        *passthrough_columns, *RANKER_FEATURES, "p_category", "c_region"
    )


def build_candidate_matrix(
    candidates: Candidates,
    features: FeatureTables,
    customer_attributes: DataFrame | None = None,
) -> DataFrame:
    """Build each candidate's ranker features, with its route, first-stage rank, category and price.

    Most customers share one of six candidate lists. Those lists are joined to product features and
    then broadcast, so most pairs are never shuffled and best sellers cause no join skew. The most
    common products in personalised lists are also broadcast. The remaining products are looked up
    once per list rather than once per customer. The output is partitioned by `list_key`, which
    co-locates each customer's pairs so `rank_candidates` can rank them without another shuffle.

    Args:
        customer_attributes: extra columns, with at most one row per `customer_unique_id`. They are
            joined to customers before expansion into pairs, which avoids shuffling the pairs.
    """
    spark = candidates.routes.sparkSession
    fill_values = _get_cold_start_fill_values(features)
    routes, extra_columns = candidates.routes, []
    if customer_attributes is not None:
        routes = routes.join(customer_attributes, "customer_unique_id", "left")
        extra_columns = customer_attributes.drop("customer_unique_id").columns

    def enrich_lists() -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        products = _with_product_features(None, features, fill_values).checkpoint()
        lists = candidates.lists
        product_counts = (
            lists.groupBy("product_id").count().orderBy(desc("count"), "product_id")
        )
        top_products = broadcast(product_counts.limit(MAX_BROADCAST_PRODUCTS))
        common_features = broadcast(
            products.join(top_products, "product_id", "left_semi").checkpoint()
        )
        rare_items = lists.join(common_features, "product_id", "left_anti")
        return (
            products.join(broadcast(candidates.shared), "product_id"),
            common_features,
            lists.join(common_features, "product_id", "left_semi"),
            look_up(rare_items, products, ["product_id"], ["list_key"]),
        )

    def enrich_customers() -> DataFrame:
        fallback_key = concat(lit(":"), "customer_unique_id")
        return (
            _with_customer_features(routes, features, fill_values)
            .join(candidates.readers, "customer_unique_id", "left")
            .withColumn("list_key", coalesce("list_key", fallback_key))
            .checkpoint()
        )

    (
        (shared_lists, common_features, common_items, rare_items),
        customers,
        n_customers,
        list_length,
    ) = run_concurrently(
        spark,
        enrich_lists,
        enrich_customers,
        candidates.routes.count,
        candidates.shared.filter(col("list_name") == "global").count,
    )
    customers = customers.repartition(
        tasks_for(spark, n_customers * list_length), "list_key"
    )
    cold_pairs = customers.join(broadcast(shared_lists), "list_name").withColumn(
        "cf_signal", lit(0.0)
    )
    personalised_lists = rare_items.unionByName(common_items, allowMissingColumns=True)
    column_aliases = {
        name: f"common_{name}" for name in common_features.drop("product_id").columns
    }
    warm_pairs = (
        customers.hint("shuffle_hash")
        .join(personalised_lists, "list_key")
        .join(common_features.withColumnsRenamed(column_aliases), "product_id", "left")
        .withColumns(
            {name: coalesce(name, alias) for name, alias in column_aliases.items()}
        )
        .drop(*column_aliases.values())
    )
    passthrough_columns = [
        "customer_unique_id",
        "product_id",
        "route",
        "region",
        "stage1_rank",
        "list_key",
    ]
    return _with_pair_features(cold_pairs.unionByName(warm_pairs), fill_values).select(
        *passthrough_columns,
        *RANKER_FEATURES,
        "category",
        col("median_price_w").alias("price_brl"),
        *extra_columns,
    )


def build_labelled_matrix(
    candidates: Candidates, features: FeatureTables, purchases: DataFrame
) -> DataFrame:
    """Build the candidate matrix with a `label` column that is 1 for purchased pairs."""
    matrix = build_candidate_matrix(
        candidates, features, collect_purchases_by_person(purchases)
    )
    return matrix.withColumn("label", is_purchased().cast("int")).drop("held", "n_held")


def build_retrieval_and_features(
    spark: SparkSession, data_dir: str, persons: DataFrame | None, settings: Settings
) -> tuple[RetrievalTables, Candidates | None, FeatureTables]:
    """Build retrieval and feature tables concurrently, with candidates for `persons` if given."""
    inputs = run_concurrently(
        spark,
        lambda: load_feature_window_lines(spark, data_dir, settings),
        lambda: complete_catalog(spark, data_dir).checkpoint(),
        customer_geo(spark, data_dir).checkpoint,
        zip_centroids(spark, data_dir).checkpoint,
    )
    return fit_retrieval_and_features(spark, data_dir, *inputs, persons, settings)


def fit_retrieval_and_features(
    spark: SparkSession,
    data_dir: str,
    lines: DataFrame,
    catalog: DataFrame,
    homes: DataFrame,
    centroids: DataFrame,
    persons: DataFrame | None,
    settings: Settings,
) -> tuple[RetrievalTables, Candidates | None, FeatureTables]:
    """Like `build_retrieval_and_features`, but takes materialised inputs reusable across fits."""

    def run_retrieval() -> tuple[RetrievalTables, Candidates | None]:
        retrieval = build_retrieval(lines, catalog, homes, settings)
        return retrieval, (
            None
            if persons is None
            else retrieve_candidates(persons, retrieval, settings)
        )

    (retrieval, candidates), features = run_concurrently(
        spark,
        run_retrieval,
        lambda: build_features(
            spark, data_dir, lines, catalog, homes, centroids, settings
        ),
    )
    return retrieval, candidates, features


def build_logged_pair_matrix(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, FeatureTables]:
    """Return features for each distinct pair in the serve log, and the feature tables used."""
    requests = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        f"{data_dir}/serve_log.parquet"
    )
    pairs = (
        requests.select(
            "customer_unique_id", explode("shown.product_id").alias("product_id")
        )
        .filter(col("product_id").isNotNull())
        .distinct()
        .withColumn("cf_signal", lit(0.0))
    )
    lines, catalog, centroids = run_concurrently(
        spark,
        lambda: load_feature_window_lines(spark, data_dir, settings),
        lambda: complete_catalog(spark, data_dir).checkpoint(),
        zip_centroids(spark, data_dir).checkpoint,
    )
    locations = customer_geo(spark, data_dir)
    features = build_features(
        spark, data_dir, lines, catalog, locations, centroids, settings
    )
    columns = [
        "customer_unique_id",
        "product_id",
        *PAIR_FEATURES,
        "p_category",
        "c_region",
    ]
    return build_pair_matrix(pairs, features).select(columns), features


def build_logged_pair_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build ranking features for the logged pairs, imputing missing values."""
    pairs, _ = build_logged_pair_matrix(spark, data_dir, settings)
    return pairs


def build_holdout_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the numeric feature matrix for every holdout buyer's candidates."""
    purchases = purchases_in(spark, data_dir, settings.holdout_window)
    buyers = purchases.select("customer_unique_id").distinct()
    _, candidates, features = build_retrieval_and_features(
        spark, data_dir, buyers, settings
    )
    matrix = build_candidate_matrix(candidates, features)
    return matrix.select("customer_unique_id", "product_id", *RANKER_FEATURES)


def rank_candidates(
    matrix: DataFrame, ranker: Ranker, k: int | None = None
) -> DataFrame:
    """Add `score` and per-customer `rank` to a candidate matrix, keeping the top k if given."""
    partition_columns = [
        name for name in ("customer_unique_id", "list_key") if name in matrix.columns
    ]
    rank_window = Window.partitionBy(partition_columns).orderBy(
        F.round("score", TIE_DECIMALS).desc(), "product_id"
    )
    ranked = ranker.score(matrix).withColumn("rank", row_number().over(rank_window))
    return ranked if k is None else ranked.filter(col("rank") <= k)


def served_route_column() -> Column:
    """Return the `route` reported in responses, mapping 'hybrid_only' to 'two_stage' after ranking."""
    return when(col("route") == "hybrid_only", "two_stage").otherwise(col("route"))


def rank_and_label(
    matrix: DataFrame, ranker: Ranker, purchases: DataFrame
) -> DataFrame:
    """Score a candidate matrix, rank it per customer and label the purchased pairs.

    The purchases join is skipped if the matrix already has the `collect_purchases_by_person` columns.
    """
    ranked = rank_candidates(matrix, ranker)
    if "held" not in matrix.columns:
        ranked = ranked.join(
            collect_purchases_by_person(purchases), "customer_unique_id", "left"
        )
    return ranked.select(
        "customer_unique_id",
        "product_id",
        "route",
        "stage1_rank",
        "score",
        "rank",
        is_purchased().cast("int").alias("label"),
        "region",
    )


@dataclass(frozen=True)
class Backtest:
    """The recommender as of the cutoff, with its candidates for the holdout buyers.

    Attributes:
        purchases: the distinct customer-product pairs purchased in the holdout window.
    """

    retrieval: RetrievalTables
    candidates: Candidates
    features: FeatureTables
    ranker: Ranker
    purchases: DataFrame

    def of(self, purchases: DataFrame) -> "Backtest":
        """Return a copy restricted to the given purchases and the customers who made them."""
        return replace(
            self, candidates=self.candidates.of(purchases), purchases=purchases
        )

    @cached_property
    def matrix(self) -> DataFrame:
        return build_candidate_matrix(self.candidates, self.features)

    def ranked_and_labelled(self) -> DataFrame:
        """Return the same rows as `scored` without materialising them."""
        matrix = build_candidate_matrix(
            self.candidates, self.features, collect_purchases_by_person(self.purchases)
        )
        return rank_and_label(matrix, self.ranker, self.purchases)

    @cached_property
    def scored(self) -> DataFrame:
        return materialise(self.ranked_and_labelled(), "scored_pairs")


def run_backtest(spark: SparkSession, data_dir: str, settings: Settings) -> Backtest:
    """Rebuild the recommender from the feature window and retrieve candidates for holdout buyers."""
    ranker = AdditiveRanker.load(spark, f"{data_dir}/ranker_terms.parquet")
    purchases = purchases_in(spark, data_dir, settings.holdout_window).checkpoint()
    buyers = purchases.select("customer_unique_id").distinct()
    retrieval, candidates, features = build_retrieval_and_features(
        spark, data_dir, buyers, settings
    )
    return Backtest(retrieval, candidates, features, ranker, purchases)


def scored_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every holdout buyer's candidates with the saved ranker and label the purchased pairs."""
    return run_backtest(spark, data_dir, settings).ranked_and_labelled()


def recommend(
    candidates: Candidates, features: FeatureTables, ranker: Ranker, k: int
) -> DataFrame:
    """Return each customer's top k candidates by score, with the route and product attributes."""
    return rank_candidates(
        build_candidate_matrix(candidates, features), ranker, k
    ).select(
        "customer_unique_id",
        "rank",
        "product_id",
        "score",
        served_route_column().alias("route"),
        "category",
        "price_brl",
        col("p_popularity").cast("long").alias("popularity"),
    )


def build_recommendation_lists(
    candidates: Candidates, features: FeatureTables, ranker: Ranker, k: int
) -> DataFrame:
    """Return one row per customer with `route` and the top k `items`, without an extra shuffle."""
    items = sort_array(collect_list(struct("rank", "product_id", "score")))
    return (
        rank_candidates(build_candidate_matrix(candidates, features), ranker, k)
        .groupBy("customer_unique_id", "list_key", served_route_column().alias("route"))
        .agg(items.alias("items"))
        .drop("list_key")
    )
