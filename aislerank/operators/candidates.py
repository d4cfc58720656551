"""Candidate generation, the recommender's first stage: a shortlist of products for every customer.

Warm customers (those with a purchase history) get a blend of two scores. The co-purchase score
favours products that share buyers with their purchases, and the content score favours similar
products, sold or not. Cold-start customers get regional best sellers, falling back to global ones.

Results are exact over the whole catalog, without a cross join of customers and products:

- Customers with identical histories share one profile, which is scored once.
- A profile's anchors are its product with the most neighbours, plus a few more with long lists.
  Anchor neighbour lists are searched in place and only the top neighbours are fetched, which avoids
  a buyers-by-neighbours fan-out for best sellers.
- Lower-ranked neighbours only accumulate score if they appear in several lists. Tasks intersect the
  lists and return the top shared neighbours, along with the lists' inner products.
- Best sellers that co-occur in many profiles are merged into one anchor with a summed list.
- The mean and standard deviation used to standardise each score are derived from catalog aggregates.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    map_values,
    max_by,
    monotonically_increasing_id,
    percentile,
    pmod,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from aislerank.functions.block_search import TIE_MARGIN
from aislerank.functions.concurrency import run_concurrently, tasks_for
from aislerank.functions.joins import ROWS_PER_LOOKUP_TILE, cut_into_tiles, look_up
from aislerank.functions.quantised_search import (
    is_quantised,
    quantise_products,
    search_quantised_index,
)
from aislerank.functions.shared_neighbours import find_top_shared_neighbours
from aislerank.functions.vector_search import (
    find_top_k_candidates,
    build_product_index,
    compute_score_threshold,
    search_cells,
    search_top_k,
)
from aislerank.operators.cleaning import (
    buyer_lines,
    complete_catalog,
    customer_geo,
    purchases_in,
)
from aislerank.settings import DEFAULT_SETTINGS, TIE_DECIMALS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import materialise

log = logging.getLogger(__name__)

HEAD_QUANTILE = 0.9
# Few profiles have more than this many best sellers in common.
MAX_MERGED_PRODUCTS = 4
# Searching only pays off for a few neighbour lists that are several times longer than their top k;
# all other lists are scanned in full.
MAX_ANCHORS = 4
HEADS_PER_LONG_LIST = 4
# Customers per replica of a profile's candidate list, so that common profiles don't skew joins.
PERSONS_PER_LIST = 1000

# One content vector column per listing attribute.
ATTRIBUTE_WEIGHT_COLUMNS = [
    name.replace("product_", "w_") for name in schemas.PRODUCT_ATTRIBUTES
]


@dataclass(frozen=True)
class RetrievalTables:
    """The tables needed to retrieve candidates for any customer."""

    history: DataFrame
    copurchase_similarity: DataFrame
    content_vectors: DataFrame
    content_index: DataFrame
    product_popularity: DataFrame
    popularity_lists: DataFrame
    customer_geo: DataFrame


@dataclass(frozen=True)
class Candidates:
    """Candidates for a set of customers, with each shared list stored only once.

    Attributes:
        routes: `customer_unique_id`, `region`, `route` and, for popularity routes, `list_name`.
        readers: maps each warm `customer_unique_id` to a `list_key`, shared by identical histories.
        lists: `list_key`, `stage1_rank`, `product_id` and `cf_signal`.
        shared: `list_name`, `stage1_rank` and `product_id`; at most six short lists.
    """

    routes: DataFrame
    readers: DataFrame
    lists: DataFrame
    shared: DataFrame

    @property
    def personal(self) -> DataFrame:
        """The `lists` with a copy for each reader's `customer_unique_id`."""
        return self.readers.join(self.lists, "list_key").drop("list_key")

    def of(self, persons: DataFrame) -> "Candidates":
        """Filter the candidates to the given customers."""
        return replace(
            self, routes=self.routes.join(persons, "customer_unique_id", "left_semi")
        )

    def rows(self) -> DataFrame:
        """Return one row per customer and candidate."""
        columns = ["customer_unique_id", "stage1_rank", "product_id", "route", "region"]
        warm = self.routes.join(self.readers, "customer_unique_id").join(
            self.lists, "list_key"
        )
        cold = self.routes.join(broadcast(self.shared), "list_name")
        return warm.select(columns).unionByName(cold.select(columns))

    def rows_for(self, persons: DataFrame) -> DataFrame:
        """Join each row of `persons` to its candidates, partitioned by an added `list_key` column."""
        fallback_key = concat(lit(":"), "customer_unique_id")
        keyed = (
            persons.join(self.routes, "customer_unique_id")
            .join(self.readers, "customer_unique_id", "left")
            .withColumn("list_key", coalesce("list_key", fallback_key))
            .checkpoint()
        )
        n_rows = (
            keyed.count() * self.shared.filter(col("list_name") == "global").count()
        )
        keyed = keyed.repartition(tasks_for(keyed.sparkSession, n_rows), "list_key")
        warm = keyed.hint("shuffle_hash").join(self.lists.drop("cf_signal"), "list_key")
        return keyed.join(broadcast(self.shared), "list_name").unionByName(warm)


def feature_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load and checkpoint each customer's purchases of catalog products in the feature window."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    return (
        purchases_in(spark, data_dir, settings.feature_window)
        .join(products, "product_id", "left_semi")
        .checkpoint()
    )


# Popularity


def count_buyers(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `n_buyers` for every catalog product, including those with no buyers."""
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("n_buyers"))
    return (
        catalog.select("product_id")
        .join(buyer_counts, "product_id", "left")
        .fillna({"n_buyers": 0})
    )


def add_popularity_percentile(buyer_counts: DataFrame) -> DataFrame:
    """Add a popularity percentile and a top-decile flag to the output of `count_buyers`."""
    # Counts that sum to T have fewer than sqrt(2T) + 1 distinct values, which bounds the size of both
    # the unpartitioned windows and the broadcast.
    histogram = buyer_counts.groupBy("n_buyers").agg(count("*").alias("n"))
    global_window = Window.partitionBy()
    mean_rank = F.sum("n").over(Window.orderBy("n_buyers")) - (col("n") - 1) / 2
    nonzero_count = when(col("n_buyers") > 0, col("n_buyers"))
    head_cutoff = percentile(nonzero_count, HEAD_QUANTILE, col("n")).over(global_window)
    percentiles = histogram.select(
        "n_buyers",
        (mean_rank / F.sum("n").over(global_window)).alias("pop_pct"),
        coalesce(nonzero_count >= F.round(head_cutoff, TIE_DECIMALS), lit(False)).alias(
            "is_head"
        ),
    )
    return buyer_counts.join(broadcast(percentiles), "n_buyers").select(
        "product_id", "n_buyers", "pop_pct", "is_head"
    )


def product_popularity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every catalog product by distinct buyer count and flag it as head or long tail."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    purchases = purchases_in(spark, data_dir, settings.feature_window)
    return add_popularity_percentile(count_buyers(purchases, products).checkpoint())


def rank_best_sellers(
    order_lines: DataFrame, buyer_counts: DataFrame, settings: Settings
) -> DataFrame:
    """Rank products by order line count per region, and by buyer count for the 'global' list."""
    regional_counts = (
        order_lines.filter(col("region").isNotNull())
        .groupBy(col("region").alias("list_name"), "product_id")
        .agg(count("*").alias("n"))
        .join(buyer_counts, "product_id", "left_semi")
    )
    global_counts = buyer_counts.select(
        lit("global").alias("list_name"), "product_id", col("n_buyers").alias("n")
    )
    # Spark pushes the row_number limit down to each map task, so no list is fully sorted.
    rank_window = Window.partitionBy("list_name").orderBy(desc("n"), "product_id")
    return (
        regional_counts.unionByName(global_counts)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= settings.regional_depth)
        .filter((col("list_name") != "global") | (col("rank") <= settings.list_length))
        .select("list_name", "rank", "product_id", "n")
    )


def popularity_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank regional and global best sellers for cold-start customers."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    order_lines = (
        buyer_lines(spark, data_dir, settings.feature_window)
        .select("customer_unique_id", "product_id", "region")
        .checkpoint()
    )
    purchases = (
        order_lines.select("customer_unique_id", "product_id").dropna().distinct()
    )
    return rank_best_sellers(order_lines, count_buyers(purchases, products), settings)


# Co-purchase scores


def count_co_buyers(
    left: DataFrame, right: DataFrame, ordered: bool = False
) -> DataFrame:
    """Count the customers who have `product_id` in `left` and `other_product_id` in `right`.

    Long histories are split into tiles to distribute a reseller's pairs across the cluster. With
    `ordered`, only pairs where `product_id < other_product_id` are counted.
    """
    other_purchases = right.select(
        "customer_unique_id", col("product_id").alias("other_product_id")
    )
    left, right = cut_into_tiles(
        left,
        other_purchases,
        "customer_unique_id",
        ["product_id"],
        ["other_product_id"],
    )
    pairs = left.join(right, ["customer_unique_id", "tile_row", "tile_column"])
    if ordered:
        pairs = pairs.filter(col("product_id") < col("other_product_id"))
    return pairs.groupBy("product_id", "other_product_id").agg(
        count("*").alias("co_buyers")
    )


def cosine_from_counts(pair_counts: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Convert each unordered pair's `co_buyers` to a cosine similarity, emitting both directions."""
    other_buyer_counts = buyer_counts.select(
        col("product_id").alias("other_product_id"),
        col("n_buyers").alias("other_buyers"),
    )
    left_id = col("product_id")
    right_id = col("other_product_id")
    directions = array(
        struct(left_id, right_id),
        struct(right_id.alias("product_id"), left_id.alias("other_product_id")),
    )
    norm = sqrt(col("n_buyers").cast("double") * col("other_buyers"))
    return (
        pair_counts.join(buyer_counts, "product_id")
        .join(other_buyer_counts, "other_product_id")
        .select(
            inline(directions),
            "co_buyers",
            (col("co_buyers") / norm).alias("similarity"),
        )
    )


def compute_item_similarity(history: DataFrame) -> DataFrame:
    """Compute the similarity of each product pair that shares a buyer in the checkpointed history."""
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("n_buyers"))
    return cosine_from_counts(
        count_co_buyers(history, history, ordered=True), buyer_counts
    )


def copurchase_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the cosine similarity of each product pair that shares a buyer."""
    return compute_item_similarity(feature_history(spark, data_dir, settings))


def deduplicate_histories(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each customer's `profile` and each profile's products; identical histories share a profile.

    Histories are compared by a 128-bit fingerprint of the product set. It is aggregated map-side,
    so no history is ever collected in one place. The profile id is shuffled with every candidate,
    so it is a short surrogate key, which is not stable across calls.
    """
    hash_columns = {
        f"half_{seed}": bit_xor(xxhash64(lit(seed), "product_id")) for seed in (1, 2)
    }
    fingerprints = (
        history.groupBy("customer_unique_id")
        .agg(*[column.alias(name) for name, column in hash_columns.items()])
        .checkpoint()
    )
    profile_id = conv(monotonically_increasing_id().cast("string"), 10, 32)
    profiles = (
        fingerprints.select(*hash_columns)
        .distinct()
        .withColumn("profile", profile_id)
        .checkpoint()
    )
    profile_map = (
        fingerprints.join(profiles, list(hash_columns)).drop(*hash_columns).checkpoint()
    )
    baskets = (
        history.join(profile_map, "customer_unique_id")
        .select("profile", "product_id")
        .distinct()
    )
    return profile_map, baskets.checkpoint()


def merge_best_sellers(
    baskets: DataFrame, similarity: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return baskets and similarities with frequently co-purchased best sellers merged into one product.

    Products that are often bought together share many neighbours, which would be fetched for every
    buyer of both. Each such set gets one list of summed similarities instead, leaving all scores
    unchanged. With its products sorted by descending neighbour count, a profile merges the longest
    prefix for which the rows saved, across all profiles with that prefix, exceed the new list's rows.
    """
    similarity = similarity.select("product_id", "other_product_id", "similarity")
    neighbour_counts = similarity.groupBy("product_id").agg(count("*").alias("width"))
    profile_window = Window.partitionBy("profile").orderBy(desc("width"), "product_id")
    prefixes = (
        baskets.join(neighbour_counts.filter(col("width") > depth), "product_id")
        .withColumn("place", row_number().over(profile_window))
        .filter(col("place") <= MAX_MERGED_PRODUCTS)
        .select(
            "profile",
            collect_list("product_id").over(profile_window).alias("parts"),
            F.sum("width").over(profile_window).alias("n_all"),
            F.max("width").over(profile_window).alias("n_widest"),
        )
        .filter(size("parts") > 1)
    )
    eligible_prefixes = (
        prefixes.groupBy("parts", "n_all", "n_widest")
        .count()
        .filter(col("count") * (col("n_all") - col("n_widest")) > col("n_all"))
    )
    merged = (
        prefixes.join(eligible_prefixes, "parts", "left_semi")
        .groupBy("profile")
        .agg(max_by("parts", "n_all").alias("parts"))
        .withColumn("merged_id", concat(lit("\0"), to_json("parts")))
        .checkpoint()
    )
    if merged.isEmpty():
        return baskets, similarity

    components = merged.select(
        "merged_id", explode("parts").alias("product_id")
    ).distinct()
    components, neighbours = cut_into_tiles(
        components, similarity, "product_id", ["merged_id"], ["other_product_id"]
    )
    merged_similarity = (
        components.join(neighbours, ["product_id", "tile_row", "tile_column"])
        .groupBy(col("merged_id").alias("product_id"), "other_product_id")
        .agg(F.sum("similarity").alias("similarity"))
        .checkpoint()
    )
    is_merged = coalesce(array_contains("parts", col("product_id")), lit(False))
    unmerged = baskets.join(merged, "profile", "left").filter(~is_merged)
    return (
        unmerged.select("profile", "product_id").union(
            merged.select("profile", "merged_id")
        ),
        similarity.unionByName(merged_similarity),
    )


def select_anchors(
    baskets: DataFrame, similarity: DataFrame, neighbour_threshold: float = math.inf
) -> DataFrame:
    """Return each profile's `anchors`, with their neighbour statistics, and its total score `cf_sum`.

    Anchors are sorted by descending neighbour count, and all but the first must exceed
    `neighbour_threshold`. The columns `owners`, `n_entries`, `cf_squares` and `cf_lengths` are
    aggregated over all of the profile's neighbour lists.
    """
    neighbour_stats = similarity.groupBy("product_id").agg(
        count("*").alias("n_neighbours"),
        F.sum("similarity").alias("total"),
        F.sum(col("similarity") ** 2).alias("squares"),
    )
    baskets_with_stats = baskets.join(neighbour_stats, "product_id")
    anchor = struct("n_neighbours", col("product_id").alias("anchor"), "squares")
    profile_window = Window.partitionBy("profile").orderBy(
        desc("n_neighbours"), "product_id"
    )
    anchors = (
        baskets_with_stats.withColumn("place", row_number().over(profile_window))
        .filter(col("place") <= MAX_ANCHORS)
        .filter((col("place") == 1) | (col("n_neighbours") > neighbour_threshold))
        .groupBy("profile")
        .agg(sort_array(collect_list(anchor), asc=False).alias("anchors"))
    )
    totals = baskets_with_stats.groupBy("profile").agg(
        collect_list("product_id").alias("owners"),
        F.sum("n_neighbours").alias("n_entries"),
        F.sum("total").alias("cf_sum"),
        F.sum("squares").alias("cf_squares"),
        F.sum(sqrt("squares")).alias("cf_lengths"),
    )
    return anchors.join(totals, "profile")


def _get_neighbour_lists(similarity: DataFrame, source_col: str) -> DataFrame:
    """Rename the similarity columns to `source_col`, the neighbour's `product_id` and `via_<source_col>`."""
    return similarity.select(
        col("product_id").alias(source_col),
        col("other_product_id").alias("product_id"),
        col("similarity").alias(f"via_{source_col}"),
    )


def _get_anchor_ids(anchors: DataFrame) -> DataFrame:
    return anchors.select("profile", col("anchors.anchor").alias("anchor_ids"))


def join_non_anchor_neighbours(
    baskets: DataFrame,
    anchors: DataFrame,
    similarity: DataFrame,
    product_features: DataFrame | None = None,
) -> DataFrame:
    """Join each non-anchor basket row to its neighbours, with their `product_id` and `cf` score.

    Args:
        product_features: extra columns keyed by `product_id`, joined to the neighbour lists before
            those fan out to the profiles.
    """
    non_anchors = (
        baskets.join(_get_anchor_ids(anchors), "profile")
        .filter(~array_contains("anchor_ids", col("product_id")))
        .drop("anchor_ids")
        .withColumnRenamed("product_id", "owner")
        .checkpoint()
    )
    tiled_baskets, neighbours = cut_into_tiles(
        non_anchors,
        _get_neighbour_lists(similarity, "owner"),
        "owner",
        ["profile"],
        ["product_id"],
    )
    neighbours = neighbours.join(
        non_anchors.select("owner").distinct(), "owner", "left_semi"
    )
    if product_features is not None:
        neighbours = neighbours.join(product_features, "product_id")
    joined = tiled_baskets.join(neighbours, ["owner", "tile_row", "tile_column"])
    return joined.withColumnRenamed("via_owner", "cf")


def generate_copurchase_candidates(
    baskets: DataFrame, anchors: DataFrame, similarity: DataFrame, depth: int
) -> DataFrame:
    """Generate (`profile`, `product_id`, `cf`) rows, where `cf` is a lower bound on the exact score.

    Each of a profile's top `depth` products gets a row with its exact score. If it appears in several
    lists, it is among their top shared neighbours. If it appears only in an anchor's list, it is in
    that anchor's top `depth`. All other lists are scanned in full.
    """
    rank_window = Window.partitionBy("anchor").orderBy(
        F.round("via_anchor", TIE_DECIMALS).desc(), "product_id"
    )
    top_neighbours = (
        _get_neighbour_lists(similarity, "anchor")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= depth)
        .groupBy("anchor")
        .agg(collect_list(struct("product_id", "via_anchor")).alias("head"))
    )
    anchor_rows = _get_anchor_ids(anchors).select(
        "profile", explode("anchor_ids").alias("anchor")
    )
    # Each of a best seller's many profiles explodes into `depth` rows, so shrink the tiles by that factor.
    anchor_hits = look_up(
        anchor_rows,
        top_neighbours,
        ["anchor"],
        ["profile"],
        ROWS_PER_LOOKUP_TILE // depth,
    )
    non_anchor_hits, shared_hits = run_concurrently(
        baskets.sparkSession,
        lambda: join_non_anchor_neighbours(baskets, anchors, similarity),
        lambda: find_top_shared_neighbours(
            anchors.select("profile", "owners"), similarity, depth
        ),
    )
    return (
        non_anchor_hits.select("profile", "product_id", "cf")
        .union(anchor_hits.select("profile", inline("head")))
        .union(shared_hits.select("profile", inline("best")).drop("content"))
    )


def rank_by_copurchase(baskets: DataFrame, similarity: DataFrame, k: int) -> DataFrame:
    """Return each profile's top k products by summed similarity, excluding those with no score."""
    baskets, similarity = merge_best_sellers(baskets, similarity, k)
    anchors = select_anchors(baskets, similarity, HEADS_PER_LONG_LIST * k).checkpoint()
    n_candidates = aggregate(
        "anchors.n_neighbours",
        col("n_entries") + k,
        lambda acc, n: acc - greatest(n - k, lit(0)),
    )
    n_tasks = tasks_for(
        baskets.sparkSession, anchors.agg(F.sum(n_candidates)).first()[0] or 0
    )
    rank_window = Window.partitionBy("profile").orderBy(
        F.round("cf", TIE_DECIMALS).desc(), "product_id"
    )
    # Few rows share a (profile, product) key, so map-side aggregation would only waste memory.
    candidates = generate_copurchase_candidates(
        baskets, anchors, similarity, k
    ).repartition(n_tasks, "profile")
    return (
        candidates.groupBy("profile", "product_id")
        .agg(F.max("cf").alias("cf"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("profile", "rank", "product_id", col("cf").alias("score"))
    )


def copurchase_topk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend products to each past buyer using item-based collaborative filtering."""
    history = feature_history(spark, data_dir, settings)
    similarity, (profile_map, baskets) = run_concurrently(
        spark,
        lambda: compute_item_similarity(history).checkpoint(),
        lambda: deduplicate_histories(history),
    )
    top_k = rank_by_copurchase(baskets, similarity, settings.list_length)
    return profile_map.join(top_k, "profile").drop("profile")


# Content scores


def embed_catalog(catalog: DataFrame) -> DataFrame:
    """Embed each product as a unit vector of its one-hot category and standardised attributes."""
    attribute_stats = catalog.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in schemas.PRODUCT_ATTRIBUTES
        ]
    ).first()
    standardised = catalog.select(
        "product_id",
        "category",
        *[
            ((col(name) - mean) / stddev if has_variance else lit(0.0)).alias(weight)
            for name, weight, (mean, stddev, has_variance) in zip(
                schemas.PRODUCT_ATTRIBUTES, ATTRIBUTE_WEIGHT_COLUMNS, attribute_stats
            )
        ],
    )
    norm = sqrt(1 + sum(col(weight) ** 2 for weight in ATTRIBUTE_WEIGHT_COLUMNS))
    return standardised.withColumn("length", norm).select(
        "product_id",
        "category",
        (1 / col("length")).alias("w_category"),
        *[
            (col(weight) / col("length")).alias(weight)
            for weight in ATTRIBUTE_WEIGHT_COLUMNS
        ],
    )


def content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every product, sold or not, by its category and listing attributes."""
    return embed_catalog(complete_catalog(spark, data_dir))


def build_content_profiles(baskets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each profile's mean content vector, as category `affinities` and a dense `vector`."""
    n = F.sum("n")
    return (
        baskets.join(vectors, "product_id")
        .groupBy("profile", "category")
        .agg(
            count("*").alias("n"),
            *[F.sum(w).alias(w) for w in ["w_category", *ATTRIBUTE_WEIGHT_COLUMNS]],
        )
        .groupBy("profile")
        .agg(
            n.alias("n"),
            map_from_entries(collect_list(struct("category", "w_category"))).alias(
                "sums"
            ),
            array(*[F.sum(weight) / n for weight in ATTRIBUTE_WEIGHT_COLUMNS]).alias(
                "vector"
            ),
        )
        .select(
            "profile",
            transform_values("sums", lambda _, total: total / col("n")).alias(
                "affinities"
            ),
            "vector",
        )
    )


def _to_search_schema(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "product_id",
        "category",
        col("w_category").alias("category_weight"),
        array(ATTRIBUTE_WEIGHT_COLUMNS).alias("vector"),
    )


def index_catalog(vectors: DataFrame, k: int, exact: bool = True) -> DataFrame:
    """Build a top-k search index over the content vectors, quantised unless `exact` is set."""
    products = _to_search_schema(vectors)
    return build_product_index(products, k) if exact else quantise_products(products, k)


def content_topk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend the products most similar to each past buyer's purchases, including unsold ones."""
    vectors, (profile_map, baskets) = run_concurrently(
        spark,
        lambda: content_vectors(spark, data_dir).checkpoint(),
        lambda: deduplicate_histories(feature_history(spark, data_dir, settings)),
    )
    content_profiles = build_content_profiles(baskets, vectors).checkpoint()
    k = settings.list_length
    top_k = search_top_k(content_profiles, index_catalog(vectors, k), ["profile"], k)
    return profile_map.join(top_k, "profile").drop("profile")


# Hybrid scores


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda total, term: total + term)


def compute_content_moments(
    content_profiles: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute the sum and sum of squares of each profile's content scores over the whole catalog.

    The score is linear in the product vector, so both can be derived from catalog aggregates: global
    sums for the attributes, and per-category sums for terms involving the category weight.
    """
    weight = col("w_category")
    attributes = [col(name) for name in ATTRIBUTE_WEIGHT_COLUMNS]
    attribute_sums, gram_matrix = vectors.agg(
        array(*[F.sum(a) for a in attributes]),
        array(*[array(*[F.sum(a * b) for b in attributes]) for a in attributes]),
    ).first()
    category_stats = vectors.groupBy("category").agg(
        F.sum(weight).alias("weight_sum"),
        F.sum(weight**2).alias("weight_squares"),
        array(*[F.sum(weight * a) for a in attributes]).alias("cross_sums"),
    )

    profile_vector = col("vector")
    affinity = col("affinity")
    gram_times_vector = transform(
        lit(gram_matrix).cast("array<array<double>>"),
        lambda row: _dot(row, profile_vector),
    )
    cross_term = 2 * affinity * _dot(profile_vector, col("cross_sums"))
    return (
        content_profiles.select(
            "profile",
            "vector",
            _dot(profile_vector, lit(attribute_sums).cast("array<double>")).alias(
                "dense_sum"
            ),
            _dot(profile_vector, gram_times_vector).alias("dense_squares"),
            explode("affinities").alias("category", "affinity"),
        )
        .join(category_stats, "category")
        .groupBy("profile")
        .agg(
            (F.max("dense_sum") + F.sum(affinity * col("weight_sum"))).alias(
                "content_sum"
            ),
            (
                F.max("dense_squares")
                + F.sum(affinity**2 * col("weight_squares") + cross_term)
            ).alias("content_squares"),
        )
    )


def _mean_and_scale(
    total: Column, sum_squares: Column, n_products: int
) -> tuple[Column, Column]:
    """Return a score's catalog-wide mean and standard deviation, or 0 and 1 if it is constant or null."""
    mean = total / max(n_products, 1)
    mean_square = sum_squares / max(n_products, 1)
    variance = mean_square - mean**2
    has_variance = variance > 1e-12 * mean_square
    return when(has_variance, mean).otherwise(0.0), when(
        has_variance, sqrt(variance)
    ).otherwise(1.0)


def _factor_bounds(
    weights: list[float], content_scale: Column, n_products: int
) -> Column:
    """Compute the `factors` bounds for `find_top_shared_neighbours`, before list overlaps are known.

    Co-purchase score variance is lowest when the lists are disjoint and highest when all are parallel.
    """
    n = max(n_products, 1)
    max_stddev, min_stddev = (
        sqrt(greatest(sum_squares / n - (col("cf_sum") / n) ** 2, lit(1e-200)))
        for sum_squares in (
            col("cf_lengths") ** 2 * (1 + 1e-6),
            col("cf_squares") * (1 - 1e-6),
        )
    )
    bounds = [
        (w / max_stddev, w / min_stddev, (1 - w) / content_scale)
        for w in map(float, weights)
    ]
    return array([factor for factors in bounds for factor in factors]).alias("factors")


def _content_score() -> Column:
    """Return the `content` score for rows that hold both a content profile and a product vector."""
    affinity = coalesce(try_element_at("affinities", "category"), lit(0.0))
    dense_score = sum(
        col("vector")[i] * col(name) for i, name in enumerate(ATTRIBUTE_WEIGHT_COLUMNS)
    )
    return (affinity * col("w_category") + dense_score).alias("content")


def _search_anchor_neighbours(
    blends: DataFrame, similarity: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Run `search_cells` for each blend over each anchor's neighbours, using only that anchor's `cf`.

    The similarity is appended to the product vector as an extra dimension. It is divided by the anchor's
    RMS similarity to match the scale of the other dimensions, which keeps the bounding cones narrow.
    """
    content_factor = col("content_factor")
    rms_similarity = col("unit")
    anchor_blends = blends.select("*", inline("anchors")).withColumns(
        {"cell": col("anchor"), "unit": sqrt(col("squares") / col("n_neighbours"))}
    )
    scaled_vector = transform("vector", lambda x: content_factor * x)
    queries = anchor_blends.select(
        "weight",
        "profile",
        "cell",
        transform_values("affinities", lambda _, a: content_factor * a).alias(
            "affinities"
        ),
        concat(scaled_vector, array(col("cf_factor") * rms_similarity, "offset")).alias(
            "vector"
        ),
        lit(-math.inf).alias("floor"),
    )
    neighbour_vectors = (
        _get_neighbour_lists(similarity, "cell")
        .join(
            anchor_blends.groupBy("cell").agg(F.max(rms_similarity).alias("unit")),
            "cell",
        )
        .join(vectors, "product_id")
        .select(
            "cell",
            "product_id",
            col("via_cell").alias("cf"),
            "category",
            col("w_category").alias("category_weight"),
            array(
                *ATTRIBUTE_WEIGHT_COLUMNS, col("via_cell") / rms_similarity, lit(1.0)
            ).alias("vector"),
        )
        .checkpoint()
    )
    return search_cells(queries, neighbour_vectors, ["weight", "profile"], k)


def _build_content_queries(
    blends: DataFrame, anchor_hits: DataFrame, k: int
) -> DataFrame:
    """Build queries, with a minimum score `floor`, for profiles where content alone could reach the top k."""
    min_content_score = (col("to_beat") - TIE_MARGIN - col("offset")) / col(
        "content_factor"
    )
    components = concat("vector", map_values("affinities"))
    keys = ["weight", "profile"]
    floor_window = Window.partitionBy("profile").orderBy("floor")
    return (
        blends.join(compute_score_threshold(anchor_hits, keys, k), keys, "left")
        .withColumn("floor", when(col("content_factor") > 0, min_content_score))
        .fillna({"floor": -math.inf})
        # Content vectors have unit norm, so no score can exceed the norm of the profile vector.
        .filter(col("floor") <= sqrt(_dot(components, components)) + TIE_MARGIN)
        .withColumn("place", row_number().over(floor_window))
        .filter(col("place") == 1)
        .select("profile", "affinities", "vector", "floor")
    )


def rank_by_hybrid_score(
    baskets: DataFrame,
    similarity: DataFrame,
    vectors: DataFrame,
    k: int,
    weights: list[float],
    exact: bool = True,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each profile's top k products by a blend of standardised co-purchase and content scores.

    Returns `weight`, `profile`, `rank`, `product_id`, `score` and `cf`, with one list per co-purchase
    weight. Candidates come from four sources, and each product keeps its highest score:

    - The top k products shared by several neighbour lists, with exact scores.
    - Every product in each short list, scored as if it were in no other list.
    - The top k of each long list, scored as if they were in no other list.
    - The catalog's top k by content, scored as if they were in no list.

    No source overestimates a score, and each product is scored exactly by one source. If that source
    omits it, k other products outrank it. The sources can therefore be merged in one shuffle by profile.

    If `exact` is false, the catalog's candidates come from a quantised index and are then rescored
    with their full-precision vectors.

    Args:
        index: a precomputed `index_catalog` of the vectors. It is rebuilt if it is missing or
            does not match `exact`.
    """
    spark = baskets.sparkSession
    n_tasks = tasks_for(spark, k * len(weights) * baskets.count())

    def get_or_build_index() -> DataFrame:
        is_compatible = index is not None and is_quantised(index) != exact
        catalog_index = index if is_compatible else index_catalog(vectors, k, exact)
        return build_product_index(catalog_index, k) if exact else catalog_index

    def prepare_content() -> tuple[DataFrame, DataFrame]:
        content_profiles = build_content_profiles(baskets, vectors).checkpoint()
        return content_profiles, content_profiles.join(
            compute_content_moments(content_profiles, vectors), "profile"
        )

    def prepare_copurchase() -> tuple[DataFrame, DataFrame, DataFrame]:
        merged, neighbours = merge_best_sellers(baskets, similarity, k)
        long_list_anchors = F.filter(
            "anchors", lambda anchor: anchor["n_neighbours"] > k
        )
        anchors = (
            select_anchors(merged, neighbours, k)
            .withColumn("anchors", long_list_anchors)
            .checkpoint()
        )
        return merged, neighbours, anchors

    (
        catalog_index,
        (content_profiles, with_moments),
        (merged, similarity, anchors),
        n_products,
    ) = run_concurrently(
        spark, get_or_build_index, prepare_content, prepare_copurchase, vectors.count
    )
    deduped_vectors = vectors.dropDuplicates(["product_id"])
    content_mean, content_scale = _mean_and_scale(
        col("content_sum"), col("content_squares"), n_products
    )

    def intersect_neighbour_lists() -> tuple[DataFrame, DataFrame]:
        profiles = with_moments.join(anchors, "profile", "left").checkpoint()
        factors = _factor_bounds(weights, content_scale, n_products)
        queries = profiles.select("profile", "owners", "affinities", "vector", factors)
        hits = find_top_shared_neighbours(
            queries, similarity, k, _to_search_schema(deduped_vectors)
        )
        return profiles, materialise(hits, "shared_neighbours")

    (profiles, shared_hits), non_anchor_hits = run_concurrently(
        spark,
        intersect_neighbour_lists,
        lambda: join_non_anchor_neighbours(
            merged.join(content_profiles, "profile"),
            anchors,
            similarity,
            deduped_vectors,
        ),
    )
    overlaps = shared_hits.groupBy("profile").agg(
        F.sum("cross_terms").alias("cross_terms")
    )
    cf_mean, cf_scale = _mean_and_scale(
        col("cf_sum"), col("cf_squares") + coalesce("cross_terms", lit(0.0)), n_products
    )
    # Hybrid score = offset + cf_factor * co-purchase score + content_factor * content score.
    cf_factor = col("cf_factor")
    content_factor = col("content_factor")
    blend_columns = ["profile", "weight", "cf_factor", "content_factor", "offset"]
    blends = (
        profiles.join(overlaps, "profile", "left")
        .withColumn("weight", explode(lit([float(weight) for weight in weights])))
        .withColumn("cf_factor", col("weight") / cf_scale)
        .withColumn("content_factor", (1 - col("weight")) / content_scale)
        .withColumn("offset", -cf_factor * cf_mean - content_factor * content_mean)
        .select(*blend_columns, "affinities", "vector", "anchors")
        .checkpoint()
    )

    anchor_hits = materialise(
        _search_anchor_neighbours(blends, similarity, vectors, k), "anchor_lists"
    )
    content_queries = _build_content_queries(blends, anchor_hits, k).checkpoint()
    if exact:
        content_hits = find_top_k_candidates(
            content_queries, catalog_index, ["profile"], k
        ).withColumnRenamed("score", "content")
    else:
        # 8-bit quantisation error is at most 1/255 per unit vector component, which bounds the score error.
        components = concat("vector", map_values("affinities"))
        error_bound = (
            aggregate(components, lit(0.0), lambda total, x: total + F.abs(x)) / 250
        )
        relaxed_queries = content_queries.withColumn(
            "floor", col("floor") - error_bound
        )
        content_hits = (
            search_quantised_index(relaxed_queries, catalog_index, "profile", k)
            .join(vectors, "product_id")
            .repartition(n_tasks, "profile")
            .join(content_queries.hint("shuffle_hash"), "profile")
            .select("*", _content_score())
        )

    # Anchor hits are already blended for a specific weight. The other sources apply to every weight.
    blended_hits = anchor_hits.select(
        "profile", col("weight").alias("only_for"), inline("best")
    )
    candidates = (
        content_hits.select("profile", "product_id", lit(0.0).alias("cf"), "content")
        .unionByName(shared_hits.select("profile", inline("best")))
        .unionByName(
            non_anchor_hits.select("profile", "product_id", "cf", _content_score())
        )
        .unionByName(blended_hits, allowMissingColumns=True)
    )
    score = col("offset") + cf_factor * col("cf") + content_factor * col("content")
    rank_window = Window.partitionBy("profile", "weight").orderBy(
        F.round("score", TIE_DECIMALS).desc(), "product_id"
    )
    return (
        candidates.repartition(n_tasks, "profile")
        .join(blends.select(blend_columns).hint("shuffle_hash"), "profile")
        .filter(col("only_for").isNull() | (col("only_for") == col("weight")))
        .groupBy("weight", "profile", "product_id")
        .agg(F.max("cf").alias("cf"), F.max(coalesce("score", score)).alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def hybrid_topk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrieve each past buyer's top candidates by blending co-purchase and content scores."""

    def prepare_purchases() -> list:
        history = feature_history(spark, data_dir, settings)
        return run_concurrently(
            spark,
            lambda: compute_item_similarity(history).checkpoint(),
            lambda: deduplicate_histories(history),
        )

    def prepare_catalog() -> tuple[DataFrame, DataFrame]:
        vectors = content_vectors(spark, data_dir).checkpoint()
        return vectors, index_catalog(vectors, k, exact)

    k = settings.list_length
    weights = [settings.blend_weight]
    exact = settings.exact_search
    (vectors, index), (similarity, (profile_map, baskets)) = run_concurrently(
        spark, prepare_catalog, prepare_purchases
    )
    top_k = rank_by_hybrid_score(baskets, similarity, vectors, k, weights, exact, index)
    return profile_map.join(top_k, "profile").select(
        "customer_unique_id", "rank", "product_id", "score"
    )


def hybrid_topk_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate `hybrid_topk` by evaluating far fewer pairs; the returned scores are still exact."""
    return hybrid_topk(spark, data_dir, replace(settings, exact_search=False))


# Routing


def build_retrieval(
    order_lines: DataFrame,
    catalog: DataFrame,
    customer_locations: DataFrame,
    settings: Settings,
) -> RetrievalTables:
    """Fit the first stage on the feature window's order lines. All three inputs must be checkpointed."""
    history = (
        order_lines.select("customer_unique_id", "product_id")
        .dropna()
        .distinct()
        .join(catalog, "product_id", "left_semi")
        .select("customer_unique_id", "product_id")
        .checkpoint()
    )

    def build_popularity_tables() -> tuple[DataFrame, DataFrame]:
        buyer_counts = count_buyers(history, catalog).checkpoint()
        return (
            add_popularity_percentile(buyer_counts),
            rank_best_sellers(order_lines, buyer_counts, settings).checkpoint(),
        )

    def build_content_tables() -> tuple[DataFrame, DataFrame]:
        vectors = embed_catalog(catalog).checkpoint()
        return vectors, index_catalog(
            vectors, settings.list_length, settings.exact_search
        )

    similarity, (vectors, index), (popularity, best_sellers) = run_concurrently(
        order_lines.sparkSession,
        lambda: compute_item_similarity(history).checkpoint(),
        build_content_tables,
        build_popularity_tables,
    )
    return RetrievalTables(
        history,
        similarity,
        vectors,
        index,
        popularity,
        best_sellers,
        customer_locations,
    )


def route_persons(
    persons: DataFrame,
    history: DataFrame,
    customer_locations: DataFrame,
    best_sellers: DataFrame,
) -> DataFrame:
    """Assign each distinct customer one route: personalised, falling back to regional, then global."""
    warm = (
        history.select("customer_unique_id").distinct().withColumn("is_warm", lit(True))
    )
    regions_with_lists = best_sellers.filter(col("rank") == 1).select(
        col("list_name").alias("region"), lit(True).alias("has_list")
    )
    route = (
        when(col("is_warm"), "hybrid_only")
        .when(col("has_list"), "regional_popularity")
        .otherwise("global_popularity")
    )
    list_name = when(col("has_list"), col("region")).otherwise("global")
    return (
        persons.select("customer_unique_id")
        .join(warm, "customer_unique_id", "left")
        .join(
            customer_locations.select("customer_unique_id", "region"),
            "customer_unique_id",
            "left",
        )
        .join(broadcast(regions_with_lists), "region", "left")
        .select(
            "customer_unique_id",
            coalesce("region", lit("unknown")).alias("region"),
            route.alias("route"),
            when(col("is_warm").isNull(), list_name).alias("list_name"),
        )
    )


def retrieve_candidates(
    persons: DataFrame, retrieval: RetrievalTables, settings: Settings
) -> Candidates:
    """Route the distinct customers and retrieve their candidates. Only warm customers are scored."""
    best_sellers = retrieval.popularity_lists
    routes = route_persons(
        persons, retrieval.history, retrieval.customer_geo, best_sellers
    ).checkpoint()
    profile_map, baskets = deduplicate_histories(
        retrieval.history.join(routes, "customer_unique_id", "left_semi")
    )
    top_k = rank_by_hybrid_score(
        baskets,
        retrieval.copurchase_similarity,
        retrieval.content_vectors,
        settings.list_length,
        [settings.blend_weight],
        settings.exact_search,
        retrieval.content_index,
    )
    stage1_rank = (col("rank") - 1).alias("stage1_rank")
    n_copies = ceil(count("*") / PERSONS_PER_LIST).alias("n_copies")
    salt = pmod(xxhash64("customer_unique_id"), "n_copies")
    customer_keys = (
        profile_map.join(profile_map.groupBy("profile").agg(n_copies), "profile")
        .select(
            "customer_unique_id",
            "profile",
            concat_ws("-", "profile", salt).alias("list_key"),
        )
        .checkpoint()
    )
    salted_keys = (
        customer_keys.select("profile", "list_key").distinct().hint("shuffle_hash")
    )
    personal_lists = top_k.join(salted_keys, "profile").select(
        "list_key", stage1_rank, "product_id", col("cf").alias("cf_signal")
    )
    shared_lists = best_sellers.filter(col("rank") <= settings.list_length).select(
        "list_name", stage1_rank, "product_id"
    )
    return Candidates(
        routes,
        customer_keys.drop("profile"),
        materialise(personal_lists, "personal_lists"),
        shared_lists,
    )


def run_first_stage(
    spark: SparkSession, data_dir: str, persons: DataFrame, settings: Settings
) -> tuple[RetrievalTables, Candidates]:
    """Fit the first stage on the raw tables and retrieve candidates for the distinct customers."""
    order_lines = buyer_lines(spark, data_dir, settings.feature_window)
    order_lines, catalog, customer_locations = run_concurrently(
        spark,
        order_lines.select("customer_unique_id", "product_id", "region").checkpoint,
        lambda: complete_catalog(spark, data_dir).checkpoint(),
        customer_geo(spark, data_dir).checkpoint,
    )
    retrieval = build_retrieval(order_lines, catalog, customer_locations, settings)
    return retrieval, retrieve_candidates(persons, retrieval, settings)


def candidate_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Route every holdout buyer to personalised, regional or global candidates."""
    purchases = purchases_in(spark, data_dir, settings.holdout_window)
    _, candidates = run_first_stage(
        spark, data_dir, purchases.select("customer_unique_id").distinct(), settings
    )
    route_counts = dict(candidates.routes.groupBy("route").count().collect())
    for route, n_customers in sorted(route_counts.items()):
        log.info(
            "%s serves %.1f%% of the persons",
            route,
            100 * n_customers / sum(route_counts.values()),
        )
    return candidates.rows().drop("region")
