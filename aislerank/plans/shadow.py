"""Shadow mode: replay logged requests through the recommender without serving the results."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from aislerank.functions.joins import ROWS_PER_LOOKUP_TILE, look_up
from aislerank.functions.metrics import TOP_N
from aislerank.functions.statistics import bootstrap_ratio_intervals
from aislerank.operators.candidates import retrieve_candidates
from aislerank.operators.monitoring import get_answered_requests, filter_converted_slots
from aislerank.operators.ranking import (
    AdditiveRanker,
    Ranker,
    build_retrieval_and_features,
    build_recommendation_lists,
)
from aislerank.plans.serving import load_bundle
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import new_run_directory, write_document

LIST_NAMES = ["live", "shadow", "bestseller"]


def _replay_requests(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame,
    lists: DataFrame,
    leaders: list[str],
) -> DataFrame:
    """Return each request with its `shadow` list and a `NAME_hit` flag for all three lists."""
    n_shown = size("live")
    requests_with_lists = (
        look_up(
            requests,
            lists,
            ["customer_unique_id"],
            ["request_id"],
            ROWS_PER_LOOKUP_TILE // TOP_N,
        )
        .withColumn("live", coalesce("top", array()))
        .withColumns(
            {
                "shadow": F.slice(coalesce("shadow", array()), 1, n_shown),
                "bestseller": F.slice(lit(leaders).cast("array<string>"), 1, n_shown),
            }
        )
        .checkpoint()
    )
    # Guests and unknown ids have no orders, so filter them out before the join.
    slots = (
        requests_with_lists.filter(col("is_person"))
        .unpivot(
            ["request_id", "customer_unique_id", "served_at"],
            LIST_NAMES,
            "list_name",
            "ids",
        )
        .withColumn("product_id", explode("ids"))
    )
    hits = (
        filter_converted_slots(spark, data_dir, slots)
        .groupBy("request_id")
        .agg(
            *[
                bool_or(col("list_name") == name).alias(f"{name}_hit")
                for name in LIST_NAMES
            ]
        )
    )
    output_cols = [
        "request_id",
        "customer_unique_id",
        "served_at",
        "region",
        "is_person",
        "shadow",
    ]
    return (
        requests_with_lists.select(output_cols)
        .join(hits, "request_id", "left")
        .fillna(False)
    )


def compare_outcomes(outcomes: DataFrame, seed: int) -> DataFrame:
    """Compute each list's hit rate and its difference from live, per region and overall ('all').

    A customer's requests are correlated, so the interval uses a cluster bootstrap by customer. Any
    other id, such as 'guest', is shared by many users, so its requests are resampled individually.
    """
    hit, live_hit = col("hit"), col("live_hit")
    hit_by_list = create_map(
        *[c for n in LIST_NAMES for c in (lit(n), col(f"{n}_hit"))]
    )
    anonymous_request_id = when(~col("is_person"), col("request_id")).alias(
        "request_id"
    )
    clusters = (
        outcomes.select("*", explode(hit_by_list).alias("list_name", "hit"))
        .groupBy("region", "list_name", "customer_unique_id", anonymous_request_id)
        .agg(
            count("*").alias("n_requests"),
            count_if(hit).alias("n_hits"),
            count_if(hit & ~live_hit).alias("n_won"),
            count_if(live_hit & ~hit).alias("n_lost"),
        )
        .withColumn("region", explode(array("region", lit("all"))))
        .withColumn("gain", col("n_won") - col("n_lost"))
    )
    keys = ["region", "list_name"]
    count_cols = ["n_requests", "n_hits", "n_won", "n_lost"]
    required_groups = outcomes.sparkSession.range(1).select(
        lit("all").alias("region"), explode(lit(LIST_NAMES)).alias("list_name")
    )
    return (
        clusters.groupBy(keys)
        .agg(
            count("*").alias("n_units"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .join(required_groups, keys, "full")
        .fillna(0)
        .join(
            bootstrap_ratio_intervals(clusters, keys, "gain", "n_requests", seed),
            keys,
            "left",
        )
        .select(
            *keys,
            "n_requests",
            "n_units",
            "n_hits",
            try_divide("n_hits", "n_requests").alias("hit_rate"),
            "n_won",
            "n_lost",
            try_divide(col("n_won") - col("n_lost"), "n_requests").alias("diff"),
            col("lo").alias("diff_lo"),
            col("hi").alias("diff_hi"),
        )
    )


def shadow_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_path: str | None = None,
    bundle_dir: str | None = None,
    ranker: Ranker | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare shadow recommendations with the live lists and a bestseller baseline.

    All three lists for a request are truncated to the length of the served top 10. A list is a hit
    if the customer bought from it within a week. Writes each request's shadow list and outcomes to
    `shadow_outcomes`, and the comparison to `shadow_report.json`.

    If no bundle is given, the recommender is rebuilt from the raw tables. `ranker` defaults to the
    one saved in `data_dir`.
    """
    output_dir = output_dir or new_run_directory(spark, "shadow_replay")
    ranker = ranker or AdditiveRanker.load(spark, f"{data_dir}/ranker_terms.parquet")
    serve_log = spark.read.schema(schemas.SERVE_LOG_SCHEMA).parquet(
        log_path or f"{data_dir}/serve_log.parquet"
    )
    requests = get_answered_requests(serve_log).checkpoint()
    customer_ids = requests.select("customer_unique_id").distinct()
    if bundle_dir:
        retrieval, features, bundle_settings = load_bundle(spark, bundle_dir)
        candidates = retrieve_candidates(customer_ids, retrieval, bundle_settings)
    else:
        retrieval, candidates, features = build_retrieval_and_features(
            spark, data_dir, customer_ids, settings
        )

    top_k = build_recommendation_lists(candidates, features, ranker, TOP_N)
    known_customers = retrieval.customer_geo.select(
        "customer_unique_id", lit(True).alias("is_person")
    )
    shadow_lists = (
        candidates.routes.select("customer_unique_id", "region")
        .join(known_customers, "customer_unique_id", "left")
        .join(
            top_k.select("customer_unique_id", col("items.product_id").alias("shadow")),
            "customer_unique_id",
            "left",
        )
    )
    bestsellers = candidates.shared.filter(col("list_name") == "global").orderBy(
        "stage1_rank"
    )
    bestseller_ids = [row.product_id for row in bestsellers.take(TOP_N)]
    outcomes = _replay_requests(spark, data_dir, requests, shadow_lists, bestseller_ids)
    outcomes.write.mode("overwrite").parquet(f"{output_dir}/shadow_outcomes")

    saved_outcomes = spark.read.schema(outcomes.schema).parquet(
        f"{output_dir}/shadow_outcomes"
    )
    comparison = compare_outcomes(saved_outcomes, settings.seed).checkpoint()
    report = [row.asDict() for row in sorted(comparison.collect())]
    write_document(
        spark, f"{output_dir}/shadow_report.json", json.dumps(report, indent=2)
    )
    return comparison
