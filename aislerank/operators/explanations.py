"""Explain recommendations with feature attributions for analysts and a sentence for shoppers.

The saved ranker is additive, so a feature's Shapley value is its points minus its mean points.
Exact Shapley values are also computed for trained rankers. Prompts are built from the largest
contributions, a language model generates a sentence for each prompt, and the sentences are cached
to avoid paying for repeated calls.
"""

import bisect
import json
import logging
import re
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Protocol

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exp,
    format_string,
    get,
    inline,
    lit,
    localtimestamp,
    log1p,
    map_from_arrays,
    max_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    rint,
    row_number,
    sort_array,
    struct,
    substring_index,
    to_date,
    transform,
    trunc,
    try_element_at,
    when,
)

from aislerank.functions.concurrency import run_concurrently, ensure_min_partitions
from aislerank.functions.joins import look_up
from aislerank.operators.dependence import (
    DEPENDENCE_FEATURES,
    dependence_grids,
    draw_pairs,
)
from aislerank.operators.features import FeatureTables
from aislerank.operators.models import Boosting, LogisticRanker, fit_model
from aislerank.operators.ranking import (
    RANKER_FEATURES,
    REGION_FEATURES,
    AdditiveRanker,
    Backtest,
    Ranker,
    build_candidate_matrix,
    rank_candidates,
    run_backtest,
    served_route_column,
)
from aislerank.operators.training import prepare_training_data
from aislerank.settings import DEFAULT_SETTINGS, TIE_DECIMALS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import KeyedTable, new_run_directory, materialise
from aislerank.trees.inspection import shapley_values

log = logging.getLogger(__name__)

N_EXPLAINED = 3
N_SIGNALS = 5
TEMPLATE = "template"
# Model calls are I/O-bound, so each task runs several concurrently.
CALLS_PER_TASK = 8
OUTER_WHITE_SPACE_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
TRAILING_ZEROS_PATTERN = r"(\.\d*[1-9])0+(?=e|$)|\.0+(?=e|$)"
UNKNOWN_REGION_DESCRIPTION = "the shopper's region is unknown to the marketplace"

STORED_CACHE_SCHEMA = (
    f"{schemas.EXPLANATION_CACHE_SCHEMA}, first_written_at timestamp_ntz"
)

PROMPT_TEMPLATE = """An online marketplace shows a product to %s.

About the product:
- category: %s
- price in reais: %s
- mean review, out of 5: %s
- earlier orders: %d

What weighed most in choosing it, strongest first:
%s

Write one sentence under 35 words that explains this recommendation to that shopper."""


# Feature attributions


def fit_baseline(ranker: Ranker, population: DataFrame) -> dict[str, float]:
    """Compute each feature's attribution baseline: its mean over the pairs, or 0 if there are none.

    Additive rankers use mean points, and logistic rankers use mean feature values. Tree models
    need no baseline, since they store the fraction of training pairs in each branch.
    """
    if isinstance(ranker, AdditiveRanker):
        values_df = population.select(
            [points.alias(name) for name, points in ranker.points().items()]
        )
    elif isinstance(ranker, LogisticRanker):
        values_df = population.select(ranker.features)
    else:
        return {}
    # Share one count: a count per feature would exceed Spark's whole-stage codegen field limit.
    stats = [
        agg_fn(name) for name in values_df.columns for agg_fn in (F.sum, F.min, F.max)
    ]
    n_pairs, stats = values_df.agg(count("*"), array(stats)).first()
    # Clamp to [min, max] so that a constant feature has an exact mean and contributes exactly 0.
    return {
        name: max(min(total / n_pairs, high), low) if n_pairs else 0.0
        for name, total, low, high in zip(
            values_df.columns, stats[::3], stats[1::3], stats[2::3]
        )
    }


def _build_signal_array(ranker: AdditiveRanker, means: dict[str, float]) -> Column:
    """Build an array of structs with each feature's index, name, value and contribution."""
    return array(
        *[
            struct(
                lit(index).alias("place"),
                lit(name).alias("feature"),
                col(name).alias("feature_value"),
                (points - means[name]).alias("contribution"),
            )
            for index, (name, points) in enumerate(ranker.points().items())
        ]
    )


def global_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by mean absolute contribution across all holdout candidates."""
    backtest = run_backtest(spark, data_dir, settings)
    points_df = backtest.matrix.select(
        *[points.alias(name) for name, points in backtest.ranker.points().items()]
    )
    # Each feature has few distinct point values, so counting them needs just one scan of the pairs.
    counts = (
        points_df.unpivot([], points_df.columns, "feature", "points")
        .groupBy("feature", "points")
        .count()
    )
    feature_window = Window.partitionBy("feature")
    points = col("points")
    n = col("count")
    mean = F.sum(points * col("share")).over(feature_window)
    importance_window = Window.orderBy(
        F.round("mean_abs_contribution", TIE_DECIMALS).desc(),
        array_position(lit(points_df.columns), col("feature")),
    )
    return (
        counts.withColumn("share", n / F.sum(n).over(feature_window))
        .withColumn("mean_points", mean)
        .groupBy("feature", "mean_points")
        .agg(
            F.sum(F.abs(points - col("mean_points")) * col("share")).alias(
                "mean_abs_contribution"
            )
        )
        .withColumn("importance_rank", row_number().over(importance_window))
    )


def select_example_cases(matrix: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the top pair for the lowest customer ID in each `case_name` ('warm' and 'cold')."""
    case_name = when(col("route") == "hybrid_only", "warm").when(
        col("route") == "regional_popularity", "cold"
    )
    cases = (
        matrix.groupBy(case_name.alias("case_name"))
        .agg(F.min("customer_unique_id").alias("customer_unique_id"))
        .dropna()
    )
    return rank_candidates(
        matrix.join(broadcast(cases), "customer_unique_id"), ranker, 1
    )


def explode_contributions(
    cases: DataFrame, ranker: Ranker, baseline: dict[str, float]
) -> DataFrame:
    """Return one row per case and feature, with the feature's contribution."""
    return (
        with_signals(cases, ranker, baseline)
        .select("*", inline("signals"))
        .select(
            "case_name",
            "feature",
            "customer_unique_id",
            "product_id",
            "score",
            "base_value",
            "feature_value",
            "contribution",
        )
    )


def local_cases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute feature contributions for one warm and one cold customer's top recommendation."""
    backtest = run_backtest(spark, data_dir, settings)
    baseline = fit_baseline(backtest.ranker, backtest.matrix)
    return explode_contributions(
        select_example_cases(backtest.matrix, backtest.ranker),
        backtest.ranker,
        baseline,
    )


def with_signals(
    pairs: DataFrame, ranker: Ranker, baseline: dict[str, float]
) -> DataFrame:
    """Add a `signals` array of each feature's index, name, value and Shapley value, for any ranker.

    Contributions are relative to `fit_baseline`, whose model output is added as `base_value`. They
    are in log-odds, except for random forests, where they are on the probability scale.
    """
    if isinstance(ranker, AdditiveRanker):
        return pairs.withColumns(
            {
                "base_value": lit(sum(baseline.values())),
                "signals": _build_signal_array(ranker, baseline),
            }
        )
    if isinstance(ranker, LogisticRanker):
        means = [baseline[name] for name in ranker.features]
        weights = ranker.raw_weights()
        terms = zip(ranker.features, means, weights.tolist())
        pairs = pairs.withColumns(
            {
                "base_value": lit(float(weights @ [*means, 1.0])),
                "contributions": array(
                    [(col(name) - mean) * w for name, mean, w in terms]
                ),
            }
        )
    else:
        partitioned_pairs = ensure_min_partitions(
            pairs.checkpoint(), ["customer_unique_id"]
        )
        pairs = shapley_values(partitioned_pairs, ranker)
    signals = [
        struct(
            lit(index).alias("place"),
            lit(name).alias("feature"),
            col(name).alias("feature_value"),
            col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(ranker.features)
    ]
    return pairs.withColumn("signals", array(signals)).drop("contributions")


def compute_mean_attribution(
    pairs: DataFrame, ranker: Ranker, baseline: dict[str, float]
) -> DataFrame:
    """Compute the `mean_abs_contribution` of each `feature` over the pairs, for any ranker."""
    return (
        with_signals(pairs, ranker, baseline)
        .select(inline("signals"))
        .groupBy("feature")
        .agg(avg(F.abs("contribution")).alias("mean_abs_contribution"))
    )


def describe_signals(
    pairs: DataFrame,
    ranker: Ranker,
    baseline: dict[str, float],
    descriptions: list[Row],
) -> DataFrame:
    """Return the strongest `signals`, with descriptions, for each `build_candidate_matrix` row.

    A flag equal to 0 uses its `absent_gloss`, so the description never makes a false claim.

    Args:
        descriptions: one row per `feature`, with its `gloss` and `absent_gloss` text.
    """
    feature_names = lit([term.feature for term in descriptions])
    description_map = map_from_arrays(
        feature_names, lit([term.gloss for term in descriptions])
    )
    absent_descriptions = lit([term.absent_gloss for term in descriptions]).cast(
        "array<string>"
    )
    absent_description_map = map_from_arrays(feature_names, absent_descriptions)

    def add_sort_key(signal: Column) -> Column:
        sort_key = -rint(F.abs(signal["contribution"]) * 10.0**TIE_DECIMALS)
        return struct(sort_key.alias("weakness"), signal.alias("signal"))

    def add_description(signal: Column) -> Column:
        name = signal["feature"]
        value = signal["feature_value"]
        contribution = signal["contribution"]
        description = coalesce(
            when(
                name.isin(REGION_FEATURES) & (col("region") == "unknown"),
                UNKNOWN_REGION_DESCRIPTION,
            ),
            when(value <= 0, try_element_at(absent_description_map, name)),
            try_element_at(description_map, name),
        )
        # Round first so that floating-point error cannot change how halfway values are rounded.
        padded_value = format_string("%.4g", F.round(value, 12))
        formatted_value = regexp_replace(padded_value, TRAILING_ZEROS_PATTERN, "$1")
        sign = when(contribution > 0, "+").otherwise("")
        note = format_string(
            "%s=%s (%s%.2f)", name, formatted_value, sign, contribution
        )
        return (
            signal.dropFields("place")
            .withField("gloss", description)
            .withField("note", note)
        )

    top_signals = F.slice(sort_array(transform("signals", add_sort_key)), 1, N_SIGNALS)[
        "signal"
    ]
    return (
        with_signals(pairs, ranker, baseline)
        .select("customer_unique_id", "product_id", "route", "region", "signals")
        .withColumn("signals", transform(top_signals, add_description))
    )


def get_strongest_signals(
    backtest: Backtest,
    descriptions: list[Row] | None = None,
    baseline: dict[str, float] | None = None,
) -> DataFrame:
    """Apply `describe_signals` to each customer's top recommendations.

    Defaults to the saved ranker's descriptions and a baseline computed over all candidates.
    """
    baseline = (
        fit_baseline(backtest.ranker, backtest.matrix) if baseline is None else baseline
    )
    top_candidates = rank_candidates(backtest.matrix, backtest.ranker, N_EXPLAINED)
    return describe_signals(
        top_candidates, backtest.ranker, baseline, descriptions or backtest.ranker.terms
    )


def explode_signals(signals_df: DataFrame) -> DataFrame:
    """Explode the output of `describe_signals` into one row per pair and `signal_rank`."""
    # The arrays are never empty. An inner explode would evaluate each one twice more to check that.
    exploded = posexplode_outer("signals").alias("place", "signal")
    return signals_df.select("customer_unique_id", "product_id", exploded).select(
        "customer_unique_id",
        "product_id",
        (col("place") + 1).alias("signal_rank"),
        "signal.*",
    )


def top_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five strongest signals for each holdout customer's top three recommendations."""
    return explode_signals(
        get_strongest_signals(run_backtest(spark, data_dir, settings))
    )


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the partial dependence of the score on popularity, price difference and distance.

    Also writes ICE curves for a random sample of pairs to `individual_curves`.
    """
    output_dir = output_dir or new_run_directory(spark, "partial_dependence")
    backtest = run_backtest(spark, data_dir, settings)
    feature_points = backtest.ranker.points()
    pairs = (
        backtest.matrix.withColumn("margin", sum(feature_points.values(), lit(0.0)))
        .select(
            "customer_unique_id",
            "product_id",
            *DEPENDENCE_FEATURES,
            *[
                (col("margin") - feature_points.get(name, 0.0)).alias(f"{name}_rest")
                for name in DEPENDENCE_FEATURES
            ],
        )
        .checkpoint()
    )

    # A feature has few distinct point values, so score each once and reuse it across grid steps.
    terms = {term.feature: (term.cuts, term.points) for term in backtest.ranker.terms}
    grid_rows = []
    for name, values in dependence_grids(pairs).items():
        bin_edges, points = terms.get(name, ([], [0.0]))
        for step, value in enumerate(values):
            grid_rows.append(
                (name, step, value, points[bisect.bisect_right(bin_edges, value)])
            )
    grid_df = broadcast(
        spark.createDataFrame(
            grid_rows, "feature string, step int, grid_value double, points double"
        )
    )

    score_structs = [
        struct(
            lit(name).alias("feature"),
            lit(points).alias("points"),
            (1 / (1 + exp(-col(f"{name}_rest") - points))).alias("score"),
        )
        for name in DEPENDENCE_FEATURES
        for points in set(terms.get(name, ([], [0.0]))[1])
    ]
    exploded_scores = inline(array(*score_structs))
    (
        draw_pairs(pairs, settings.seed)
        .select("customer_unique_id", "product_id", exploded_scores)
        .join(grid_df, ["feature", "points"])
        .select(
            "customer_unique_id", "product_id", "feature", "step", "grid_value", "score"
        )
        .write.mode("overwrite")
        .parquet(f"{output_dir}/individual_curves")
    )
    return (
        pairs.select(exploded_scores)
        .groupBy("feature", "points")
        .agg(avg("score").alias("mean_score"))
        .join(grid_df, ["feature", "points"])
        .select("feature", "step", "grid_value", "mean_score")
    )


# Feature attributions for boosted trees


def boosted_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = Boosting(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save boosted trees, then compute Shapley values for each customer's top three."""
    output_dir = output_dir or new_run_directory(spark, "boosted_attributions")
    data = prepare_training_data(spark, data_dir, settings)
    model, matrix = run_concurrently(
        spark,
        lambda: fit_model(data.training_pairs, RANKER_FEATURES, setting, settings.seed),
        lambda: build_candidate_matrix(data.candidates, data.features),
    )
    model.save(spark, f"{output_dir}/ranker")

    rank_window = Window.partitionBy("customer_unique_id").orderBy(
        desc("score"), "product_id"
    )
    top_candidates = (
        model.score(matrix)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= N_EXPLAINED)
        .checkpoint()
    )
    return (
        shapley_values(
            ensure_min_partitions(top_candidates, ["customer_unique_id"]), model
        )
        .select("*", posexplode("contributions").alias("place", "contribution"))
        .select(
            "customer_unique_id",
            "rank",
            get(lit(model.features), "place").alias("feature"),
            "product_id",
            (F.log("score") - log1p(-col("score"))).alias("margin"),
            "base_value",
            "contribution",
        )
    )


# Natural-language explanations


def add_prompts(signals_df: DataFrame, features: FeatureTables) -> DataFrame:
    """Add a `prompt` and its inputs to the output of `describe_signals`. Prompts contain no IDs."""
    customers = features.customer_features.select(
        "customer_unique_id", "frequency", "preferred_category"
    )
    context = struct(
        "category",
        col("median_price_w").alias("price_brl"),
        "popularity",
        "review_mean",
    )
    products = features.product_features.select("product_id", context.alias("context"))

    category_clause = when(
        col("preferred_category") != "",
        format_string(", mostly in the '%s' category", "preferred_category"),
    ).otherwise("")
    shopper_description = (
        when(
            col("route") == "hybrid_only",
            format_string(
                "a repeat customer with %d previous order(s)%s",
                "frequency",
                category_clause,
            ),
        )
        .when(
            col("route") == "regional_popularity",
            format_string(
                "a customer from the %s region with no purchase history in the training window",
                "region",
            ),
        )
        .otherwise("a first-time visitor with no purchase history")
    )

    def format_signal(signal: Column, index: Column) -> Column:
        is_first_occurrence = (
            array_position(col("signals.gloss"), signal["gloss"]) == index + 1
        )
        is_positive = signal["contribution"] > 10.0**-TIE_DECIMALS
        direction = when(is_positive, "pushed the recommendation up").otherwise(
            "pulled it down"
        )
        return when(
            is_first_occurrence, format_string("- %s (%s)", signal["gloss"], direction)
        )

    def format_decimal(name: str) -> Column:
        return when(col(name).isNull(), "unknown").otherwise(
            format_string("%.2f", name)
        )

    prompt = format_string(
        PROMPT_TEMPLATE,
        "shopper",
        "context.category",
        format_decimal("context.price_brl"),
        format_decimal("context.review_mean"),
        "context.popularity",
        "signal_lines",
    )
    return (
        signals_df.join(customers, "customer_unique_id", "left")
        .join(products, "product_id")
        .withColumns(
            {
                "shopper": shopper_description,
                "signal_lines": array_join(transform("signals", format_signal), "\n"),
            }
        )
        .withColumn("prompt", prompt)
    )


def explanation_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build grounded, anonymous prompts for each holdout customer's top three recommendations."""
    backtest = run_backtest(spark, data_dir, settings)
    return add_prompts(get_strongest_signals(backtest), backtest.features).select(
        "customer_unique_id", "product_id", "shopper", "signal_lines", "prompt"
    )


def latest_entries(writes: DataFrame) -> DataFrame:
    """Return the latest record per cache key, with the key's earliest `first_written_at`."""
    value_columns = [
        name for name in writes.columns if name not in ("cache_key", "first_written_at")
    ]
    first_write_column = (
        "first_written_at" if "first_written_at" in writes.columns else "written_at"
    )
    return (
        writes.groupBy("cache_key")
        .agg(
            max_by(struct(value_columns), "written_at").alias("entry"),
            F.min(first_write_column).alias("first_written_at"),
        )
        .select("cache_key", "entry.*", "first_written_at")
    )


def open_cache_table(
    spark: SparkSession, location: str, n_buckets: int = 16
) -> KeyedTable:
    """Open the cache table, which deduplicates merged writes with `latest_entries`."""
    return KeyedTable(
        spark, location, STORED_CACHE_SCHEMA, ("cache_key",), latest_entries, n_buckets
    )


def merge_new_writes(cache: KeyedTable, log_path: str) -> None:
    """Merge unprocessed write log files into the cache, skipping the log if it is unreadable."""
    parent_dir, _, name = log_path.rstrip("/").rpartition("/")
    try:
        # The stream checkpoint tracks processed files. The glob allows the log to be a single file.
        (
            cache.spark.readStream.schema(schemas.EXPLANATION_CACHE_SCHEMA)
            .parquet(f"{parent_dir}/{{{name}}}")
            .writeStream.foreachBatch(lambda writes, _: cache.merge(writes))
            .option("checkpointLocation", f"{cache.location}/_merged_files")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "merging no writes from %s: %s", log_path, str(error).partition("\n")[0]
        )


def read_cache_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the `latest_entries` of a cache write log, or no rows if it is missing or unreadable.

    Explanations are optional, so a cache failure must never block recommendations.
    """
    try:
        writes = spark.read.schema(schemas.EXPLANATION_CACHE_SCHEMA).parquet(path)
        return latest_entries(writes).checkpoint()
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "treating the explanation cache as empty: %s", str(error).partition("\n")[0]
        )
        return latest_entries(
            spark.createDataFrame([], schemas.EXPLANATION_CACHE_SCHEMA)
        )


def explanation_cache_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge_from: date = date(2018, 8, 1),
    n_buckets: int = 16,
) -> DataFrame:
    """Load the cache with writes before `merge_from`, then upsert the rest in monthly batches.

    The latest write per key wins, so merges are idempotent and order-independent. Each key's
    `outcome` records whether the batches 'kept', 'updated' or 'inserted' it.
    """
    output_dir = output_dir or new_run_directory(spark, "explanation_cache")
    writes = spark.read.schema(schemas.EXPLANATION_CACHE_SCHEMA).parquet(
        f"{data_dir}/explanation_cache.parquet"
    )
    cache = open_cache_table(spark, f"{output_dir}/explanation_cache", n_buckets)
    written_at = col("written_at")
    cache.merge(writes.filter(written_at < merge_from))

    incremental_writes = writes.filter(written_at >= merge_from)
    for (start,) in sorted(
        incremental_writes.select(trunc(to_date(written_at), "month"))
        .distinct()
        .collect()
    ):
        end = (start + timedelta(days=31)).replace(day=1)
        cache.merge(
            incremental_writes.filter((written_at >= start) & (written_at < end))
        )

    outcome = (
        when(col("written_at") < merge_from, "kept")
        .when(col("first_written_at") < merge_from, "updated")
        .otherwise("inserted")
    )
    return cache.read().select(
        "cache_key",
        "written_at",
        "explanation",
        "model",
        "route",
        "signals",
        "context.*",
        outcome.alias("outcome"),
    )


class ExplanationGenerator(Protocol):
    """Generates an explanation from a prompt. It is serialised to the executors and may raise."""

    model: str

    def __call__(self, prompt: str) -> str: ...


@dataclass(frozen=True)
class ChatGenerator:
    """Client for a chat completions endpoint, which most language model servers provide."""

    url: str
    model: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, prompt: str) -> str:
        body = {
            "model": self.model,
            "max_tokens": 120,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url,
            json.dumps(body).encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class TemplateGenerator:
    """Fallback that quotes the strongest positive signal when no language model is available."""

    model: str = TEMPLATE

    def __call__(self, prompt: str) -> str:
        reason = re.search(
            r"^- (.*) \(pushed the recommendation up\)$", prompt, re.MULTILINE
        )
        if reason is None:
            raise ValueError("no signal speaks for this product")
        return f"You see this product mainly for one reason: {reason[1]}."


def generate_explanations(
    prompts: DataFrame, writer: ExplanationGenerator, n_callers: int
) -> DataFrame:
    """Add the generator's `model` name and its `explanation`, which is null if the call failed.

    Each distinct `prompt` is sent once, with at most `n_callers` concurrent calls. The results
    are checkpointed so that downstream actions do not repeat the calls.
    """
    n_threads = min(n_callers, CALLS_PER_TASK)

    def try_generate(prompt: str) -> str | None:
        try:
            return writer(prompt).strip() or None
        except Exception as error:
            logging.getLogger(__name__).warning("no sentence for one prompt: %s", error)
            return None

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(n_threads) as pool:
            for batch in batches:
                explanations = list(pool.map(try_generate, batch["prompt"].to_pylist()))
                yield batch.append_column(
                    "explanation", pa.array(explanations, pa.string())
                )

    distinct_prompts = (
        prompts.select("prompt")
        .distinct()
        .repartition(n_callers // n_threads, "prompt")
    )
    explanations = distinct_prompts.mapInArrow(
        generate_batches, "prompt string, explanation string"
    ).checkpoint()
    explanations = explanations.withColumn("model", lit(writer.model))
    return look_up(prompts, explanations, ["prompt"], ["customer_unique_id"])


def replay_explanations(prompts: DataFrame, responses: DataFrame) -> DataFrame:
    """Replay recorded responses as an offline alternative to `generate_explanations`.

    Responses are joined on the prompt's first two signals. The explanation is the first text
    block, with the product category substituted and surrounding whitespace trimmed. A response
    that is missing, failed, or has missing or blank text counts as a failed call.
    """
    first_text = get(F.filter("blocks", lambda block: block["kind"] == "text"), 0)[
        "text"
    ]
    response_texts = responses.filter(col("http_status") == 200).select(
        "cue", "model", first_text.alias("explanation")
    )
    keyed_prompts = prompts.withColumn("cue", substring_index("signal_lines", "\n", 2))
    rendered_text = replace("explanation", lit("{category}"), col("context.category"))
    explanation = nullif(
        regexp_replace(rendered_text, OUTER_WHITE_SPACE_PATTERN, ""), lit("")
    )
    return look_up(
        keyed_prompts, response_texts, ["cue"], ["customer_unique_id"]
    ).withColumn("explanation", explanation)


def explanation_sentences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    writer: ExplanationGenerator | None = None,
    n_callers: int = 64,
    n_buckets: int = 16,
    prompts: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate an explanation for each uncached top recommendation and upsert it into the cache.

    A failed call produces a null explanation that is not cached, so the next run retries it.
    `explanation_source` is 'cache', 'live', 'template' or null. Template explanations are
    placeholders that any other generator replaces. `n_callers` limits concurrent calls.

    Args:
        writer: explanation generator; defaults to replaying the responses in `writer_replies`.
        prompts: output of `add_prompts`; by default, for the holdout customers and saved ranker.
    """
    output_dir = output_dir or new_run_directory(spark, "explanation_sentences")
    cache = open_cache_table(spark, f"{output_dir}/explanation_cache", n_buckets)
    merge_new_writes(cache, f"{data_dir}/explanation_cache.parquet")
    if prompts is None:
        backtest = run_backtest(spark, data_dir, settings)
        prompts = add_prompts(get_strongest_signals(backtest), backtest.features)

    is_template = col("model").eqNullSafe(TEMPLATE)
    source = "live"
    if writer and writer.model == TEMPLATE:
        reusable_entries, source = cache.read(), TEMPLATE
    else:
        reusable_entries = cache.read().filter(~is_template)
    cached = reusable_entries.select(
        "cache_key",
        "explanation",
        when(is_template, TEMPLATE).otherwise("cache").alias("explanation_source"),
    )
    keyed_prompts = prompts.withColumn(
        "cache_key", concat_ws(":", "customer_unique_id", "product_id")
    )
    prompts_with_notes = keyed_prompts.withColumn("signals", col("signals.note"))
    items = materialise(
        prompts_with_notes.join(cached, "cache_key", "left"), "prompted_items"
    )

    is_cached = col("explanation_source").isNotNull()
    cache_misses = items.filter(~is_cached).drop("explanation")
    if writer:
        generated = generate_explanations(cache_misses, writer, n_callers)
    else:
        reader = spark.read.schema(schemas.WRITER_REPLIES_SCHEMA)
        generated = replay_explanations(
            cache_misses, reader.parquet(f"{data_dir}/writer_replies.parquet")
        )
    generated = generated.withColumn(
        "explanation_source", when(col("explanation").isNotNull(), source)
    )
    new_entries = generated.filter(col("explanation").isNotNull()).select(
        "cache_key",
        localtimestamp().alias("written_at"),
        "explanation",
        "model",
        served_route_column().alias("route"),
        "signals",
        "context",
    )
    cache.merge(new_entries)

    columns = ["customer_unique_id", "product_id", "explanation", "explanation_source"]
    return (
        items.filter(is_cached).select(columns).unionByName(generated.select(columns))
    )
