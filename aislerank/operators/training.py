"""Build labelled pairs, tune and train the rankers on them, and run feature selection.

Purchases in the label window are the positives. Hard negatives are sampled from each buyer's own
candidates, which the ranker must tell apart at serving time, and random negatives from the whole
catalog. Sampling hashes the seed and the IDs, so it is deterministic regardless of row order,
partitioning and task retries.
"""

import functools
import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.metrics import (
    is_purchased,
    compute_classification_metrics,
    evaluate_thresholds,
)
from aislerank.functions.statistics import add_running_totals
from aislerank.operators.candidates import Candidates, RetrievalTables, run_first_stage
from aislerank.operators.cleaning import purchases_in
from aislerank.operators.features import FeatureTables
from aislerank.operators.models import (
    BOOSTING_GRID,
    FOREST_GRID,
    LOGISTIC_GRID,
    N_FOLDS,
    NO_FOLD,
    Boosting,
    Forest,
    LogisticParams,
    LogisticRanker,
    ModelParams,
    TreeRanker,
    cross_validate,
    fit_logistic,
    fit_model,
    load_model,
    run_grid_search,
)
from aislerank.operators.ranking import (
    RANKER_FEATURES,
    Ranker,
    add_copurchase_signal,
    build_retrieval_and_features,
    build_candidate_matrix,
    build_labelled_matrix,
    build_pair_matrix,
)
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources import schemas
from aislerank.sources.storage import new_run_directory, write_document

log = logging.getLogger(__name__)

# Negatives per purchase: all uniform for feature screening, half hard negatives for training.
SCREENING_NEGATIVE_RATIO = 4
HARD_NEGATIVE_RATIO = 2
RANDOM_NEGATIVE_RATIO = 2
DRAWS_PER_CHUNK = 10_000
VALIDATION_MODULUS = 5

L1_STRENGTHS = (0.001, 0.01, 0.1)
SCREENING_LOGISTIC_PARAMS = LogisticParams(0.01, sparse=True)
SCREENING_BOOSTING_PARAMS = Boosting(
    max_depth=6, learning_rate=0.1, n_trees=300, feature_share=1.0
)
N_TOP_GAIN_FEATURES = 15

BUYER_KEYS = ["window_name", "customer_unique_id"]
PAIR_KEYS = [*BUYER_KEYS, "product_id"]


# Sampling


def load_window_purchases(
    spark: SparkSession, data_dir: str, window_names: list[str], settings: Settings
) -> DataFrame:
    """Load and checkpoint the distinct purchased pairs of each named window ('label', 'holdout')."""
    windows = {"label": settings.label_window, "holdout": settings.holdout_window}
    purchases = [
        purchases_in(spark, data_dir, windows[name]).select(
            lit(name).alias("window_name"), "*"
        )
        for name in window_names
    ]
    return functools.reduce(DataFrame.unionByName, purchases).checkpoint()


def sample_from_catalog(
    purchases: DataFrame, catalog: DataFrame, ratio: int, seed: int
) -> DataFrame:
    """Sample `ratio` catalog products per purchase uniformly with replacement, indexed by `draw`."""
    n_products = catalog.count()
    indexed_catalog = add_running_totals(
        catalog.select("product_id", lit(1).alias("n")), [], ["product_id"], ["n"]
    )
    # Chunk and repartition the draws first to avoid skew from high-volume buyers such as resellers.
    chunks = (
        purchases.groupBy(BUYER_KEYS)
        .agg((count("*") * ratio).cast("int").alias("n_draws"))
        .withColumn("first", explode(sequence(lit(1), "n_draws", lit(DRAWS_PER_CHUNK))))
        .repartition(*BUYER_KEYS, "first")
    )
    chunk_end = least(col("first") + (DRAWS_PER_CHUNK - 1), "n_draws")
    product_index = pmod(
        xxhash64(lit(seed), lit("uniform"), *BUYER_KEYS, "draw"), max(n_products, 1)
    )
    return (
        chunks.select(*BUYER_KEYS, explode(sequence("first", chunk_end)).alias("draw"))
        .withColumn("n_before", product_index)
        .join(indexed_catalog, "n_before")
        .select(*BUYER_KEYS, "draw", "product_id")
    )


def sample_uniform_negatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample four random products per purchase; `kept` is false for positives and repeat draws."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    purchases = load_window_purchases(spark, data_dir, ["label"], settings)
    is_first_draw = col("draw") == F.min("draw").over(Window.partitionBy(PAIR_KEYS))
    return (
        sample_from_catalog(
            purchases, products, SCREENING_NEGATIVE_RATIO, settings.seed
        )
        .join(purchases.withColumn("bought", lit(True)), PAIR_KEYS, "left")
        .select(
            "customer_unique_id",
            "draw",
            "product_id",
            (col("bought").isNull() & is_first_draw).alias("kept"),
        )
    )


def sample_from_candidates(
    purchases: DataFrame, candidates: Candidates, seed: int
) -> DataFrame:
    """Sample each buyer's unpurchased candidates without replacement, indexed by `draw`."""
    quotas = purchases.groupBy(BUYER_KEYS).agg(
        (count("*") * HARD_NEGATIVE_RATIO).alias("quota"),
        collect_set("product_id").alias("held"),
    )
    sampling_window = Window.partitionBy(*BUYER_KEYS, "list_key").orderBy(
        xxhash64(lit(seed), lit("hard"), *PAIR_KEYS), "product_id"
    )
    return (
        candidates.rows_for(quotas)
        .filter(~is_purchased())
        .withColumn("draw", row_number().over(sampling_window))
        .filter(col("draw") <= col("quota"))
        .select(*BUYER_KEYS, "draw", "product_id", "stage1_rank")
    )


def sample_hard_negatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample hard negatives from each label-window buyer's unpurchased candidates."""
    purchases = load_window_purchases(spark, data_dir, ["label"], settings)
    buyers = purchases.select("customer_unique_id").distinct()
    _, candidates = run_first_stage(spark, data_dir, buyers, settings)
    return sample_from_candidates(purchases, candidates, settings.seed).drop(
        "window_name"
    )


def label_pairs(purchases: DataFrame, **negatives: DataFrame) -> DataFrame:
    """Deduplicate pairs per window and add `label` and `source`; earlier sources take precedence."""
    sources = {"positive": purchases, **negatives}
    prioritised_pairs = [
        pairs.select(*PAIR_KEYS, lit(priority).alias("priority"))
        for priority, pairs in enumerate(sources.values())
    ]
    return (
        functools.reduce(DataFrame.unionByName, prioritised_pairs)
        .groupBy(PAIR_KEYS)
        .agg(F.min("priority").alias("priority"))
        .select(
            *PAIR_KEYS,
            (col("priority") == 0).cast("int").alias("label"),
            get(lit(list(sources)), "priority").alias("source"),
        )
    )


def sample_pairs(
    purchases: DataFrame, candidates: Candidates, catalog: DataFrame, seed: int
) -> DataFrame:
    """Combine purchases with sampled hard and random negatives, and checkpoint the result."""
    return label_pairs(
        purchases,
        hard=sample_from_candidates(purchases, candidates, seed),
        random=sample_from_catalog(purchases, catalog, RANDOM_NEGATIVE_RATIO, seed),
    ).checkpoint()


def build_ranker_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the labelled pairs for the label and holdout windows."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    purchases = load_window_purchases(spark, data_dir, ["label", "holdout"], settings)
    buyers = purchases.select("customer_unique_id").distinct()
    _, candidates = run_first_stage(spark, data_dir, buyers, settings)
    pairs = sample_pairs(purchases, candidates, products, settings.seed)
    for row in sorted(pairs.groupBy("window_name", "source").count().collect()):
        log.info("%s window: %d %s pairs", row.window_name, row["count"], row.source)
    return pairs


def assign_folds(df: DataFrame, seed: int) -> DataFrame:
    """Add `fold` and `is_validation`, hashed by customer so no customer leaks across splits."""
    fold = pmod(xxhash64(lit(seed), lit("fold"), "customer_unique_id"), N_FOLDS)
    split_bucket = pmod(
        xxhash64(lit(seed), lit("side"), "customer_unique_id"), VALIDATION_MODULUS
    )
    return df.withColumns(
        {"fold": fold.cast("int"), "is_validation": split_bucket == 0}
    )


def build_customer_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign label-window buyers to three folds and, independently, a 20% validation split."""
    buyers = (
        purchases_in(spark, data_dir, settings.label_window)
        .groupBy("customer_unique_id")
        .agg(count("*").alias("n_positives"))
    )
    return assign_folds(buyers, settings.seed)


# Training


def encode_pairs(
    pairs: DataFrame, retrieval: RetrievalTables, features: FeatureTables, seed: int
) -> DataFrame:
    """Add ranker features and folds to checkpointed labelled pairs, and checkpoint the result."""
    pairs_with_signal = add_copurchase_signal(
        pairs, retrieval.history, retrieval.copurchase_similarity
    )
    matrix = build_pair_matrix(pairs_with_signal, features).drop(
        "p_category", "c_region"
    )
    return assign_folds(matrix, seed).checkpoint()


@dataclass(frozen=True)
class TrainingData:
    """Ranker training and evaluation data, with features computed from the feature window only.

    Attributes:
        pairs: the sampled pairs of both windows with their features, labels and folds.
        candidates: the candidates for the buyers in `holdout_purchases`.
    """

    retrieval: RetrievalTables
    features: FeatureTables
    pairs: DataFrame
    candidates: Candidates
    holdout_purchases: DataFrame

    @property
    def training_pairs(self) -> DataFrame:
        return self.pairs.filter(col("window_name") == "label")

    @property
    def holdout_pairs(self) -> DataFrame:
        return self.pairs.filter(col("window_name") == "holdout")

    @functools.cached_property
    def holdout_matrix(self) -> DataFrame:
        """The holdout candidate matrix. Only its customer and product inputs are materialised."""
        return build_candidate_matrix(self.candidates, self.features)


def prepare_training_data(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TrainingData:
    """Build retrieval and feature tables from raw data, then sample and encode labelled pairs."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    purchases = load_window_purchases(spark, data_dir, ["label", "holdout"], settings)
    buyers = purchases.select("customer_unique_id").distinct()
    retrieval, candidates, features = build_retrieval_and_features(
        spark, data_dir, buyers, settings
    )
    pairs = sample_pairs(purchases, candidates, products, settings.seed)
    holdout_purchases = purchases.filter(col("window_name") == "holdout").drop(
        "window_name"
    )
    return TrainingData(
        retrieval,
        features,
        encode_pairs(pairs, retrieval, features, settings.seed),
        candidates.of(holdout_purchases),
        holdout_purchases,
    )


@dataclass(frozen=True)
class TunedRanker:
    """A ranker reloaded from storage, with its decision threshold and tuning report."""

    model: LogisticRanker | TreeRanker
    tau: float
    record: dict


def tune_ranker(
    data: TrainingData, grid: tuple[ModelParams, ...], path: str, seed: int
) -> TunedRanker:
    """Select hyperparameters and a threshold by cross-validation, refit, and save to `path`."""
    spark = data.pairs.sparkSession
    oof_scores, refitted_models = run_grid_search(
        data.training_pairs, RANKER_FEATURES, grid, seed
    )
    fold_metrics = compute_classification_metrics(
        oof_scores, ["setting", "fold"], threshold=0.5
    )
    cv_aucs = dict(fold_metrics.groupBy("setting").agg(avg("roc_auc")).collect())
    best_index = max(range(len(grid)), key=lambda index: cv_aucs[index] or 0.0)

    def choose_threshold() -> float:
        thresholds = evaluate_thresholds(
            oof_scores.filter(col("setting") == best_index)
        )
        return thresholds.filter(col("chosen")).first().tau

    def save_and_reload() -> LogisticRanker | TreeRanker:
        refitted_models[best_index].save(spark, path)
        return load_model(spark, path)

    tau, model = run_concurrently(spark, choose_threshold, save_and_reload)
    scored = (
        model.score(data.pairs).select("window_name", "label", "score").checkpoint()
    )
    metrics_by_window = {
        row.window_name: row
        for row in compute_classification_metrics(
            scored, ["window_name"], tau
        ).collect()
    }
    holdout_metrics = (
        metrics_by_window["holdout"].asDict() if "holdout" in metrics_by_window else {}
    )
    report = {
        "setting": asdict(grid[best_index]),
        "search": [
            {**asdict(params), "cv_auc": cv_aucs[i]} for i, params in enumerate(grid)
        ],
        "metrics": {
            "cv_auc": cv_aucs[best_index],
            "train_auc": metrics_by_window["label"].roc_auc,
            "tau": tau,
            "holdout_auc": holdout_metrics.get("roc_auc"),
            "holdout_average_precision": holdout_metrics.get("average_precision"),
            "holdout_f1": holdout_metrics.get("f1"),
        },
    }
    if isinstance(model, TreeRanker):
        report["depth"] = {
            "limit": grid[best_index].max_depth,
            "reached": model.depth(),
        }
    write_document(spark, f"{path}/training.json", json.dumps(report, indent=2))
    log.info("chose %s: %s", grid[best_index], report["metrics"])
    return TunedRanker(model, tau, report)


def train_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    grid: tuple[ModelParams, ...],
    settings: Settings,
) -> DataFrame:
    """Tune, train and save a ranker of any model family, then score the holdout candidates."""
    data = prepare_training_data(spark, data_dir, settings)
    tuned, matrix = run_concurrently(
        spark,
        lambda: tune_ranker(data, grid, f"{output_dir}/ranker", settings.seed),
        lambda: build_labelled_matrix(
            data.candidates, data.features, data.holdout_purchases
        ),
    )
    return tuned.model.score(matrix).select(
        "customer_unique_id",
        "product_id",
        "label",
        "score",
        lit(tuned.tau).alias("tau"),
        (col("score") >= tuned.tau).alias("selected"),
    )


def train_logistic_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: tuple[LogisticParams, ...] = LOGISTIC_GRID,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune, train and save the logistic ranker, the baseline for the tree models."""
    output_dir = output_dir or new_run_directory(spark, "logistic_ranker")
    return train_ranker(spark, data_dir, output_dir, grid, settings)


def train_forest_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: tuple[Forest, ...] = FOREST_GRID,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune, train and save the random forest ranker."""
    output_dir = output_dir or new_run_directory(spark, "forest_ranker")
    return train_ranker(spark, data_dir, output_dir, grid, settings)


def train_boosted_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: tuple[Boosting, ...] = BOOSTING_GRID,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune, train and save the gradient-boosted tree ranker."""
    output_dir = output_dir or new_run_directory(spark, "boosted_ranker")
    return train_ranker(spark, data_dir, output_dir, grid, settings)


def compute_out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    setting: Boosting = Boosting(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score training pairs out of fold, split by customer, to tune thresholds without leakage."""
    training_pairs = prepare_training_data(spark, data_dir, settings).training_pairs
    return cross_validate(
        training_pairs, RANKER_FEATURES, (setting,), settings.seed
    ).drop("setting")


# Feature screening


def _build_screening_pairs(
    spark: SparkSession, data_dir: str, settings: Settings, with_hard: bool
) -> list[DataFrame]:
    """Return encoded purchases with uniform negatives, plus the training pairs if `with_hard`."""
    products = spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(
        f"{data_dir}/products.parquet"
    )
    purchases = load_window_purchases(spark, data_dir, ["label"], settings)
    buyers = purchases.select("customer_unique_id").distinct() if with_hard else None
    seed = settings.seed

    def sample_uniform_pairs() -> DataFrame:
        negatives = sample_from_catalog(
            purchases, products, SCREENING_NEGATIVE_RATIO, seed
        )
        return label_pairs(purchases, random=negatives).checkpoint()

    (retrieval, candidates, features), uniform_pairs = run_concurrently(
        spark,
        lambda: build_retrieval_and_features(spark, data_dir, buyers, settings),
        sample_uniform_pairs,
    )
    samples = (
        [uniform_pairs, sample_pairs(purchases, candidates, products, seed)]
        if with_hard
        else [uniform_pairs]
    )
    return run_concurrently(
        spark,
        *[
            functools.partial(encode_pairs, pairs, retrieval, features, seed)
            for pairs in samples
        ],
    )


def _compute_validation_aucs(
    pairs: DataFrame, models: list[Ranker]
) -> list[float | None]:
    """Return each model's ROC AUC on the validation split."""
    scored = pairs.filter(col("is_validation"))
    score_columns = [f"model_{i}" for i in range(len(models))]
    for name, model in zip(score_columns, models):
        scored = model.score(scored).withColumnRenamed("score", name)
    metrics = compute_classification_metrics(
        scored.unpivot("label", score_columns, "model", "score"), ["model"], 0.5
    )
    aucs = dict(metrics.select("model", "roc_auc").collect())
    return [aucs.get(name) for name in score_columns]


def select_features_by_l1(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the features with non-zero coefficients in L1-regularised logistic models.

    Three regularisation strengths are fitted with uniform negatives, and one on the training pairs,
    where hard negatives control for the effect of popularity.
    """
    uniform_pairs, mixed_pairs = _build_screening_pairs(
        spark, data_dir, settings, with_hard=True
    )
    runs = [(LogisticParams(c, sparse=True), NO_FOLD) for c in L1_STRENGTHS]
    uniform_models, mixed_model = run_concurrently(
        spark,
        lambda: fit_logistic(
            uniform_pairs.filter(~col("is_validation")), RANKER_FEATURES, runs
        ),
        lambda: fit_model(
            mixed_pairs, RANKER_FEATURES, SCREENING_LOGISTIC_PARAMS, settings.seed
        ),
    )
    run_names = [
        *[f"uniform_{c}" for c in L1_STRENGTHS],
        f"mixed_{SCREENING_LOGISTIC_PARAMS.c}",
    ]
    aucs = [*_compute_validation_aucs(uniform_pairs, uniform_models), None]
    return spark.createDataFrame(
        [
            (name, feature, coefficient, coefficient != 0, auc)
            for name, model, auc in zip(run_names, [*uniform_models, mixed_model], aucs)
            for feature, coefficient in zip(model.features, model.coefficients)
        ],
        """run_name string, feature string, coefficient double, selected boolean,
        validation_auc double""",
    )


def select_features_by_gain(
    spark: SparkSession,
    data_dir: str,
    setting: Boosting = SCREENING_BOOSTING_PARAMS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select features by top tree gain or non-zero L1 coefficient, and report the effect on AUC."""
    (pairs,) = _build_screening_pairs(spark, data_dir, settings, with_hard=False)
    training_pairs = pairs.filter(~col("is_validation"))
    seed = settings.seed
    baseline_params = LogisticParams(1.0)
    boosted_model, (logistic_model, l1_model) = run_concurrently(
        spark,
        lambda: fit_model(training_pairs, RANKER_FEATURES, setting, seed),
        lambda: fit_logistic(
            training_pairs,
            RANKER_FEATURES,
            [(baseline_params, NO_FOLD), (SCREENING_LOGISTIC_PARAMS, NO_FOLD)],
        ),
    )
    gains = boosted_model.gains()
    coefficients = dict(zip(l1_model.features, l1_model.coefficients))
    ranked_features = sorted(gains, key=lambda feature: (-gains[feature], feature))
    selected_features = [
        f
        for f in RANKER_FEATURES
        if coefficients[f] != 0 or f in ranked_features[:N_TOP_GAIN_FEATURES]
    ]

    reduced_boosted, reduced_logistic = run_concurrently(
        spark,
        lambda: fit_model(training_pairs, selected_features, setting, seed),
        lambda: fit_model(training_pairs, selected_features, baseline_params, seed),
    )
    aucs = _compute_validation_aucs(
        pairs, [boosted_model, reduced_boosted, logistic_model, reduced_logistic]
    )
    return spark.createDataFrame(
        [
            (
                feature,
                gains[feature],
                rank,
                coefficients[feature] != 0,
                feature in selected_features,
                *aucs,
            )
            for rank, feature in enumerate(ranked_features, 1)
        ],
        """feature string, gain_share double, gain_rank int, l1_selected boolean, kept boolean,
        boosted_auc_full double, boosted_auc_reduced double, logistic_auc_full double,
        logistic_auc_reduced double""",
    )
