"""Training, cross-validation, scoring and persistence for the three ranking model families.

Logistic regressions are fitted with Newton's method. All hyperparameter settings and folds share
each pass over the data, so a full grid takes about ten passes, compared with about two thousand for
separate L-BFGS fits.

Random forests and boosted trees share passes in the same way; see `aislerank.trees` for training.
"""

import functools
import itertools
import json
import operator
import random
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    exp,
    explode,
    lit,
    posexplode,
)

from aislerank.functions.concurrency import run_concurrently
from aislerank.functions.matrices import from_matrix, sum_over_batches, to_matrix
from aislerank.sources.storage import read_document, write_document
from aislerank.trees.boosting import Boosting, fit_boosted
from aislerank.trees.ensemble import (
    TREE_SCHEMA,
    StoredTrees,
    Tree,
    TreeRanker,
    build_tree_router,
    sum_leaf_values,
    to_probabilities,
)
from aislerank.trees.forest import Forest, fit_forests

N_FOLDS = 3
NO_FOLD = -1
MAX_NEWTON_STEPS = 50

SCORED_PAIR_COLUMNS = ["customer_unique_id", "product_id", "label", "fold"]


@dataclass(frozen=True)
class LogisticParams:
    """Logistic regression hyperparameters.

    The objective is `c` times the total log loss plus a penalty on the standardised coefficients:
    half the squared L2 norm by default, or the L1 norm if `sparse` is set.
    """

    c: float
    balanced: bool = False
    sparse: bool = False


ModelParams = LogisticParams | Forest | Boosting


def sample_boosting_params(
    n_settings: int = 12, seed: int = 42
) -> tuple[Boosting, ...]:
    """Randomly sample boosting hyperparameter settings from the search space."""
    search_space = itertools.product(
        [4, 6, 8],
        [0.03, 0.1, 0.2],
        [200, 400],
        [0.7, 0.9, 1.0],
        [0.7, 1.0],
        [1.0, 2.0, 4.0],
    )
    return tuple(
        Boosting(*values)
        for values in random.Random(seed).sample(list(search_space), n_settings)
    )


LOGISTIC_GRID = tuple(
    LogisticParams(c, balanced)
    for c in (0.01, 0.1, 1.0, 10.0)
    for balanced in (False, True)
)
FOREST_GRID = (Forest(8), Forest(16), Forest(None))
BOOSTING_GRID = sample_boosting_params()


# Fitted models


@dataclass(frozen=True)
class LogisticRanker:
    """A fitted logistic regression with standardised coefficients and its training-set scaling.

    Each scale is the reciprocal of the feature's standard deviation, or 0 for a constant feature.
    """

    features: list[str]
    coefficients: list[float]
    intercept: float
    means: list[float]
    scales: list[float]

    def raw_weights(self) -> np.ndarray:
        """Return the weights on the original feature scale, followed by the adjusted intercept."""
        weights = np.multiply(self.coefficients, self.scales)
        return np.append(weights, self.intercept - weights @ self.means)

    def score(self, pairs: DataFrame) -> DataFrame:
        *weights, intercept = self.raw_weights().tolist()
        terms = [col(name) * weight for name, weight in zip(self.features, weights)]
        return pairs.withColumn("score", 1 / (1 + exp(-sum(terms, lit(intercept)))))

    def save(self, spark: SparkSession, path: str) -> None:
        model = {"family": "logistic", **asdict(self)}
        write_document(spark, f"{path}/model.json", json.dumps(model, indent=2))


def load_model(spark: SparkSession, path: str) -> LogisticRanker | TreeRanker:
    """Load a saved ranker, preserving its feature order."""
    model = read_document(spark, f"{path}/model.json")
    family = model.pop("family")
    if family == "logistic":
        return LogisticRanker(**model)
    trees = StoredTrees(
        spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"), model["n_nodes"]
    )
    return TreeRanker(model["features"], trees, family == "boosted")


# Logistic regression


def _solve_newton_subproblem(
    coefs: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    setting: LogisticParams,
) -> np.ndarray:
    """Minimise the regularised quadratic approximation of the loss; the intercept is last."""
    reg_strengths = np.append(np.full(len(coefs) - 1, 1 / setting.c), 0.0)
    if not setting.sparse:
        return coefs - np.linalg.solve(
            hessian + np.diag(reg_strengths), gradient + reg_strengths * coefs
        )

    # Once its outliers are fitted, a heavy-tailed feature is nearly collinear with the intercept on
    # the remaining rows, which slows coordinate descent. Eliminate the intercept first to avoid it.
    centres = hessian[-1, :-1] / hessian[-1, -1]
    centred_hessian = hessian[:-1, :-1] - np.outer(hessian[-1, :-1], centres)
    new_coefs = coefs[:-1].copy()
    centred_gradient = gradient[:-1] - centres * gradient[-1]
    # Coordinate descent with soft thresholding (Friedman, Hastie and Tibshirani, 2010).
    for _ in range(1000):
        prev_coefs = new_coefs.copy()
        for j in np.flatnonzero(np.diag(centred_hessian) > 0):
            rho = centred_hessian[j, j] * new_coefs[j] - centred_gradient[j]
            value = (
                np.sign(rho)
                * max(abs(rho) - reg_strengths[j], 0.0)
                / centred_hessian[j, j]
            )
            centred_gradient += centred_hessian[j] * (value - new_coefs[j])
            new_coefs[j] = value
        if np.abs(new_coefs - prev_coefs).max() < 1e-9:
            break
    intercept = (
        coefs[-1] - gradient[-1] / hessian[-1, -1] - centres @ (new_coefs - coefs[:-1])
    )
    return np.append(new_coefs, intercept)


def fit_logistic(
    rows: DataFrame, features: list[str], runs: list[tuple[LogisticParams, int]]
) -> list[LogisticRanker]:
    """Fit one model per (hyperparameters, holdout fold) run; `NO_FOLD` means no holdout."""
    rows = rows.select(array(features).alias("vector"), "label", "fold")
    summary = Summarizer.metrics("mean", "variance", "min", "max").summary(
        array_to_vector(col("vector"))
    )
    summaries = (
        rows.withColumn("left_out", explode(lit(sorted({fold for _, fold in runs}))))
        .filter(col("fold") != col("left_out"))
        .groupBy("left_out")
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("n_pos"),
            summary.alias("moments"),
        )
        .collect()
    )
    means, scales, class_weights = {}, {}, {}
    for fold, n, n_pos, moments in summaries:
        if 0 < n_pos < n:
            std_devs = np.sqrt(moments.variance.toArray() * (n - 1) / n)
            has_variance = moments.min.toArray() < moments.max.toArray()
            means[fold] = moments.mean.toArray()
            scales[fold] = has_variance / np.where(has_variance, std_devs, 1)
            class_weights[fold] = np.array([n / (2 * (n - n_pos)), n / (2 * n_pos)])
    if any(fold not in means for _, fold in runs):
        raise ValueError(
            "a logistic ranker needs both purchases and negatives to learn from"
        )

    n_coefs = len(features) + 1
    accepted_coefs, trial_coefs = np.zeros((2, len(runs), n_coefs))
    objectives = np.full(len(runs), np.inf)
    converged = np.zeros(len(runs), dtype=bool)

    def compute_loss_and_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        """Return one row per run: batch loss, gradient and Hessian at its trial coefficients."""
        matrix = to_matrix(batch["vector"])
        folds = batch["fold"].to_numpy()
        sums = np.zeros((len(runs), 1 + n_coefs + n_coefs**2))
        for run in np.flatnonzero(~converged):
            setting, fold = runs[run]
            labels = batch["label"].to_numpy()[folds != fold]
            standardised = (matrix[folds != fold] - means[fold]) * scales[fold]
            design_matrix = np.column_stack([standardised, np.ones(len(labels))])
            weights = (
                class_weights[fold][labels]
                if setting.balanced
                else np.ones(len(labels))
            )
            margins = design_matrix @ trial_coefs[run]
            probs = np.exp(-np.logaddexp(0, -margins))
            loss = weights @ (np.logaddexp(0, margins) - labels * margins)
            gradient = design_matrix.T @ (weights * (probs - labels))
            hessian = (
                design_matrix.T * (weights * probs * (1 - probs))
            ) @ design_matrix
            sums[run] = np.concatenate([[loss], gradient, hessian.ravel()])
        return sums

    for _ in range(MAX_NEWTON_STEPS):
        totals = sum_over_batches(rows, compute_loss_and_derivatives)
        for run in np.flatnonzero(~converged):
            (setting, _), coefs = runs[run], trial_coefs[run].copy()
            loss, gradient, hessian = np.split(totals[run], [1, 1 + n_coefs])
            penalty = (
                np.abs(coefs[:-1]).sum()
                if setting.sparse
                else coefs[:-1] @ coefs[:-1] / 2
            )
            objective = loss[0] + penalty / setting.c
            if objective > objectives[run] * (1 + 1e-12):
                # The objective increased, so backtrack by halving the step for the next pass.
                trial_coefs[run] = (accepted_coefs[run] + coefs) / 2
                continue
            converged[run] = objective > objectives[run] * (1 - 1e-7)
            accepted_coefs[run], objectives[run] = coefs, objective
            trial_coefs[run] = _solve_newton_subproblem(
                coefs, gradient, hessian.reshape(n_coefs, n_coefs), setting
            )
        if converged.all():
            return [
                LogisticRanker(
                    features,
                    coefficients,
                    intercept,
                    means[f].tolist(),
                    scales[f].tolist(),
                )
                for (_, f), (*coefficients, intercept) in zip(
                    runs, accepted_coefs.tolist()
                )
            ]
    raise RuntimeError(
        f"the logistic regressions did not converge in {MAX_NEWTON_STEPS} steps"
    )


# All model families


def fit_models(
    rows: DataFrame, features: list[str], runs: list[tuple[ModelParams, int]], seed: int
) -> list[LogisticRanker] | list[TreeRanker]:
    """Fit one ranker per (hyperparameters, holdout fold) run, sharing passes over the data.

    All runs must use the same model family. `rows` must be checkpointed customer-product pairs with
    the feature columns, `label` and `fold`.
    """
    if isinstance(runs[0][0], LogisticParams):
        return fit_logistic(rows, features, runs)
    fit = fit_forests if isinstance(runs[0][0], Forest) else fit_boosted
    return fit(rows, features, runs, seed)


def fit_model(
    rows: DataFrame, features: list[str], setting: ModelParams, seed: int
) -> LogisticRanker | TreeRanker:
    """Fit a single ranker on the full training set."""
    return fit_models(rows, features, [(setting, NO_FOLD)], seed)[0]


def _score_with_models(
    rows: DataFrame, models: list[LogisticRanker] | list[TreeRanker]
) -> DataFrame:
    """Score the pairs in a single pass, producing a `scores` array with one entry per model."""
    features = models[0].features
    if isinstance(models[0], LogisticRanker):
        weights = np.array([model.raw_weights() for model in models])

        @arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            margins = (
                np.einsum("rf,sf->rs", to_matrix(vectors), weights[:, :-1])
                + weights[:, -1]
            )
            return from_matrix(np.exp(-np.logaddexp(0, -margins)))

        return rows.select(
            *SCORED_PAIR_COLUMNS, predict(array(features)).alias("scores")
        )

    boosted = models[0].boosted

    def score_with_trees(pairs: pa.Table, trees: Iterator[Tree]) -> pa.Table:
        router = build_tree_router(pairs, features)
        trees_by_model = itertools.groupby(trees, lambda tree: tree["model"])
        leaf_sums = [
            sum_leaf_values(router, model_trees) for _, model_trees in trees_by_model
        ]
        scores = from_matrix(to_probabilities(np.column_stack(leaf_sums), boosted))
        return pairs.select(SCORED_PAIR_COLUMNS).append_column("scores", scores)

    all_trees = functools.reduce(operator.add, [model.trees for model in models])
    schema = f"{rows.select(SCORED_PAIR_COLUMNS).schema.toDDL()}, scores array<double>"
    pairs = rows.select(*SCORED_PAIR_COLUMNS, *features)
    return all_trees.map_pairs(
        pairs, score_with_trees, schema, len(features), only_scores=True
    )


def run_grid_search(
    rows: DataFrame,
    features: list[str],
    grid: tuple[ModelParams, ...],
    seed: int,
    refit: bool = True,
) -> tuple[DataFrame, list[LogisticRanker] | list[TreeRanker]]:
    """Cross-validate one model family's grid, optionally refitting on all rows in the same passes.

    Returns:
        A checkpointed DataFrame with each pair's `label`, `fold` and out-of-fold `score` for every
        `setting` (an index into `grid`), and one refitted model per setting if `refit` is set.
    """
    folds = sorted(fold for (fold,) in rows.select("fold").distinct().collect())
    if len(folds) < 2:
        raise ValueError("cross-validation needs training pairs in at least two folds")
    holdout_folds = [*folds, NO_FOLD] if refit else folds
    models = fit_models(
        rows, features, [(s, fold) for fold in holdout_folds for s in grid], seed
    )
    models_by_fold = {
        fold: models[i * len(grid) : (i + 1) * len(grid)]
        for i, fold in enumerate(holdout_folds)
    }

    def score_fold(fold: int) -> DataFrame:
        return _score_with_models(
            rows.filter(col("fold") == fold), models_by_fold[fold]
        )

    scored = run_concurrently(
        rows.sparkSession, *[functools.partial(score_fold, f) for f in folds]
    )
    out_of_fold = functools.reduce(DataFrame.union, scored).select(
        *SCORED_PAIR_COLUMNS, posexplode("scores").alias("setting", "score")
    )
    return out_of_fold.checkpoint(), models_by_fold.get(NO_FOLD, [])


def cross_validate(
    rows: DataFrame, features: list[str], grid: tuple[ModelParams, ...], seed: int
) -> DataFrame:
    """Return the out-of-fold scores from `run_grid_search` without refitting."""
    return run_grid_search(rows, features, grid, seed, refit=False)[0]
