"""Model registry: versioned recommender releases and their deployment history.

A registry is a directory of `releases/VERSION` subdirectories, each holding a bundle, a ranker and
a manifest that is written last. Releases are immutable. The latest commit records the rollback
stack and the timestamp of every version switch, so a promotion or rollback is a single commit.
"""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from aislerank.functions.concurrency import run_concurrently
from aislerank.operators.candidates import retrieve_candidates
from aislerank.operators.explanations import fit_baseline
from aislerank.operators.models import ModelParams
from aislerank.operators.ranking import AdditiveRanker, Backtest, Ranker, load_ranker
from aislerank.operators.training import TrainingData, tune_ranker
from aislerank.plans.serving import load_bundle, save_bundle
from aislerank.settings import Settings
from aislerank.sources.storage import (
    commit,
    read_latest_commit,
    read_document,
    write_document,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A saved serving bundle with its ranker and settings, including the ranker's threshold.

    Attributes:
        baseline: reference values for feature contributions. They are fixed per release so that
            explanations don't depend on which other customers are being served.
    """

    version: str
    name: str
    folder: str
    ranker: Ranker
    settings: Settings
    baseline: dict[str, float]

    @property
    def bundle_dir(self) -> str:
        return f"{self.folder}/bundle"

    def backtest(self, purchases: DataFrame) -> Backtest:
        """Create a backtest for the customers in `purchases`, reusing the saved bundle."""
        retrieval, features, _ = load_bundle(purchases.sparkSession, self.bundle_dir)
        customer_ids = purchases.select("customer_unique_id").distinct()
        candidates = retrieve_candidates(customer_ids, retrieval, self.settings)
        return Backtest(retrieval, candidates, features, self.ranker, purchases)

    def training_pairs(self, spark: SparkSession) -> DataFrame:
        """Read the labelled pairs and their features for the release's label window."""
        return spark.read.parquet(f"{self.folder}/training_pairs")


def store_release(
    registry_dir: str,
    name: str,
    data: TrainingData,
    ranker: AdditiveRanker | tuple[ModelParams, ...],
    settings: Settings,
) -> Release:
    """Save a complete release under a new version without deploying it.

    Args:
        ranker: a saved ranker, which uses `settings.threshold`, or a hyperparameter grid for
            tuning a ranker and its threshold on the training pairs.
    """
    spark = data.pairs.sparkSession
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{name}"
    release_dir = f"{registry_dir}/releases/{version}"

    def save_ranker() -> tuple[Ranker, float]:
        if isinstance(ranker, AdditiveRanker):
            ranker.save(spark, f"{release_dir}/ranker")
            return ranker, settings.threshold
        tuning_result = tune_ranker(
            data, ranker, f"{release_dir}/ranker", settings.seed
        )
        return tuning_result.model, tuning_result.tau

    (model, threshold), holdout_matrix, *_ = run_concurrently(
        spark,
        save_ranker,
        lambda: data.holdout_matrix,
        lambda: save_bundle(
            f"{release_dir}/bundle", data.retrieval, data.features, settings
        ),
        lambda: data.training_pairs.write.parquet(f"{release_dir}/training_pairs"),
    )
    manifest = {
        "name": name,
        "settings": settings.to_document() | {"threshold": threshold},
        "baseline": fit_baseline(model, holdout_matrix),
    }
    write_document(spark, f"{release_dir}/release.json", json.dumps(manifest, indent=2))
    return load_release(spark, registry_dir, version)


def load_release(spark: SparkSession, registry_dir: str, version: str) -> Release:
    release_dir = f"{registry_dir}/releases/{version}"
    manifest = read_document(spark, f"{release_dir}/release.json")
    return Release(
        version,
        manifest["name"],
        release_dir,
        load_ranker(spark, f"{release_dir}/ranker"),
        Settings.from_document(manifest["settings"]),
        manifest["baseline"],
    )


def load_deployment_history(
    spark: SparkSession, registry_dir: str
) -> list[tuple[datetime, str]]:
    """Return the local timestamp and version of each deployment, oldest first."""
    _, state = read_latest_commit(spark, registry_dir)
    deployments = state["history"] if state else []
    return [
        (datetime.fromisoformat(entry["since"]), entry["version"])
        for entry in deployments
    ]


def get_current_version(spark: SparkSession, registry_dir: str) -> str:
    """Return the currently deployed version. This is cheap enough to poll."""
    history = load_deployment_history(spark, registry_dir)
    if not history:
        raise FileNotFoundError(f"{registry_dir} has no release in service yet")
    return history[-1][1]


def load_current_release(spark: SparkSession, registry_dir: str) -> Release:
    """Load the currently deployed release."""
    return load_release(spark, registry_dir, get_current_version(spark, registry_dir))


def version_as_of(history: list[tuple[datetime, str]], timestamp: Column) -> Column:
    """Return the version deployed as of each row's timestamp, or null before the first deployment.

    This is an as-of join without a shuffle: a binary search of the history as one expression.
    """
    if not history:
        return lit(None).cast("string")
    mid = len(history) // 2
    effective_from, version = history[mid]
    is_effective = timestamp >= lit(effective_from.isoformat(" ")).cast("timestamp_ntz")
    if len(history) == 1:
        return when(is_effective, version)
    earlier = version_as_of(history[:mid], timestamp)
    later = version_as_of(history[mid:], timestamp)
    return when(is_effective, later).otherwise(earlier)


def _commit_version_switch(
    spark: SparkSession,
    registry_dir: str,
    number: int,
    state: dict,
    at: datetime | None,
) -> None:
    """Commit a change to `in_service`, failing if `number` is no longer the latest commit."""
    now, history = datetime.now(), state["history"]
    last_switch_at = (
        datetime.fromisoformat(history[-1]["since"]) if history else datetime.min
    )
    at = at or max(now, last_switch_at)
    if not last_switch_at <= at <= max(now, last_switch_at):
        raise ValueError(
            f"a switch at {at} would be in the future, or before that of {last_switch_at}"
        )
    history.append({"since": at.isoformat(), "version": state["in_service"][-1]})
    if not commit(spark, registry_dir, number + 1, state):
        raise RuntimeError(
            f"the release in service of {registry_dir} changed meanwhile"
        )
    log.info("release %s is in service since %s", state["in_service"][-1], at)


def promote(
    spark: SparkSession,
    registry_dir: str,
    version: str,
    at: datetime | None = None,
    replacing: str | None = None,
) -> None:
    """Deploy a saved release, effective now or backdated to the local time `at`.

    Args:
        replacing: the version this release was evaluated against, if any. The promotion fails if
            that version is no longer deployed.
    """
    # A partially written release has no manifest, so it fails here.
    read_document(spark, f"{registry_dir}/releases/{version}/release.json")
    commit_number, state = read_latest_commit(spark, registry_dir)
    state = state or {"in_service": [], "history": []}
    if replacing and state["in_service"][-1:] != [replacing]:
        raise RuntimeError(f"{replacing} is no longer in service in {registry_dir}")
    state["in_service"].append(version)
    _commit_version_switch(spark, registry_dir, commit_number, state, at)


def roll_back(
    spark: SparkSession, registry_dir: str, at: datetime | None = None
) -> str:
    """Redeploy the previous release and return its version."""
    commit_number, state = read_latest_commit(spark, registry_dir)
    if state is None or len(state["in_service"]) < 2:
        raise ValueError(f"{registry_dir} has no previous release")
    state["in_service"].pop()
    _commit_version_switch(spark, registry_dir, commit_number, state, at)
    return state["in_service"][-1]
