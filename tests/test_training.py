"""Tests for sampling distributions and invariants, model convergence and holdout accuracy."""

import json
import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from aislerank.operators import explanations, fairness, models, training
from aislerank.operators.models import NO_FOLD, Boosting, Forest, LogisticParams
from aislerank.operators.ranking import RANKER_FEATURES, build_candidate_matrix
from aislerank.settings import DEFAULT_SETTINGS
from tests.comparison import run_sql
from tests.planted import FEATURES, PAIR_KEYS, make_synthetic_pairs, roc_auc

SMALL_BOOSTING_PARAMS = Boosting(3, 0.1, 40)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    return make_synthetic_pairs()


@pytest.fixture(scope="module")
def rows(spark, planted):
    return spark.createDataFrame(planted).repartition(3).checkpoint()


def test_logistic_models_satisfy_optimality_conditions(rows, planted):
    runs = [
        (LogisticParams(0.01), NO_FOLD),
        (LogisticParams(10.0, balanced=True), 1),
        (LogisticParams(0.02, sparse=True), 0),
    ]
    for (params, fold), model in zip(runs, models.fit_logistic(rows, FEATURES, runs)):
        train_pairs = planted[planted.fold != fold]
        values = train_pairs[FEATURES[:-1]]
        labels = train_pairs.label.to_numpy()
        design = ((values - values.mean()) / values.std(ddof=0)).to_numpy()
        coefficients = np.array(model.coefficients[:-1])
        weights = (
            (len(labels) / 2 / np.bincount(labels))[labels] if params.balanced else 1
        )
        residuals = weights * (
            1 / (1 + np.exp(-design @ coefficients - model.intercept)) - labels
        )
        gradient = params.c * design.T @ residuals

        assert model.coefficients[-1] == 0 and abs(residuals.sum()) < 1e-3
        if params.sparse:
            active = coefficients != 0
            assert active[0] and not active[3] and (np.abs(gradient) <= 1 + 1e-4).all()
            assert np.allclose(
                gradient[active], -np.sign(coefficients[active]), atol=1e-4
            )
        else:
            assert np.allclose(gradient, -coefficients, atol=1e-3)


@pytest.mark.parametrize(
    "setting", [LogisticParams(1.0), Forest(None, 30), Boosting(3, 0.2, 30)], ids=repr
)
def test_cross_validation_has_no_label_leakage_and_matches_reloaded_model(
    spark, rows, tmp_path, setting
):
    flipped_df = rows.withColumn(
        "label", when(col("fold") == 0, 1 - col("label")).otherwise(col("label"))
    )
    baseline, flipped = (
        models.cross_validate(df, FEATURES, (setting,), 42)
        .toPandas()
        .set_index(PAIR_KEYS)
        .sort_index()
        for df in (rows, flipped_df.repartition(5))
    )
    assert len(baseline) == rows.count() and roc_auc(baseline) > 0.82
    assert np.allclose(
        baseline.score[baseline.fold == 0], flipped.score[baseline.fold == 0], atol=1e-9
    )

    models.fit_model(rows.where(col("fold") != 0), FEATURES, setting, 42).save(
        spark, str(tmp_path)
    )
    rescored = models.load_model(spark, str(tmp_path)).score(
        rows.where(col("fold") == 0)
    )
    scores = rescored.toPandas().set_index(PAIR_KEYS).sort_index().score
    assert np.allclose(scores, baseline.score[baseline.fold == 0], atol=1e-9)


def test_uniform_negatives(spark, data_dir, monkeypatch):
    samples = (
        training.sample_uniform_negatives(spark, data_dir)
        .toPandas()
        .sort_values([PAIR_KEYS[0], "draw"])
    )
    purchases = pd.DataFrame(
        run_sql(data_dir, "SELECT * FROM purchase_pairs WHERE window_name = 'label'")
    )
    assert (
        samples.groupby(PAIR_KEYS[0])
        .draw.max()
        .equals(4 * purchases.groupby(PAIR_KEYS[0]).size().astype("int32"))
    )
    assert len(samples) == 4 * len(purchases)
    is_purchased = samples.set_index(PAIR_KEYS).index.isin(
        purchases.set_index(PAIR_KEYS).index
    )
    assert samples.kept.equals(~(samples.duplicated(PAIR_KEYS) | is_purchased))

    catalog = sorted(
        row["product_id"] for row in run_sql(data_dir, "SELECT * FROM products")
    )
    for bucket in np.array_split(catalog, 10):
        expected = len(samples) * len(bucket) / len(catalog)
        assert abs(samples.product_id.isin(bucket).sum() - expected) < 5 * math.sqrt(
            expected
        )

    monkeypatch.setattr(training, "DRAWS_PER_CHUNK", 3)
    resampled = (
        training.sample_uniform_negatives(spark, data_dir)
        .toPandas()
        .sort_values([PAIR_KEYS[0], "draw"])
    )
    assert resampled.values.tolist() == samples.values.tolist()


def test_training_pairs_contain_all_purchases_and_respect_negative_quotas(
    spark, data_dir
):
    pairs = training.prepare_training_data(
        spark, data_dir, DEFAULT_SETTINGS
    ).pairs.toPandas()
    purchases = pd.DataFrame(
        run_sql(data_dir, "SELECT * FROM purchase_pairs WHERE window_name <> 'feature'")
    )
    candidates = pd.DataFrame(run_sql(data_dir, "SELECT * FROM routed_candidates"))
    join_keys = ["window_name", *PAIR_KEYS]
    group_keys = ["window_name", PAIR_KEYS[0]]
    assert not pairs.duplicated(join_keys).any() and not pairs[
        RANKER_FEATURES
    ].isna().any(axis=None)
    assert sorted(pairs[pairs.label == 1][join_keys].values.tolist()) == sorted(
        purchases[join_keys].values.tolist()
    )
    assert pairs.groupby(PAIR_KEYS[0]).fold.nunique().max() == 1

    negative_pool = (
        purchases[group_keys]
        .drop_duplicates()
        .merge(candidates)
        .merge(purchases, how="left")
    )
    negative_pool = negative_pool[negative_pool.in_catalog.isna()]
    quotas = 2 * purchases.groupby(group_keys).size()
    hard_negatives = pairs[pairs.source == "hard"].merge(negative_pool, on=join_keys)
    assert (
        hard_negatives.groupby(group_keys)
        .size()
        .equals(np.minimum(quotas, negative_pool.groupby(group_keys).size()))
    )
    assert abs(
        hard_negatives.stage1_rank.mean() - negative_pool.stage1_rank.mean()
    ) < 5 * 14.5 / math.sqrt(len(hard_negatives))
    assert (
        quotas.sub(
            pairs[pairs.source == "random"].groupby(group_keys).size(), fill_value=0
        ).min()
        >= 0
    )

    expected_features = pd.DataFrame(run_sql(data_dir, "SELECT * FROM described_pairs"))
    joined = pairs.merge(expected_features, on=PAIR_KEYS, suffixes=("", "_wanted"))
    assert len(joined) > len(pairs) / 3
    assert np.allclose(
        joined[RANKER_FEATURES], joined[[f"{name}_wanted" for name in RANKER_FEATURES]]
    )


def test_sampling_job_outputs_match_training_pairs(spark, data_dir, caplog):
    training_pairs = training.prepare_training_data(
        spark, data_dir, DEFAULT_SETTINGS
    ).pairs.toPandas()
    with caplog.at_level(logging.INFO, "aislerank"):
        pairs = training.build_ranker_pairs(spark, data_dir).toPandas()
    assert sorted(pairs.values.tolist()) == sorted(
        training_pairs[pairs.columns].values.tolist()
    )
    for (window, source), n_pairs in (
        pairs.groupby(["window_name", "source"]).size().items()
    ):
        assert f"{window} window: {n_pairs} {source} pairs" in caplog.text

    hard_negatives = training.sample_hard_negatives(spark, data_dir).toPandas()
    expected = pairs[(pairs.window_name == "label") & (pairs.source == "hard")]
    assert sorted(hard_negatives[PAIR_KEYS].values.tolist()) == sorted(
        expected[PAIR_KEYS].values.tolist()
    )
    assert (
        hard_negatives.groupby(PAIR_KEYS[0]).draw.max()
        == hard_negatives.groupby(PAIR_KEYS[0]).size()
    ).all()


def test_fold_sizes_are_balanced(spark, data_dir):
    folds = training.build_customer_folds(spark, data_dir).toPandas()
    n_customers = len(folds)
    assert (
        abs(folds.fold.value_counts() - n_customers / 3) < 2.5 * math.sqrt(n_customers)
    ).all()
    assert abs(folds.is_validation.sum() - n_customers / 5) < 2.5 * math.sqrt(
        n_customers
    )


@pytest.mark.parametrize(
    "job, grid",
    [
        (training.train_logistic_ranker, models.LOGISTIC_GRID),
        (training.train_forest_ranker, (Forest(8, 60), Forest(None, 60))),
        (
            training.train_boosted_ranker,
            (SMALL_BOOSTING_PARAMS, Boosting(2, 0.2, 20, positive_weight=2.0)),
        ),
    ],
    ids=["logistic", "forest", "boosted"],
)
def test_trained_ranker_meets_min_holdout_auc_and_records_grid_search(
    spark, data_dir, tmp_path, job, grid
):
    scored = job(spark, data_dir, str(tmp_path), grid).toPandas()
    metadata = json.loads((tmp_path / "ranker/training.json").read_text())
    assert len(scored) == len(run_sql(data_dir, "SELECT * FROM candidate_lists"))
    assert roc_auc(scored) >= 0.65
    assert scored.selected.equals(scored.score >= metadata["metrics"]["tau"])
    assert (
        len(metadata["search"]) == len(grid)
        and None not in metadata["metrics"].values()
    )
    assert metadata["metrics"]["cv_auc"] == max(
        trial["cv_auc"] for trial in metadata["search"]
    )
    if "depth" in metadata:
        assert (
            0 < metadata["depth"]["reached"] <= (metadata["depth"]["limit"] or math.inf)
        )

    data = training.prepare_training_data(spark, data_dir, DEFAULT_SETTINGS)
    reloaded = models.load_model(spark, str(tmp_path / "ranker"))
    rescored = reloaded.score(
        build_candidate_matrix(data.candidates, data.features)
    ).select(*PAIR_KEYS, "score")
    joined = scored.merge(rescored.toPandas(), on=PAIR_KEYS)
    assert len(joined) == len(scored) and np.allclose(joined.score_x, joined.score_y)


def test_out_of_fold_scores_beat_random_baseline(spark, data_dir):
    assert (
        roc_auc(
            training.compute_out_of_fold_scores(
                spark, data_dir, SMALL_BOOSTING_PARAMS
            ).toPandas()
        )
        >= 0.58
    )


def test_feature_selection_by_l1_and_gain(spark, data_dir):
    l1_results = (
        training.select_features_by_l1(spark, data_dir).toPandas().set_index("run_name")
    )
    n_selected = l1_results.groupby("run_name").selected.sum()
    assert (
        len(l1_results) == 128
        and n_selected["uniform_0.1"] >= n_selected["uniform_0.001"]
    )
    assert l1_results.validation_auc["uniform_0.1"].min() >= 0.62

    gains = training.select_features_by_gain(
        spark, data_dir, SMALL_BOOSTING_PARAMS
    ).toPandas()
    gains = gains.set_index("feature")
    assert gains.gain_share.sum() == pytest.approx(1)
    assert (
        gains.l1_selected.to_dict()
        == l1_results.loc["uniform_0.01"].set_index("feature").selected.to_dict()
    )
    assert gains.kept.equals(gains.l1_selected | (gains.gain_rank <= 15))
    assert gains.filter(like="_auc_").min(axis=None) >= 0.62


def test_boosted_attributions_sum_to_margin(spark, data_dir, tmp_path):
    attributions = explanations.boosted_attributions(
        spark, data_dir, str(tmp_path), SMALL_BOOSTING_PARAMS
    ).toPandas()
    pairs = attributions.groupby([PAIR_KEYS[0], "rank"])
    assert (pairs.size() == 32).all() and (tmp_path / "ranker/model.json").exists()
    assert np.allclose(
        pairs.base_value.first() + pairs.contribution.sum(), pairs.margin.first()
    )


def test_geography_ablation_variants_meet_min_auc(spark, data_dir, monkeypatch):
    fitted_models = []

    def fit_and_record(*args):
        fitted_models.append(models.fit_model(*args))
        return fitted_models[-1]

    monkeypatch.setattr(fairness, "fit_model", fit_and_record)
    audit = fairness.audit_geography_ablation(
        spark, data_dir, SMALL_BOOSTING_PARAMS
    ).toPandas()
    ablated, full = sorted((set(model.features) for model in fitted_models), key=len)
    assert full - ablated == {
        "same_state",
        "distance_km",
        *[f for f in full if "region" in f],
    }
    for _, metrics in audit.groupby("variant"):
        total = metrics[metrics.region == "all"].iloc[0]
        regions = metrics[metrics.region != "all"]
        assert total.auc >= 0.6 and total.n == regions.n.sum()
        assert total.tpr_gap == pytest.approx(regions.tpr.max() - regions.tpr.min())
