"""Test that customers with identical histories share candidates, ranked without a further shuffle."""

import pytest

from aislerank.operators import candidates, explanations, fairness, ranking, training
from aislerank.operators.models import Boosting
from aislerank.settings import DEFAULT_SETTINGS
from tests.query_plans import get_physical_plan


@pytest.fixture
def session_tasks(spark, monkeypatch):
    """Pin the task count to spark.sql.shuffle.partitions, regardless of the number of cores."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for module in (candidates, ranking):
        monkeypatch.setattr(module, "tasks_for", lambda *_: n_partitions)


def test_shared_candidates_are_ranked_per_customer_without_shuffle(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(candidates, "PERSONS_PER_LIST", 5)
    customers = spark.read.parquet(f"{tiny_dir}/order_customers.parquet")
    customer_ids = customers.select("customer_unique_id").distinct()
    _, retrieved, features = ranking.build_retrieval_and_features(
        spark, tiny_dir, customer_ids, DEFAULT_SETTINGS
    )
    assert retrieved.lists.count() < retrieved.personal.count()

    ranker = ranking.AdditiveRanker.load(spark, f"{tiny_dir}/ranker_terms.parquet")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ranking, "tasks_for", lambda *_: n_partitions)
    ranked = ranking.rank_candidates(
        ranking.build_candidate_matrix(retrieved, features), ranker
    )
    plan_after_union, _ = get_physical_plan(ranked).split("Union", 1)
    assert "Exchange" not in plan_after_union

    rows = ranked.select(
        "customer_unique_id", "product_id", "stage1_rank", "rank"
    ).collect()
    expected = sorted(
        retrieved.rows()
        .select("customer_unique_id", "product_id", "stage1_rank")
        .collect()
    )
    assert sorted(row[:3] for row in rows) == expected
    expected_ranks = sorted(
        (customer, stage1_rank + 1) for customer, _, stage1_rank in expected
    )
    assert sorted((row.customer_unique_id, row.rank) for row in rows) == expected_ranks


def test_features_are_independent_of_broadcast_limit(spark, tiny_dir, monkeypatch):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    results = []
    for n_products in (0, 20, 100_000):
        monkeypatch.setattr(ranking, "MAX_BROADCAST_PRODUCTS", n_products)
        results.append(
            sorted(
                ranking.build_candidate_matrix(
                    backtest.candidates, backtest.features
                ).collect()
            )
        )
    assert results[0] == results[1] == results[2] != []


def test_scored_pairs_are_stored_compressed(spark, tiny_dir):
    files = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS).scored.inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_holdout_matrix_is_derived_from_candidates_without_materialising(
    spark, tiny_dir
):
    data = training.prepare_training_data(spark, tiny_dir, DEFAULT_SETTINGS)
    assert (
        set(data.holdout_matrix.inputFiles())
        >= set(data.candidates.lists.inputFiles())
        != set()
    )
    assert data.holdout_matrix.count() == data.candidates.rows().count()


def test_recommendation_lists_are_built_without_shuffle(spark, tiny_dir, session_tasks):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    serving_args = backtest.candidates, backtest.features, backtest.ranker, 7
    recommendations = ranking.build_recommendation_lists(*serving_args)
    assert "Exchange" not in get_physical_plan(recommendations).split("Union", 1)[0]
    exploded = recommendations.selectExpr(
        "customer_unique_id", "route", "inline(items)"
    )
    assert sorted(exploded.collect()) == sorted(
        ranking.recommend(*serving_args).select(exploded.columns).collect()
    )


def test_pairs_are_labelled_without_shuffle(spark, tiny_dir, session_tasks):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    scored = ranking.scored_candidates(spark, tiny_dir)
    assert "Exchange" not in get_physical_plan(scored).split("Union", 1)[0]
    expected = ranking.rank_and_label(
        backtest.matrix, backtest.ranker, backtest.purchases
    )
    assert sorted(scored.collect()) == sorted(expected.collect())


def test_matrix_is_labelled_without_shuffle(spark, tiny_dir):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    columns = ["customer_unique_id", "product_id", "label"]
    matrix = ranking.build_labelled_matrix(
        backtest.candidates, backtest.features, backtest.purchases
    ).select(columns)
    assert "Exchange" not in get_physical_plan(matrix).split("Union", 1)[0]
    assert sorted(matrix.collect()) == sorted(backtest.scored.select(columns).collect())


def test_geography_ablation_audit_does_not_read_customer_ids(
    spark, tiny_dir, monkeypatch
):
    plans = []
    original_audit_groups = fairness.audit_groups

    def audit_groups_spy(scored, *args):
        plans.append(get_physical_plan(scored))
        return original_audit_groups(scored, *args)

    monkeypatch.setattr(fairness, "audit_groups", audit_groups_spy)
    fairness.audit_geography_ablation(spark, tiny_dir, Boosting(2, 0.2, 2))
    assert plans and not any("customer_unique_id" in plan for plan in plans)


def test_copurchase_signal_join_skips_customers_without_history(spark, monkeypatch):
    join_inputs = []
    original_fn = ranking.cut_into_tiles
    monkeypatch.setattr(
        ranking,
        "cut_into_tiles",
        lambda *args: join_inputs.append(args[0]) or original_fn(*args),
    )
    pairs = spark.range(500).selectExpr(
        "string(id) customer_unique_id", "'b' product_id"
    )
    history = spark.createDataFrame([("7", "a")], pairs.columns)
    similarity = spark.createDataFrame(
        [("b", "a", 0.5)], ["product_id", "other_product_id", "similarity"]
    )
    signals = ranking.add_copurchase_signal(pairs, history, similarity).collect()
    assert len(signals) == 500 and [row for row in signals if row.cf_signal] == [
        ("7", "b", 0.5)
    ]
    assert join_inputs[0].count() < 10


def test_hard_negatives_are_sampled_without_shuffle(spark, tiny_dir, session_tasks):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    purchases = backtest.purchases.selectExpr("'holdout' window_name", "*")
    negatives = training.sample_from_candidates(purchases, backtest.candidates, 42)
    assert "Exchange" not in get_physical_plan(negatives).split("Union", 1)[0]
    assert (
        not negatives.isEmpty()
        and negatives.join(purchases, training.PAIR_KEYS).isEmpty()
    )


def test_exploration_reads_only_candidates_that_can_reach_the_top_ten(spark, tiny_dir):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    top_k = fairness.rank_with_exploration(backtest, DEFAULT_SETTINGS)
    assert f"<= {10 + fairness.N_EXPLORED})" in get_physical_plan(top_k)
    assert top_k.count() == backtest.scored.filter("rank <= 10").count()


def test_regional_cost_report_does_not_shuffle_on_pair_keys(spark, tiny_dir):
    plan = get_physical_plan(fairness.report_regional_exploration_cost(spark, tiny_dir))
    exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert exchanges and not any(
        "customer_unique_id" in e and "product_id" in e for e in exchanges
    )


def test_top_attributions_are_sorted_once(spark, tiny_dir):
    plan = get_physical_plan(explanations.top_attributions(spark, tiny_dir))
    assert plan.count("sort_array") == 1


def test_thresholds_are_fitted_on_scores_without_ids_or_ranks(
    spark, tiny_dir, monkeypatch
):
    backtest = ranking.run_backtest(spark, tiny_dir, DEFAULT_SETTINGS)
    columns = ["region", "label", "score"]
    monkeypatch.setattr(
        fairness, "backtest_both_windows", lambda *_: (backtest, backtest)
    )
    monkeypatch.setattr(fairness, "equalise_tpr", lambda fit_df, *_: fit_df)
    fit_df = fairness.evaluate_equal_tpr_thresholds(spark, tiny_dir)
    assert sorted(fit_df.collect()) == sorted(backtest.scored.select(columns).collect())
