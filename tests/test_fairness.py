"""Test small-group suppression and randomised fairness mitigations."""

import math

import pandas as pd
import pytest

from aislerank.operators import fairness
from aislerank.settings import DEFAULT_SETTINGS, Settings
from tests.comparison import assert_same_rows, run_sql

CUSTOMER_KEY = "customer_unique_id"


def test_audit_suppresses_small_groups_and_merges_northern_regions(spark):
    scored = spark.createDataFrame(
        40
        * [
            ("South", 0.9, 1),
            ("South", 0.1, 0),
            ("Northeast", 0.4, 1),
            ("Northeast", 0.1, 0),
        ]
        + 3 * [("North", 0.9, 1)],
        "region string, score double, label int",
    )
    audit = fairness.audit_regions(scored, Settings(threshold=0.5)).checkpoint()
    groups = {(row.grouping_name, row.group_name): row for row in audit.collect()}
    north = groups["regions", "North"]
    south = groups["regions", "South"]
    assert (north.n, north.selection_rate, north.tpr, north.tpr_lo, north.auc) == (
        3,
        None,
        None,
        None,
        None,
    )
    assert (south.tpr, south.tpr_lo, south.tpr_hi, south.auc) == (1, 1, 1, 1)
    assert groups["merged", "N+NE"].tpr == pytest.approx(3 / 43)
    gaps = fairness.summarise_fairness_gaps(audit).where(
        audit.grouping_name == "regions"
    )
    assert_same_rows(gaps, [{"dp_difference": 0.5, "di_ratio": 0.0, "tpr_gap": 1.0}])


@pytest.mark.parametrize(
    "job, flag, order, n_slots, n_drawn",
    [
        (fairness.exploration_candidates, "is_exploration", "stage1_rank + 1", 50, 15),
        (fairness.reserved_slots, "is_reserved", "rank", 10, 3),
    ],
    ids=["exploration", "reserved"],
)
def test_slots_are_sampled_uniformly_from_regional_long_tail(
    spark, data_dir, job, flag, order, n_slots, n_drawn
):
    slots = job(spark, data_dir).toPandas()
    baseline = pd.DataFrame(
        run_sql(
            data_dir,
            f"SELECT *, {order} AS slot FROM scored_candidates WHERE slot <= {n_slots}",
        )
    )
    popularity_lists = pd.DataFrame(
        run_sql(data_dir, "SELECT list_name AS region, * FROM popularity_lists")
    )
    list_sizes = popularity_lists.groupby("region").size()
    is_eligible = (baseline.route == "regional_popularity") & (
        baseline.region.map(list_sizes) > 50 + n_drawn
    )
    is_replaced = is_eligible & (baseline.slot > n_slots - n_drawn)

    columns = [CUSTOMER_KEY, "slot", "product_id"]
    assert sorted(slots[~slots[flag]][columns].values.tolist()) == sorted(
        baseline[~is_replaced][columns].values.tolist()
    )
    assert not slots.duplicated([CUSTOMER_KEY, "product_id"]).any()
    sampled = (
        slots[slots[flag]]
        .merge(baseline[is_replaced][[CUSTOMER_KEY, "slot", "region"]])
        .merge(popularity_lists)
    )
    assert len(sampled) == is_replaced.sum() == slots[flag].sum() > 0
    for region, ranks in sampled.groupby("region")["rank"]:
        pool = pd.Series(range(51, list_sizes[region] + 1))
        assert ranks.isin(pool).all()
        assert abs(ranks.mean() - pool.mean()) < 5 * pool.std() / math.sqrt(len(ranks))


def test_mitigation_metrics_use_each_variants_recommendations(spark, data_dir):
    variants = (
        fairness.run_mitigation_comparison(spark, data_dir)
        .toPandas()
        .set_index("variant")
    )
    (baseline,) = run_sql(
        data_dir,
        "SELECT * FROM penalised_audits WHERE population = 'backtest' AND penalty = 0",
    )
    for metric in ["n_persons", *fairness.EXPOSURE_METRICS]:
        assert variants[metric]["unmitigated"] == pytest.approx(baseline[metric])
    assert variants.coverage["reserved_slot_injection"] > baseline["coverage"]
    assert (variants.n_persons == baseline["n_persons"]).all()

    purchases = pd.DataFrame(run_sql(data_dir, "SELECT *, 1 AS hit FROM holdout_pairs"))
    mitigated = (
        fairness.reserved_slots(spark, data_dir, DEFAULT_SETTINGS)
        .toPandas()
        .merge(purchases, how="left")
    )
    mitigated_hit_rate = mitigated.groupby(CUSTOMER_KEY).hit.any().mean()
    assert variants.hit_10["reserved_slot_injection"] == pytest.approx(
        mitigated_hit_rate
    )
    assert variants.hit_change["reserved_slot_injection"] == pytest.approx(
        mitigated_hit_rate / baseline["hit_10"] - 1
    )

    regions = fairness.report_regional_exploration_cost(spark, data_dir).toPandas()
    weights = regions.n_persons / regions.n_persons.sum()
    assert (weights @ regions.hit_before, weights @ regions.hit_after) == pytest.approx(
        (baseline["hit_10"], mitigated_hit_rate)
    )
    assert regions.delta_hit.isna().equals(regions.n_persons < 30)
    unsuppressed = regions.dropna()
    assert unsuppressed.delta_hit.between(
        unsuppressed.delta_lo, unsuppressed.delta_hi
    ).all()
    assert (regions.pop_pct_after <= regions.pop_pct_before + 1e-9).all()
