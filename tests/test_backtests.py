"""Test rolling backtests and shadow replays against SQL, and their CIs against a naive bootstrap."""

import json
import re
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from aislerank.functions import statistics
from aislerank.operators import cleaning, features
from aislerank.plans import backtests, shadow
from aislerank.settings import DEFAULT_SETTINGS
from tests.comparison import assert_same_rows, run_sql
from tests.marketplace import copy_tables

DECEMBER_SETTINGS = replace(DEFAULT_SETTINGS, label_start=date(2017, 12, 1))


def compute_reference_metrics(recs: pd.DataFrame, purchases: pd.Series) -> pd.DataFrame:
    """Compute each customer's hit, recall, NDCG and reciprocal rank at 10 with a plain loop."""
    rows = []
    for customer, products in (
        recs.sort_values("rank").groupby("customer_unique_id").product_id
    ):
        ranks = 1 + np.flatnonzero(products[:10].isin(purchases[customer]))
        idcg = (1 / np.log2(2 + np.arange(min(len(purchases[customer]), 10)))).sum()
        dcg = (1 / np.log2(ranks + 1)).sum()
        recall = len(ranks) / len(purchases[customer])
        rows.append(
            (float(len(ranks) > 0), recall, dcg / idcg, (1 / ranks).max(initial=0))
        )
    return pd.DataFrame(rows, columns=backtests.METRICS)


def assert_matches_bootstrap_ci(
    lo: float, hi: float, values: np.ndarray, sizes: np.ndarray
) -> None:
    """Assert the bounds match a naive 95% bootstrap CI within half a standard error plus 2/n."""
    sample_indices = np.random.default_rng(0).integers(
        len(values), size=(4000, len(values))
    )
    means = values[sample_indices].sum(axis=1) / sizes[sample_indices].sum(axis=1)
    tolerance = means.std() / 2 + 2 / len(values)
    assert (lo, hi) == pytest.approx(np.quantile(means, [0.025, 0.975]), abs=tolerance)


def test_policies_are_evaluated_on_window_after_each_cutoff(spark, data_dir, tmp_path):
    cutoffs = (DECEMBER_SETTINGS.cutoff, date(2019, 1, 31))
    result = backtests.run_rolling_backtests(
        spark, data_dir, str(tmp_path), cutoffs
    ).toPandas()
    december_metrics, empty_window_metrics = (
        group.set_index("metric") for _, group in result.groupby("cutoff")
    )
    assert empty_window_metrics.n_persons.tolist() == [0] * 4
    assert (
        empty_window_metrics.drop(columns=["cutoff", "n_persons"]).isna().all(axis=None)
    )

    def shift_to_december(query: str) -> str:
        replacements = {
            "2018-03-01": "2017-12-01",
            "2018-06-01": "2017-12-01",
            "2018-09-01": "2018-03-01",
        }
        replacements["424::"] = "334::"
        return re.sub(
            "|".join(replacements), lambda match: replacements[match[0]], query
        )

    scored, purchases = (
        pd.DataFrame(run_sql(data_dir, f"SELECT * FROM {name}", shift_to_december))
        for name in ("scored_candidates", "holdout_pairs")
    )
    purchases = purchases.groupby("customer_unique_id").product_id.agg(set)
    stored = pd.read_parquet(tmp_path / "lists/cutoff=2017-12-01")
    stage1_ranks = scored.stage1_rank + 1
    recs_by_variant = {
        "baseline": scored,
        "stage1": scored.assign(rank=stage1_ranks),
        "cold_only": scored.assign(
            rank=stage1_ranks.where(scored.route == "hybrid_only", scored["rank"])
        ),
        "reserved": stored[stored.variant == "reserved"],
    }
    join_keys = ["customer_unique_id", "rank", "product_id"]
    assert len(
        recs_by_variant["reserved"].merge(scored, on=join_keys).query("rank <= 7")
    ) == 7 * len(purchases)
    exposure = json.loads((tmp_path / "exposure.json").read_text())["2017-12-01"]
    exposure = {row["variant"]: row for row in exposure}
    assert exposure["reserved"]["coverage"] > exposure["baseline"]["coverage"]

    baseline = compute_reference_metrics(scored, purchases)
    for name, recs in recs_by_variant.items():
        assert len(
            stored[stored.variant == name].merge(recs, on=join_keys)
        ) == 10 * len(purchases)
        values = compute_reference_metrics(recs, purchases)
        assert exposure[name]["hit_10"] == pytest.approx(values.hit_10.mean())
        columns = ["mean_value", "mean_lo", "mean_hi"]
        if name != "baseline":
            values = values - baseline
            columns = [f"{name}_{suffix}" for suffix in ("diff", "lo", "hi")]
        for metric in backtests.METRICS:
            n, mean, lo, hi = december_metrics.loc[metric, ["n_persons", *columns]]
            assert (n, mean) == pytest.approx(
                (len(purchases), values[metric].mean()), abs=1e-9
            )
            assert_matches_bootstrap_ci(
                lo, hi, values[metric].to_numpy(), np.ones(len(purchases))
            )


def test_rows_after_cutoff_do_not_leak_into_features(
    spark, tiny_dir, tmp_path, monkeypatch
):
    cutoff = datetime(2017, 12, 1)

    def corrupt_future_scores(reviews):
        is_future = pc.greater_equal(reviews["review_creation_date"], cutoff)
        scores = pc.if_else(is_future, -99, reviews["review_score"])
        return reviews.drop_columns("review_score").append_column(
            "review_score", scores
        )

    modified_dir = copy_tables(
        tiny_dir,
        tmp_path / "past",
        market_orders=lambda orders: orders.filter(
            pc.field("order_purchase_timestamp") < cutoff
        ),
        order_reviews=corrupt_future_scores,
    )
    path = str(tmp_path / "monthly")
    monthly = backtests.write_monthly_lines(
        spark, tiny_dir, DEFAULT_SETTINGS.all_windows, path
    )
    with monkeypatch.context() as patch, pytest.raises(
        cleaning.LeakageError, match="purchase"
    ):
        patch.setattr(backtests, "lines_in", lambda lines, period: lines)
        backtests.get_lines_as_of_cutoff(monthly, DECEMBER_SETTINGS)

    # Corrupt the later months to verify partition pruning: reading any of them would fail.
    later_files = list((tmp_path / "monthly").glob("month=2018*/*.parquet"))
    for file in later_files:
        file.write_bytes(bytes(file.stat().st_size))
    expected = (
        features.load_feature_window_lines(spark, modified_dir, DECEMBER_SETTINGS)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(
        backtests.get_lines_as_of_cutoff(monthly, DECEMBER_SETTINGS), expected
    )
    assert len(later_files) >= 8


def test_add_months_uses_calendar_months():
    assert backtests.add_months(date(2017, 12, 1), 3) == date(2018, 3, 1)
    assert backtests.add_months(date(2017, 11, 30), 3) == date(2018, 3, 1)


def test_paired_bootstrap_cancels_shared_variance(spark):
    metrics_df = spark.range(400).select(
        lit("all").alias("key"), (col("id") % 16 / 32).alias("old")
    )
    metrics_df = metrics_df.withColumns(
        {"better": col("old") + 0.125, "worse": col("old") / 2}
    )
    actual, repartitioned = (
        statistics.bootstrap_paired_intervals(
            df, ["key"], "old", ["better", "worse"], 42
        ).first()
        for df in (metrics_df, metrics_df.repartition(7))
    )
    assert (
        actual == repartitioned
        and actual.n == 400
        and tuple(actual.better) == (0.125, 0.125, 0.125)
    )
    assert_matches_bootstrap_ci(
        actual.worse.lo, actual.worse.hi, -(np.arange(400) % 16 / 64), np.ones(400)
    )
