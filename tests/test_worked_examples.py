"""Small test cases with expected results computed by hand, independently of the SQL definitions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from aislerank.operators import fairness, features, monitoring
from aislerank.sources import schemas


def test_prices_are_imputed_by_category_then_global_median_and_binned(spark):
    sales = [("a", 10.0), ("a", 30.0), ("b", 40.0), ("d", 100.0), ("e", 100.0)]
    order_lines = spark.createDataFrame(
        [
            (f"o{index}", product, "s", price, 8.0, 5)
            for index, (product, price) in enumerate(sales)
        ],
        """order_id string, product_id string, seller_id string, unit_price double,
        freight_value double, review_score long""",
    )
    categories = zip("abcdef", ["toys", "toys", "toys", "tools", "tools", "unsold"])
    catalog = spark.createDataFrame(
        list(categories), ["product_id", "category"]
    ).withColumns({name: lit(1.0) for name in schemas.PRODUCT_ATTRIBUTES})
    rows = (
        features.build_product_features(order_lines, catalog)
        .orderBy("product_id")
        .collect()
    )

    # Impute c with the toys median (of 20, 40) and f with the global median (of 20, 30, 40, 100, 100).
    assert [row.median_price for row in rows] == [20, 40, 30, 100, 100, 40]
    # The quintile edges are 20, 30, 40, 40, 100 and 100, giving three bands after deduplication.
    assert [row.price_band for row in rows] == [0, 1, 0, 2, 2, 1]
    assert [row.freight_ratio for row in rows] == pytest.approx(
        [0.4, 0.2, 8 / 30, 0.08, 0.08, 0.2]
    )


def test_score_psi_uses_first_week_as_baseline(spark, tmp_path):
    # The first week has one score in each decile. The second has eleven in the top decile.
    weekly_scores = {4: range(1, 11), 11: [*range(1, 11), *[10] * 10]}
    spark.createDataFrame(
        [
            (
                day,
                "two_stage",
                200,
                datetime(2018, 6, day),
                [("p", n / 10) for n in scores],
            )
            for day, scores in weekly_scores.items()
        ],
        """request_id long, route string, http_status long, served_at timestamp_ntz,
        shown array<struct<product_id: string, score: double>>""",
    ).write.parquet(str(tmp_path / "serve_log.parquet"))
    first_week, second_week = (
        monitoring.compute_score_psi(spark, str(tmp_path))
        .orderBy("week_start")
        .collect()
    )
    assert first_week.psi == 0
    assert second_week.psi == pytest.approx(
        9 * -0.05 * math.log(0.5) + 0.45 * math.log(5.5)
    )


def test_equal_tpr_thresholds_are_fitted_per_region(spark):
    # A TPR of 0.5 needs no false positives; any higher TPR misclassifies every negative.
    scores_by_region = {"S": (0.9, 0.5, 0.1), "N": (0.4, 0.3, 0.2)}
    rows = [
        (region, score, label)
        for region, (high, middle, low) in scores_by_region.items()
        for score, label in [(high, 1), (middle, 0), (middle, 0), (low, 1)]
    ]
    scored = spark.createDataFrame(rows, "region string, score double, label int")
    target_tpr, thresholds = fairness.fit_equal_tpr_thresholds(scored)
    assert target_tpr <= 0.5 and thresholds == {"S": 0.9, "N": 0.4}
