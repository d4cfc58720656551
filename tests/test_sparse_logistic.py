"""Tests for L1 logistic regression on highly skewed features, such as sales in a large catalog."""

import numpy as np
import pandas as pd
import pytest

from aislerank.operators.models import LogisticParams, fit_model


def test_converges_on_feature_with_extreme_outliers(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(4000) < 0.2).astype(int)
    sales = rng.poisson(2 + 3 * labels).astype(float)
    sales[np.flatnonzero(labels)[:50]] = 135_000
    train_df = spark.createDataFrame(
        pd.DataFrame({"sales": sales, "label": labels, "fold": 0})
    )
    # C=100 on 4,000 rows gives the same regularisation strength as C=0.1 on four million.
    model = fit_model(
        train_df.coalesce(1), ["sales"], LogisticParams(100.0, sparse=True), 42
    )

    standardised = (sales - sales.mean()) / sales.std()
    residuals = labels - 1 / (
        1 + np.exp(-model.intercept - model.coefficients[0] * standardised)
    )
    assert residuals.sum() == pytest.approx(0, abs=1e-3)
    assert residuals @ standardised == pytest.approx(1 / 100, rel=0.01)
