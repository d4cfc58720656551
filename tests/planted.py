"""Synthetic training pairs with a known signal, for model training and explainability tests."""

import numpy as np
import pandas as pd

FEATURES = ["signal", "twin", "flag", "noise", "constant"]
PAIR_KEYS = ["customer_unique_id", "product_id"]


def make_synthetic_pairs() -> pd.DataFrame:
    """Generate pairs labelled from `signal` and `flag`; `twin` is highly correlated with `signal`."""
    rng, n = np.random.default_rng(3), 1500
    signal = rng.normal(size=n)
    flag = (rng.random(n) < 0.3).astype(float)
    return pd.DataFrame(
        {
            "customer_unique_id": [f"u{index}" for index in range(n)],
            "product_id": "p",
            "label": (rng.logistic(size=n) < 2 * signal + 2 * flag - 2).astype("int32"),
            "fold": (np.arange(n) % 3).astype("int32"),
            "signal": 1000 * signal + 5000,
            "twin": signal + rng.normal(scale=0.3, size=n),
            "flag": flag,
            "noise": rng.normal(size=n),
            "constant": 0.1,
        }
    )


def roc_auc(scored: pd.DataFrame) -> float:
    n_pos = scored.label.sum()
    pos_rank_sum = scored.score.rank()[scored.label == 1].sum()
    return (pos_rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * (len(scored) - n_pos))
