"""Test that the product map preserves nearest neighbours, including when built in partitions."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aislerank.operators import mapping
from aislerank.operators.exploration import PCA_COLUMNS
from tests.comparison import run_sql


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def compute_mean_rank_error(vectors: np.ndarray, coords: np.ndarray) -> float:
    """Return the mean normalised feature-space rank of each point's 15 nearest map neighbours."""
    distances = compute_pairwise_distances(vectors)
    map_neighbours = compute_pairwise_distances(coords).argsort(axis=1, kind="stable")[
        :, :15
    ]
    return (
        distances[:, None]
        < np.take_along_axis(distances, map_neighbours, axis=1)[:, :, None]
    ).mean()


def test_ab_params_match_published_umap_values():
    assert mapping.fit_ab_params(0.1) == pytest.approx((1.577, 0.895), abs=0.001)


def test_partitioned_product_map_preserves_neighbours(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(mapping, "POINTS_PER_RUN", 100)
    monkeypatch.setattr(mapping, "POINTS_PER_DISTRICT", 150)
    product_map = mapping.product_map(spark, data_dir, str(tmp_path)).toPandas()
    products = pd.DataFrame(
        run_sql(data_dir, "SELECT * FROM product_features ORDER BY product_id")
    )
    merged = products.merge(
        product_map, on=["product_id", "category"], validate="one_to_one"
    )
    assert (
        len(merged) == len(products) == len(pd.read_parquet(tmp_path / "product_map"))
    )

    values = merged[PCA_COLUMNS].astype(float)
    vectors = ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()
    pca_coords = vectors @ np.linalg.svd(vectors, full_matrices=False)[2][:2].T
    rank_error = compute_mean_rank_error(vectors, merged[["x", "y"]].to_numpy())
    assert rank_error < 0.12 and rank_error < 0.7 * compute_mean_rank_error(
        vectors, pca_coords
    )

    top_categories = (
        merged.groupby("category")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:8]
    )
    assert merged.legend.equals(
        merged.category.where(merged.category.isin(top_categories), "other")
    )
    saved_settings = json.loads((tmp_path / "product_map_settings.json").read_text())
    assert (saved_settings["n_neighbours"], saved_settings["min_distance"]) == (15, 0.1)


def test_neighbour_recall_is_high_and_layout_is_partition_invariant(spark, monkeypatch):
    monkeypatch.setattr(mapping, "POINTS_PER_RUN", 100)
    monkeypatch.setattr(mapping, "POINTS_PER_DISTRICT", 150)
    vectors = np.random.default_rng(0).normal(size=(400, 5))
    points = spark.createDataFrame(
        pa.table({"point": np.arange(400), "vector": list(vectors)})
    )
    neighbours = mapping.find_approx_nearest_neighbours(points, 15, 42).toPandas()
    kth_distance = np.sort(compute_pairwise_distances(vectors), axis=1)[
        neighbours.point, 14
    ]
    assert (
        len(neighbours) == 400 * 15
        and (neighbours.distance <= kth_distance + 1e-9).mean() >= 0.9
    )

    fast_settings = mapping.LayoutSettings(n_epochs=5, n_rounds=1)
    expected, actual = (
        mapping.compute_layout(points.repartition(n), fast_settings, 42).collect()
        for n in (1, 5)
    )
    assert sorted(expected) == sorted(actual)
    for n_points in (0, 1, 2):
        layout = mapping.compute_layout(
            points.limit(n_points).checkpoint(), fast_settings, 42
        ).collect()
        assert len(layout) == n_points and np.isfinite(layout).all()
