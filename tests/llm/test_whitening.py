"""Test spectrum slicing on matrices with known eigenvalues, and whitening against NumPy."""

import math

import numpy as np
import pytest

from aislerank.llm import whitening

SPECTRA = {
    "spread": 0.7 ** np.arange(40),
    "graded": 10.0 ** -np.arange(9),
    "nearly equal": 1 + np.array([3e-9, 2e-9, 1e-13, 0, -1e-15, -0.5]),
    "repeated": np.repeat([5.0, 2.0, 1.0], [3, 7, 20]),
    "low rank": np.array([4e12, 1e12, 0, 0, 0]),
    "single": np.array([3.0]),
    "none": np.zeros(4),
}
EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<float>, x string, n string, whitened string"
)


@pytest.mark.parametrize("seed", [None, *range(5)], ids=["diagonal", *"abcde"])
@pytest.mark.parametrize("name", SPECTRA)
def test_spectrum_slicing_returns_leading_eigenpairs_in_order(name, seed):
    spectrum = SPECTRA[name]
    basis = np.eye(len(spectrum))
    if seed is not None:
        basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=basis.shape))
    matrix = basis * spectrum @ basis.T
    eigvals, eigvecs = whitening.compute_leading_eigenpairs(matrix, 8)
    tolerance = 1e-12 * spectrum[0]
    assert eigvals == pytest.approx(spectrum[spectrum > 0][:8], rel=0, abs=tolerance)
    assert np.allclose(eigvecs @ eigvecs.T, np.eye(len(eigvals)), rtol=0, atol=1e-12)
    assert np.allclose(
        eigvecs @ matrix, eigvals[:, None] * eigvecs, rtol=0, atol=2 * tolerance
    )

    count_above = whitening.build_eigenvalue_counter(matrix)
    for shift in np.append(spectrum * 1.001 + tolerance, -1 - tolerance):
        assert count_above(shift) == (spectrum > shift).sum()


def test_whitening_report_matches_numpy_on_valid_rows(spark, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(300, 12)) * np.arange(1, 13) / 50
    ).astype("f4")
    vectors[:100] = vectors[0]
    valid_rows = [
        (index % 290 or None, vector.tolist()) for index, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *([value] + [0.0] * 11 for value in (None, math.nan, -math.inf)),
    ]
    rows = [
        (*row, "junk", "junk", "junk")
        for row in [*valid_rows, *enumerate(invalid_vectors, 1000)]
    ]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = whitening.whitened_embeddings(spark, str(tmp_path))
    assert actual.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    actual = (
        actual.fillna({"vec_id": 0})
        .toPandas()
        .sort_values(["vec_id", "deviation", "component"])
    )

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    deviations = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    order = np.lexsort((deviations, np.arange(300) % 290))
    eigvals, eigvecs = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigvecs / np.sqrt(eigvals))[order, :-9:-1]
    whitened = actual.whitened.to_numpy().reshape(300, 8)
    assert np.allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, rtol=0, atol=1e-9
    )
    assert actual.deviation.tolist() == deviations[order].repeat(8).tolist()
    assert actual.component.tolist() == [*range(1, 9)] * 300 and set(actual.n) == {300}
    assert np.allclose(
        actual.explained[:8], eigvals[:-9:-1] / eigvals.sum(), rtol=1e-12
    )
    assert (
        actual.identity_error.nunique() == 1
        and 0 <= actual.identity_error.iloc[0] < 1e-10
    )


def test_fitted_model_whitens_new_rows_and_detects_drift(spark):
    def make_embeddings_df(vectors: list):
        return spark.createDataFrame(
            [(1, vector, "a", "b", "c") for vector in vectors], EMBEDDINGS_SCHEMA
        )

    model = whitening.fit_whitening(make_embeddings_df([[1.0, 5.0], [3.0, 5.0]]))
    assert model.explained == pytest.approx([1.0]) and model.mean.tolist() == [2, 5]
    drifted_df = make_embeddings_df(
        [[0.0, 9.0], None, [4.0, 1.0], [1.0], [None, 1.0]]
    ).coalesce(1)
    rows = model.transform(drifted_df).collect()
    assert [row.whitened and round(row.whitened[0], 9) for row in rows] == [
        -2,
        None,
        2,
        None,
        None,
    ]
    assert {row.x for row in rows} == {"a"} and model.identity_error(
        drifted_df
    ) == pytest.approx(3)
    assert model.identity_error(make_embeddings_df([None])) is None


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.5, 0.25]] * 3], ids=["no", "null", "equal"]
)
def test_rows_without_variance_have_no_components(spark, vectors):
    df = spark.createDataFrame(
        [(1, vector, "", "", "") for vector in vectors], EMBEDDINGS_SCHEMA
    )
    assert whitening.whitening_report(df).collect() == []
