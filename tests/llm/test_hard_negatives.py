"""Test hard negative mining against brute force, plus heap ordering and early termination."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from aislerank.llm import hard_negatives

VECTORS_SCHEMA = (
    "vec_id long, label string, vector array<long>, row string, score string"
)


def brute_force_hard_negatives(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    triplets = []
    for i, (anchor_id, label, vector) in enumerate(rows):
        if anchor_id % anchor_stride:
            continue
        ranked = sorted(
            (-math.sumprod(vector, other_vector), vec_id, other_label)
            for vec_id, other_label, other_vector in rows[:i] + rows[i + 1 :]
        )
        for negated_pos_score, positive_id, _ in [
            row for row in ranked if row[2] == label
        ][:5]:
            candidates = [
                r
                for r in ranked
                if r[2] != label
                and 80 * negated_pos_score >= 100 * r[0] >= 100 * negated_pos_score
            ]
            for rank, (negated_score, negative_id, _) in enumerate(candidates[:5], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        -negated_pos_score,
                        -negated_score,
                    )
                )
    return sorted(triplets)


def test_heap_yields_each_cell_once_in_descending_bound_order():
    first = [9.0, 4.0, 4.0, -1.0]
    second = [2.0, 1.5, -7.0]
    bounds, *cells = zip(*hard_negatives.cells_by_bound(first, second))
    assert list(bounds) == sorted(
        map(sum, itertools.product(first, second)), reverse=True
    )
    assert sorted(zip(*cells)) == list(itertools.product(range(4), range(3)))


@pytest.mark.parametrize(
    "scale, length", [(1, 5), (40_000_001, 4), (1, 1)], ids=["ties", "huge", "1"]
)
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale, length):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 25)
    monkeypatch.setattr(hard_negatives, "SCORES_PER_STEP", 200)
    # A third of the rows share the same vector. One anchor is the zero vector, one has no
    # positives, and one has only a positive that scores below zero.
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, size=(400, length)) * scale + rng.integers(
        2, size=(400, 1)
    )
    vectors[::3], vectors[10] = vectors[0], 0
    rows = [
        (n - 50, "abc"[rng.integers(3)], vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    rows += [
        (1000, "alone", [1] * length),
        (1010, "pair", [2] * length),
        (1011, "pair", [-1] * length),
    ]
    rows += [rows[20], (rows[30][0], "a", [3] * length)]
    invalid_rows = [
        (2000, None, [1] * length),
        (None, "a", [1] * length),
        (2010, "a", None),
    ]
    invalid_rows += [
        (2020, "a", [None] * length),
        (2030, "a", []),
        (2040, "a", [1] * 9),
    ]
    invalid_rows += [(2050, "a", [2**62] * length)]
    df = spark.createDataFrame(
        [(*row, "junk", "junk") for row in rows + invalid_rows], VECTORS_SCHEMA
    )
    result_df = hard_negatives.mine_hard_negatives(
        df, col("vec_id") % 10 == 0, n_codewords=6
    )
    expected = brute_force_hard_negatives(rows, 10)
    assert sorted(map(tuple, result_df.collect())) == expected and len(expected) > 500


def test_mining_job_matches_brute_force_on_quantised_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (700, 16)).astype("f4")
    labels = rng.integers(10, size=700).tolist()
    rows = [*zip(range(700), vectors.tolist(), labels)]
    rows += [
        (700, [math.nan] * 16, 1),
        (800, [math.inf] * 16, 1),
        (1400, [0.5] * 16, None),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = hard_negatives.mined_negatives(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3
    quantised = [
        (
            vec_id,
            (label + (vec_id % 7 == 0)) % 10,
            [math.floor(256 * x) for x in vector],
        )
        for vec_id, vector, label in rows[:700]
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force_hard_negatives(
        quantised, 100
    )


def test_search_prunes_most_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids[np.arange(3000) % 12] + rng.normal(0, 10, (3000, 32))).astype(
        int
    )
    table = pa.table(
        {
            "vec_id": np.arange(3000),
            "label": np.zeros(3000, int),
            "vector": list(vectors),
        }
    )
    index = hard_negatives.build_index(spark.createDataFrame(table), n_codewords=32)
    shard = index.rows.toArrow().sort_by("vec_id")
    anchors = shard[:40].append_column(
        "windows", [[[{"low": -(2**60), "high": 2**60}]] * 40]
    )
    search = hard_negatives._ShardSearch(anchors, shard, 5, same_label=True)
    search.run(index.codebooks)

    scores = vectors[:40] @ vectors.T
    np.fill_diagonal(scores, 0)
    assert (search.scores == -np.sort(-scores, axis=1)[:, :5]).all()
    assert search.n_scored < scores.size / 4


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty_df, lit(True)).collect() == []
