"""Test near-duplicate groups against brute force, and the statistical properties of sketches."""

import numpy as np
import pytest

from aislerank.llm import near_duplicates, similarity_join
from tests.llm.corpus import (
    brute_force_duplicate_groups,
    make_edge_case_rows,
    make_documents_df,
    make_random_text,
)


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["production", "small buckets and blocks"]
)
def test_groups_match_brute_force(spark, tmp_path, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(near_duplicates, "MAX_ESTIMATED_BUCKET", 5)
        monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_CANDIDATES", 0)
        monkeypatch.setattr(similarity_join, "BLOCK_WEIGHT", 20_000)
    rows = make_edge_case_rows()
    df = make_documents_df(spark, rows, ("digest", "node", "kept", "scope"))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    result = near_duplicates.near_duplicate_groups(spark, str(tmp_path)).collect()
    assert sorted([row[:4] for row in result], key=str) == sorted(
        brute_force_duplicate_groups(rows, 75), key=str
    )


def test_distinguishes_templated_pages_at_linear_cost(spark, monkeypatch):
    tile_row_counts = []
    link_tiles = similarity_join._link_tiles

    def link_tiles_spy(tiles_df, signatures_df, percent):
        tile_row_counts.append(tiles_df.count())
        return link_tiles(tiles_df, signatures_df, percent)

    monkeypatch.setattr(similarity_join, "_link_tiles", link_tiles_spy)
    monkeypatch.setattr(similarity_join, "BLOCK_WEIGHT", 50_000)
    monkeypatch.setattr(near_duplicates, "MAX_ESTIMATED_BUCKET", 100)
    # Every pair has a Jaccard similarity of 0.70, except for one true near-duplicate.
    rows = [
        (n, f"{make_random_text(0, 144)} page{n} {make_random_text(1 + n, 29)}")
        for n in range(1_500)
    ]
    rows.append((9_000, f"{rows[7][1]} more"))
    result = near_duplicates.find_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert [(row.doc_id, row.component_id) for row in result if not row.kept] == [
        (9_000, 7)
    ]
    assert len(rows) <= sum(tile_row_counts) < 1.1 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sketches_are_mergeable_and_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(
        2**64, size=(200, 1_000), dtype=np.uint64
    )
    for union_size, n_shared in [(8, 6), (1_000, 750), (1_000, 200)]:
        left_size = n_shared + (union_size - n_shared) // 4
        left_sketches = near_duplicates.compute_set_sketches(
            list(elements[:, :left_size])
        )
        right_sets = np.hstack(
            [elements[:, :n_shared], elements[:, left_size:union_size]]
        )
        right_sketches = near_duplicates.compute_set_sketches(list(right_sets))
        assert (
            np.maximum(left_sketches, right_sketches)
            == near_duplicates.compute_set_sketches(list(elements[:, :union_size]))
        ).all()
        estimates = np.concatenate(
            [
                near_duplicates.estimate_similarity(
                    a, left_size, b[None], np.array([right_sets.shape[1]])
                )
                for a, b in zip(left_sketches, right_sketches)
            ]
        )
        assert estimates.mean() == pytest.approx(n_shared / union_size, abs=0.01)
        assert estimates.std() < 0.035
