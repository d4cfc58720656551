"""Test the exact similarity join against brute force, and that prefix filtering misses no pairs."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aislerank.functions.hashing import splitmix64_hash
from aislerank.llm import similarity_join
from tests.llm.corpus import (
    brute_force_duplicate_groups,
    make_edge_case_rows,
    make_documents_df,
    make_random_text,
)


def make_signature_tile(sets: list[set[int]], percent: int) -> pa.Table:
    counts, rows = Counter(itertools.chain(*sets)), []
    for node, token_set in enumerate(sets):
        shared = np.array([token for token in token_set if counts[token] > 1], np.int64)
        tokens = splitmix64_hash(shared, 1).view(np.int64)
        doc_freqs = np.array([counts[t] for t in shared])
        order = np.lexsort((tokens, doc_freqs))
        signature_fields = similarity_join.compute_prefix_signatures(
            tokens[order], doc_freqs[order], len(token_set), percent
        )
        rows.append((node, len(token_set), tokens, *signature_fields))
    column_names = ["root", "size", "tokens", "signatures", "reaches"]
    return pa.table(list(map(list, zip(*rows))), column_names)


@pytest.mark.parametrize(
    "limits", [(10**6, 10**6), (1, 10**6), (1, 1), (3, 8)], ids=str
)
@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_always_share_signature_within_size_bound(
    monkeypatch, limits, percent
):
    monkeypatch.setattr(similarity_join, "CLASS_LIMITS", limits)
    rng, n_similar = random.Random(percent), 0
    for size in [*range(1, 42), 63, 64, 70, 130, 300]:
        universe = range(size + size // 4 + 1)
        sets = [
            set(rng.sample(universe, rng.randint(1 + size // 2, size + 1)))
            for _ in range(8)
        ]
        sets += [
            set(range(n)) for n in (size, size, -(-percent * size // 100), size + 1)
        ]
        rows = make_signature_tile(sets, percent).to_pylist()
        for (a, row_a), (b, row_b) in itertools.combinations(zip(sets, rows), 2):
            if 100 * len(a & b) >= percent * len(a | b):
                n_similar += 1
                signatures_a, signatures_b = (
                    {
                        s
                        for s, max_size in zip(row["signatures"], row["reaches"])
                        if max_size >= len(other_set)
                    }
                    for row, other_set in [(row_a, b), (row_b, a)]
                )
                assert signatures_a & signatures_b
    assert n_similar > 45


def test_token_combinations_yield_far_fewer_candidate_pairs_than_single_tokens(
    monkeypatch,
):
    sets = [set(random.Random(seed).sample(range(2_000), 100)) for seed in range(300)]

    def count_candidate_pairs(limits: tuple[int, int]) -> int:
        monkeypatch.setattr(similarity_join, "CLASS_LIMITS", limits)
        bucket_sizes = Counter(
            itertools.chain(*make_signature_tile(sets, 80)["signatures"].to_pylist())
        )
        return sum(n * (n - 1) for n in bucket_sizes.values())

    singles, pairs, triples = map(
        count_candidate_pairs, [(10**6, 10**6), (1, 10**6), (1, 1)]
    )
    assert singles > 5 * pairs > 25 * triples


@pytest.mark.parametrize(
    "n_own, n_links", [(5, 599), (21, 0)], ids=["alike", "templated"]
)
def test_templated_pages_need_at_most_one_comparison_each(monkeypatch, n_own, n_links):
    sets = [{*range(100), *range(1000 * n, 1000 * n + n_own)} for n in range(1, 601)]
    comparisons = []
    count_shared = similarity_join._count_shared

    def count_shared_spy(*args):
        comparisons.extend(intersection_sizes := count_shared(*args))
        return intersection_sizes

    monkeypatch.setattr(similarity_join, "_count_shared", count_shared_spy)
    assert (
        len(similarity_join.find_tile_edges(make_signature_tile(sets, 80), 80))
        == n_links
        == len(comparisons)
    )


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["production", "small blocks and classes"]
)
def test_groups_match_brute_force(spark, tmp_path, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(similarity_join, "BLOCK_WEIGHT", 5_000)
        monkeypatch.setattr(similarity_join, "CLASS_LIMITS", (3, 40))
        monkeypatch.setattr(similarity_join, "MIN_BUCKETS", 4)
    # Similarity to the first document is exactly at the threshold for the second, and just below
    # it for the third.
    words = make_random_text(200, 104).split()
    boundary_docs = [words, words[:84], words[21:]]
    rows = [*make_edge_case_rows(), *enumerate(map(" ".join, boundary_docs), 10_000)]
    df = make_documents_df(spark, rows, ("digest", "node", "size", "component_id"))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    result = similarity_join.similar_document_groups(spark, str(tmp_path)).collect()
    expected = [row[:3] for row in brute_force_duplicate_groups(rows, 80)]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)
    assert [row[2] for row in expected[-3:]] == [10_000, 10_000, 10_002]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_produces_no_matches(spark, rows):
    result = similarity_join.cluster_similar_documents(
        make_documents_df(spark, rows)
    ).collect()
    assert sorted(result) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
