"""Test the set properties of fingerprints, and passage deduplication on injected duplicates."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size

from aislerank.llm import overlap
from tests.llm.corpus import make_documents_df, make_random_text, get_shingles, words_of


def test_containment_detects_paragraph_in_source_document(spark):
    book = make_random_text(1, 100_000)
    paragraph = " ".join(book.split()[5_000:5_400])
    pairs = [
        (paragraph, book, 1.0),
        (book, paragraph, 0.004),
        (f"{paragraph} {make_random_text(2, 400)}", book, 0.5),
        (make_random_text(3, 400), book, 0.0),
        (paragraph.upper().replace(" ", "\n "), paragraph, 1.0),
        ("tiny", "tiny", 1.0),
        (None, "", 1.0),
        ("", book, 0.0),
    ]
    df = spark.createDataFrame(pairs, "part string, whole string, wanted double")
    estimate = overlap.containment(
        overlap.fingerprint(col("part")), overlap.fingerprint(col("whole"))
    )
    for expected, actual in df.select("wanted", estimate).collect():
        assert actual == pytest.approx(expected, rel=0.25 * (expected < 1))


def test_estimates_approximate_exact_containment_in_much_longer_text(spark):
    book = make_random_text(1, 20_000)
    words = book.split()
    book_shingles = get_shingles(book)
    pairs = []
    for n in range(60):
        part = " ".join(
            [*words[300 * n :][: 20 + 6 * n], make_random_text(100 + n, 380 - 6 * n)]
        )
        pairs.append(
            (
                part,
                book,
                len(get_shingles(part) & book_shingles) / len(get_shingles(part)),
            )
        )
    df = spark.createDataFrame(pairs, "part string, whole string, wanted double")
    part = overlap.fingerprint(col("part"))
    whole = overlap.fingerprint(col("whole"))
    result_df = df.select(
        "wanted", overlap.containment(part, whole), size(part["hashes"])
    )
    expected, estimates, n_hashes = np.array(result_df.collect()).T
    z_scores = (estimates - expected) / np.sqrt(expected * (1 - expected) / n_hashes)
    assert n_hashes.mean() == pytest.approx(396 / 4, rel=0.05)
    assert (
        abs(z_scores.mean()) < 0.35
        and 0.5 < z_scores.std() < 1.2
        and abs(z_scores).max() < 3.5
    )


def test_fingerprint_keeps_shingle_hashes_below_threshold(spark):
    texts = [make_random_text(1, 4_000), "a b c d e " * 50, "two words", None]
    df = make_documents_df(spark, [(None, text) for text in texts], ("fingerprint",))
    result_df = overlap.fingerprint_documents(df, 1 / 8).withColumn(
        "all", overlap.fingerprint(col("text"), 1)
    )
    for row, n_shingles in zip(result_df.collect(), [3_996, 5, 1, 0]):
        assert len(row["all"].hashes) == n_shingles
        assert row.fingerprint.hashes == [
            value for value in row["all"].hashes if value < 2**60
        ]
    assert overlap.fingerprint_documents(make_documents_df(spark, [])).isEmpty()


def test_merged_fingerprint_is_union_of_inputs(spark):
    corpus_df = make_documents_df(
        spark, [(n, make_random_text(n, 500)) for n in range(5)]
    )
    merged = overlap.merge_fingerprints(overlap.fingerprint_documents(corpus_df))
    rows = [
        (1, make_random_text(1, 500)),
        (1, make_random_text(2, 500)),
        (2, make_random_text(9, 500)),
        (3, None),
    ]
    queries_df = overlap.fingerprint_documents(make_documents_df(spark, rows))
    result = overlap.estimate_containment(queries_df, merged).collect()
    assert {row.doc_id: row.containment for row in result} == {1: 1.0, 2: 0.0, 3: None}


def test_insertion_changes_only_nearby_chunks():
    words = make_random_text(1, 2_000).split()
    texts = pa.array(
        [" ".join(words), " ".join([*words[:1_000], "new", *words[1_000:]])]
    )
    row_indices, starts, ends, digests = overlap.hash_chunk_runs(texts)
    changed = (row_indices == 0) & ~np.isin(digests, digests[row_indices == 1])
    assert (
        0 < changed.sum() < 20
        and starts[changed].min() > 940
        and ends[changed].max() < 1_060
    )
    assert (overlap.hash_chunk_runs(texts[1:])[3] == digests[row_indices == 1]).all()


def test_removes_long_duplicate_passages_from_later_documents(spark):
    rows, passages = [], {}
    for n in range(300):
        passage = make_random_text(10_000 + n, [51, 29, 200][n % 3])
        rows.append(
            (
                n,
                f"{make_random_text(n, n)} first{n} {passage} last{n} {make_random_text(1_000 + n, 40)}",
            )
        )
        reformatted = passage.replace(" ", "\n", 7)
        rows.append(
            (
                1_000 + n,
                f"{make_random_text(2_000 + n, 70)} é😀 {reformatted} end{n} {make_random_text(3_000 + n, n)}",
            )
        )
        passages[1_000 + n] = passage.split()
    texts = dict(rows)

    result = overlap.remove_repeated_passages(
        make_documents_df(spark, rows, ("digests", "owner"))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        original = texts[row.doc_id]
        passage = passages.get(row.doc_id, [])
        if len(passage) < 30:
            assert (row.text, row.removed_spans, row.n_removed_words) == (
                original,
                [],
                0,
            )
            continue
        ((start, end),) = row.removed_spans
        removed = words_of(original[start:end])
        assert row.text == original[:start] + original[end:] and row.owner == "junk"
        assert " ".join(removed) in " ".join(passage)
        assert row.n_removed_words == len(removed) >= max(30, len(passage) - 30)


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    rows, prefixes = [], {}
    for n in range(90):
        passage = make_random_text(10_000 + n, [51, 29, 200][n % 3])
        prefix = f"{make_random_text(n, n)} first {passage} between {make_random_text(1_000 + n, 40)} second "
        text = f"{prefix}{passage} third {passage} end"
        rows.append((n if n % 2 else None, text))
        prefixes[text] = prefix, len(passage.split())
    # Repeat one passage in a later document; the earliest document must still keep exactly one copy.
    rows.append((500, make_random_text(10_005, 200)))

    df = make_documents_df(spark, rows).withColumn("original", col("text"))
    result = overlap.remove_repeated_passages(df).collect()
    assert len(result) == len(rows)
    for row in result:
        prefix, n_words = prefixes.get(row.original, ("", 200))
        n_duplicates = 2 * (n_words > 50) if prefix else 1
        assert row.text.startswith(prefix) and len(row.removed_spans) == n_duplicates
        assert (
            n_duplicates * max(30, n_words - 30)
            <= row.n_removed_words
            <= n_duplicates * n_words
        )
        assert (
            len(words_of(row.text)) == len(words_of(row.original)) - row.n_removed_words
        )


def test_removed_words_are_within_brute_force_bounds(spark, tmp_path):
    rng = random.Random(0)
    passages = [make_random_text(n, 150).split() for n in range(12)]
    texts = []
    for n in range(80):
        parts = [
            rng.choice(passages)[rng.randrange(60) :][: rng.randrange(150)]
            for _ in range(3)
        ]
        texts.append(
            " ".join(f"own{n}x{i} {' '.join(part)}" for i, part in enumerate(parts))
        )
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = sorted(overlap.deduplicated_texts(spark, str(tmp_path)).collect())

    def find_repeats(length: int) -> list[list[int]]:
        """Return, per text, the word offsets of n-grams with an earlier non-overlapping occurrence."""
        seen, repeat_starts = set(), []
        for words in map(words_of, texts):
            ngrams = [
                tuple(words[i : i + length]) for i in range(len(words) - length + 1)
            ]
            first_offsets = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
            repeat_starts.append(
                [
                    i
                    for i, ngram in enumerate(ngrams)
                    if ngram in seen or first_offsets[ngram] + length <= i
                ]
            )
            seen.update(ngrams)
        return repeat_starts

    for row, text, allowed_starts, required_starts in zip(
        result, texts, find_repeats(30), find_repeats(51), strict=True
    ):
        spans = [
            (len(words_of(text[:a])), len(words_of(text[:b])))
            for a, b in row.removed_spans
        ]
        removed = {pos for span in spans for pos in range(*span)}
        assert removed <= {start + k for start in allowed_starts for k in range(30)}
        assert all(
            len(removed & {*range(start, start + 51)}) >= 30
            for start in required_starts
        )
        assert words_of(row.text) == [
            w for i, w in enumerate(words_of(text)) if i not in removed
        ]
    assert sum(map(bool, find_repeats(51))) > 40


def test_passage_removal_handles_exact_duplicates_and_edge_cases(spark):
    text = make_random_text(1, 83)
    long_text = make_random_text(2, 300_000)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, text),
        (9, make_random_text(3, 60)),
        (1, None),
        (2, ""),
    ]
    rows += [(10, "字" * 20_000), (11, "字" * 20_000)]
    rows += [(3, "again " * 500), (6, long_text), (7, f"{long_text}\n")]
    result = overlap.remove_repeated_passages(
        make_documents_df(spark, rows, ("removed_spans",))
    ).collect()
    rows[3], rows[-3], rows[-1] = (9, ""), (3, "again " * 30), (7, "")
    assert sorted([(row.doc_id, row.text) for row in result], key=str) == sorted(
        rows, key=str
    )
    assert overlap.remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
