"""Test URL rules, host reputation against dense matrices, and quality filters against plain Python."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from aislerank.llm import filtering
from aislerank.llm.filtering import UrlRule
from tests.llm.corpus import make_documents_df, make_random_text, words_of

PAGES_SCHEMA = (
    "page_id long, url string, html string, salt string, verdict string, trust string"
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "junk", "junk", "junk") for row in rows], PAGES_SCHEMA
    )


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/?u=http://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "x://É.org/fr/\nmore": ("É.org", "/fr/\nmore", "org/fr/", "allow"),
        "http://a.internet/": ("a.internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://b.net?q=/": ("b.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in cases] * 2
    result = filtering.classify_pages(make_pages_df(spark, rows)).collect()
    assert len(result) == len(rows) and {row.salt for row in result} == {"junk"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == cases
    assert filtering.classify_pages(make_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "links_per_piece", [10_000, 4], ids=["whole lists", "hubs in pieces"]
)
def test_reputation_matches_forward_and_reverse_personalised_pagerank(
    spark, monkeypatch, links_per_piece
):
    monkeypatch.setattr(filtering, "LINKS_PER_PIECE", links_per_piece)
    rng, n, n_rounds = np.random.default_rng(0), 30, 4
    adjacency = (rng.random((n, n)) < 0.1) & ~np.eye(n, dtype=bool)
    adjacency[1:, 0] = True
    trust, distrust = rng.random((2, n)) * (rng.random((2, n)) < 0.2)
    links_df = spark.createDataFrame(
        np.argwhere(adjacency).astype(str).tolist(), "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        list(zip(map(str, range(n)), trust.tolist(), distrust.tolist())),
        ["host", "trust", "distrust"],
    )
    scores = filtering.propagate_reputation(
        links_df, seeds_df, n_rounds=n_rounds
    ).toPandas()
    scores = scores.set_index(scores.host.astype(int)).reindex(range(n)).fillna(0.0)
    for name, seed, edges in [
        ("trust", trust, adjacency),
        ("distrust", distrust, adjacency.T),
    ]:
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = sum(
            seed @ np.linalg.matrix_power(transition, k) for k in range(n_rounds + 1)
        )
        assert scores[name].tolist() == pytest.approx(expected.tolist())


def test_reputation_converges_on_cycle_and_reaches_distant_hosts(spark):
    n = 24
    cycle_edges = [(str(host), str((host + 1) % n)) for host in range(n)]
    links_df = spark.createDataFrame(cycle_edges, "source string, target string")
    seeds_df = spark.createDataFrame([("0", 1.0, 0.0)], ["host", "trust", "distrust"])
    scores = {
        row.host: row.trust
        for row in filtering.propagate_reputation(links_df, seeds_df).collect()
    }
    expected = {str(host): 0.85**host / (1 - 0.85**n) for host in range(n)}
    assert scores == pytest.approx(expected, abs=1e-6)


def test_propagation_does_not_shuffle_adjacency_lists(spark):
    links_df = spark.range(20_000).selectExpr(
        "string(id % 5000) source", "string(id) target"
    )
    frontier_df = spark.createDataFrame(
        [("trust", "1", 1.0)], "kind string, host string, score double"
    )
    adjacency_df, hubs_df = filtering._build_adjacency_lists(links_df)
    propagated_df = filtering._propagate_scores(frontier_df, adjacency_df, hubs_df, 0.8)
    assert [row.score for row in propagated_df.collect()] == [0.2] * 4
    plan = propagated_df._jdf.queryExecution().executedPlan().toString()
    join_plan = next(
        part
        for part in plan.split("SortMergeJoin")[1:]
        if "TableCacheQueryStage" in part
    )
    lines_above_cache = join_plan[
        : join_plan.index("TableCacheQueryStage")
    ].splitlines()[-4:]
    assert not any(
        "Exchange" in line and ":" not in line[:30] for line in lines_above_cache
    )
    adjacency_df.unpersist()


def test_url_job_handles_very_long_urls_and_pages(spark, tmp_path):
    html = "<p>filler</p>" * 200_000 + '<a href="//spam.net/">'
    rows = [(1, "http://spam.net/" + "x" * 10**6, None), (2, "http://farm.test/", html)]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    first, second = sorted(filtering.url_verdicts(spark, str(tmp_path)).collect())
    assert (len(first.path), first.rule, first.verdict) == (10**6 + 1, "net/", "block")
    assert (second.rule, second.verdict, second.distrust) == (None, "block", 0.85)


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_host(spark):
    rows = [
        (1, "http://spam.test/", None),
        (2, "http://scam.test/", ""),
        (
            3,
            "http://farm.test/",
            '<a class="x" HREF="https://SPAM.test/a">x</a><a href="/own">',
        ),
        (4, "http://good.test/", "<a href=//news.test>"),
        (5, "http://news.test/", "<a href='http://scam.test'>"),
        (6, "http://alone.test/", '<img src="http://spam.test/">'),
    ]
    rules = (
        UrlRule("block", "spam.test"),
        UrlRule("block", "scam.test"),
        UrlRule("allow", "good.test"),
    )
    result = filtering.classify_pages(make_pages_df(spark, rows), rules).collect()
    assert {row.page_id for row in result if row.verdict == "block"} == {1, 2, 3}


def compute_reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    starts = [
        i for i in range(len(words) - 2) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    repeated = {start + k for start in starts for k in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_base_counts_match_reference(spark):
    rng = random.Random(2)
    parts = ["a", "b", "#é", "😀", " ", " ", "\n", "\r", "\x0b", "\xa0", "\x1c", "<"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(200)]
    texts += [None, "", "a a a a", make_random_text(0, 300_000)]
    df = make_documents_df(
        spark, [(None, text) for text in texts], ("kept", "reason", "n_words")
    )
    result = filtering.apply_quality_filters(df).collect()
    assert len(result) == len(texts)
    for row in result:
        counts = compute_reference_counts(row.text)
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert row.kept is not None and not (row.kept and row.base_failed)
    assert filtering.apply_quality_filters(make_documents_df(spark, [])).isEmpty()


def test_fitted_bands_reject_padding_and_are_robust_to_near_duplicates(spark):
    rng = random.Random(4)
    clean = [make_random_text(n, round(2 ** rng.uniform(7, 12))) for n in range(900)]
    padded = [
        make_random_text(n, 500).replace(" ", "$$$ ") for n in range(1_000, 1_020)
    ]
    # A third of the rows are near-duplicates of one text that compresses worse than prose.
    high_entropy_text = base64.encodebytes(
        rng.randbytes(2_000)
    ).decode() + make_random_text(2_000, 200)
    duplicates = [f"{high_entropy_text} {n}" for n in range(450)]
    texts = [*clean, *padded, *duplicates, None, ""]
    df = make_documents_df(
        spark, list(enumerate(texts)), ("number", "ratio", "text_hash")
    )

    def get_accepted_texts(bands: tuple) -> set:
        return {
            row.text
            for row in filtering.apply_quality_filters(df, bands).collect()
            if row.kept
        }

    assert get_accepted_texts(filtering.COMPRESSION_BANDS) >= {*clean, *padded}
    assert get_accepted_texts(filtering.fit_compression_bands(df)) - set(
        duplicates
    ) == set(clean)
    fallback_bands = filtering.fit_compression_bands(make_documents_df(spark, []))
    assert set(filtering.COMPRESSION_BANDS) <= set(fallback_bands)


@pytest.mark.parametrize(
    "clean_lengths",
    [
        [*[round(2 ** (7 + n / 120)) for n in range(600)], 30_000, 300_000],
        [4_000 + 50 * n for n in range(8)],
        [200 * 2**n for n in range(8)],
    ],
    ids=[
        "alone in its class",
        "small corpus of one length",
        "small corpus of many lengths",
    ],
)
def test_rejects_long_padded_text_in_sparse_length_bucket(spark, clean_lengths):
    clean = [
        make_random_text(seed, n_words) for seed, n_words in enumerate(clean_lengths)
    ]
    # Synthetic padding.
    padded = make_random_text(1_000, 8_000).replace(" ", "$$$ ")
    df = make_documents_df(spark, list(enumerate([*clean, padded])))
    result = filtering.apply_quality_filters(
        df, filtering.fit_compression_bands(df)
    ).collect()
    assert {row.doc_id: row.reason for row in result if not row.kept} == {
        len(clean): "repetitive"
    }


def test_compression_filter_rejects_texts_that_pass_word_count_filters(spark):
    noise = base64.encodebytes(random.Random(0).randbytes(6_000)).decode()
    log = "".join(f"{n} ----------------------------------------\n" for n in range(300))
    reasons = {
        **{make_random_text(n, n): None for n in (60, 300, 3_000, 30_000)},
        noise: "incompressible",
        log: "repetitive",
        f"{make_random_text(1, 2_000)} {log}": "patchy",
        make_random_text(2, 49): "base",
    }
    result = filtering.apply_quality_filters(
        make_documents_df(spark, list(enumerate(reasons)))
    ).collect()
    assert [row.reason for row in result] == list(reasons.values())
    assert all(row.kept == (row.reason is None) for row in result)


def test_leading_and_trailing_noise_score_equally(spark):
    # Synthetic noise.
    noise = base64.b64encode(random.Random(0).randbytes(750)).decode()
    clean = make_random_text(1, 400)[:1_040]
    texts = [noise + clean, clean + noise, noise + noise[::-1], clean, noise]
    result = filtering.apply_quality_filters(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert [row.reason for row in result[:2]] == ["patchy", "patchy"]
    assert [row.odd_chunk_share for row in result] == [
        1_024 / 2_040,
        1_024 / 2_040,
        1,
        0,
        0,
    ]


def test_quality_job_matches_reference(spark, tmp_path):
    rng = random.Random(5)
    noise = [
        " ".join(base64.b85encode(rng.randbytes(12)).decode() for _ in range(n))
        for n in (400, 150)
    ]
    texts = [make_random_text(n, 60 + 9 * n) for n in range(120)] + [
        None,
        "short",
        noise[0],
    ]
    texts += [
        f"{make_random_text(200, 700)} {noise[1]}",
        " ".join(f"{'-' * 30}{n}" for n in range(300)),
    ]
    df = make_documents_df(spark, list(enumerate(texts)))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    lengths, *limits = np.array(filtering.fit_compression_bands(df)).T

    def compute_ratio(data: bytes) -> float:
        return len(
            zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
        ) / len(data)

    def check_compression(data: bytes) -> str | None:
        low, high = (
            np.interp(np.log(len(data)), np.log(lengths), bounds) for bounds in limits
        )
        return (
            "repetitive"
            if compute_ratio(data) < low
            else "incompressible" if compute_ratio(data) > high else None
        )

    def get_rejection_reason(text: str | None) -> str | None:
        n_words, *_, n_repeated = compute_reference_counts(text)
        if n_words < 50 or 2 * n_repeated > n_words:
            return "base"
        data = text.encode()
        starts = {
            min(pos, len(data) - 1024)
            for pos in range(0, len(data), 1024)
            if len(data) >= 1024
        }
        outlier_offsets = {
            pos + k
            for pos in starts
            if check_compression(data[pos : pos + 1024])
            for k in range(1024)
        }
        return check_compression(data) or (
            "patchy" if len(outlier_offsets) > 0.3 * len(data) else None
        )

    result = sorted(filtering.quality_verdicts(spark, str(tmp_path)).collect())
    assert [(row.reason, row.kept) for row in result] == [
        (get_rejection_reason(t), not get_rejection_reason(t)) for t in texts
    ]
    assert {row.reason for row in result} >= {
        None,
        "base",
        "repetitive",
        "incompressible",
    }
    assert [row.compression_ratio for row in result] == [
        t and compute_ratio(t.encode()) for t in texts
    ]
