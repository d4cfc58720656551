"""Test base PII spans against reference regexes, and classifier spans on synthetic examples.

All addresses, numbers, names and credentials in this file are fictitious.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from aislerank.llm import privacy
from tests.llm.corpus import make_documents_df, make_random_text

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

PII_EXAMPLES = [
    ("email", "Write to ", "jo.doe [at] example [dot] org", " today."),
    ("card", "My card number is ", "3782 822463 10005", "."),
    ("phone", "Call me on ", "(212) 555-0147", " later."),
    ("ssn", "SSN: ", "219-09-9999", " on file."),
    ("secret", 'then password = "', "c0ffee12ab34cd56ef", '" works'),
    ("name", "as told by Dr. ", "Maria Exampleton", " last week."),
]
NON_PII_EXAMPLES = [
    "See version 10.2.300.4 of the manual.",
    "Your order 1234567890123456 has shipped.",
    "Licensed under the Apache License, see New York.",
    "Was Was Was Was",
    "It ran on 2021-03-04 and 1111 1111 1111 1111 times.",
    "Note: everything is fine.",
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    base_pii_text = "mail lee@example.com from 203.0.113.7, card 4111 1111 1111 1111 tel +1 202 555 0100."
    sentences = [
        base_pii_text,
        *NON_PII_EXAMPLES,
        *["".join(case[1:]) for case in PII_EXAMPLES],
    ] * 20
    rows = [
        (n, f"{make_random_text(n, 20)}. {sentence}")
        for n, sentence in enumerate(sentences)
    ]
    return privacy.fit_span_classifier(make_documents_df(spark, rows))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "25",
        "0",
        "256",
        "1.2.3.4",
        "😀",
        "\n",
    ]
    parts += ["4111111111111111", "4111-1111-1111-1111", "5550147", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "0001.02.3.255",
        "9" * 10_000,
        "a." * 2_000 + "a@b" + ".c" * 20_000,
    ]
    texts.append("😀 10.0.0.1 x@example.org " * 5_000)
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = privacy.personal_data_report(spark, str(tmp_path)).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = find_reference_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in set(expected)
        ] == expected
        for kind in PII_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_weak_supervision_detects_pii_missed_by_base_patterns(spark, classifier):
    texts = ["".join(case[1:]) for case in PII_EXAMPLES] + NON_PII_EXAMPLES
    result = privacy.find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), classifier
    ).collect()
    spans = {
        r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.personal_spans]
        for r in result
    }
    assert [spans[n] for n in range(len(PII_EXAMPLES))] == [
        [(k, value)] for k, _, value, _ in PII_EXAMPLES
    ]
    assert [
        span for n in range(len(PII_EXAMPLES), len(texts)) for span in spans[n]
    ] == []


def test_inaccurate_labeler_gets_lower_reliability(spark, classifier):
    rows = [(n, f"see version 203.0.113.{n % 200}") for n in range(300)]
    noisy_classifier = privacy.fit_span_classifier(make_documents_df(spark, rows))
    assert (
        noisy_classifier.reliabilities["counter_cue"]
        < 0.55
        < 0.8
        < classifier.reliabilities["counter_cue"]
    )


def test_redaction_changes_only_pii_spans(spark, classifier):
    rows = [
        (1, "😀 to a.b@example.com\ufeff or +1 (202) 555-0100."),
        (1, "10.0.0.1@example.org"),
        (2, None),
        (None, ""),
        (3, make_random_text(3, 50)),
    ]
    df = make_documents_df(spark, rows, ("personal_spans", "kind", "start"))
    redacted = privacy.redact_personal_data(df, classifier).collect()
    assert [row.text for row in redacted] == [
        "😀 to [EMAIL]\ufeff or [PHONE].",
        "[EMAIL]",
        None,
        "",
        make_random_text(3, 50),
    ]
    assert {row.kind for row in redacted} == {"junk"}


def test_classifier_fitted_without_candidates_finds_only_base_spans(spark):
    classifier = privacy.fit_span_classifier(make_documents_df(spark, []))
    df = make_documents_df(
        spark, [(1, "x@example.org SSN: 219-09-9999")], ("personal_spans",)
    )
    (row,) = privacy.find_personal_data(df, classifier).collect()
    assert [span.kind for span in row.personal_spans] == ["email"]
    assert privacy.redact_personal_data(
        make_documents_df(spark, []), classifier
    ).isEmpty()


def test_reliabilities_match_reference_em_and_true_accuracies(spark):
    rng = np.random.default_rng(0)
    n = 20_000
    n_labelers = len(privacy.LABELERS)
    true_accuracies = np.linspace(0.7, 0.95, n_labelers)
    is_pii = rng.random(n) < 0.6
    is_correct = rng.random((n, n_labelers)) < true_accuracies
    has_vote = rng.random((n, n_labelers)) < 0.9
    votes = np.where(is_correct == is_pii[:, None], 1, -1) * has_vote
    is_base = is_pii & (rng.random(n) < 0.2)
    has_positive_vote = votes.max(axis=1) > 0

    expected = np.full(n_labelers, privacy.PRIOR_RIGHT / privacy.PRIOR_VOTES)
    prior = 0.5
    for _ in range(200):
        odds = prior / (1 - prior) * ((expected / (1 - expected)) ** votes).prod(axis=1)
        posterior = np.where(is_base, 1.0, has_positive_vote * odds / (1 + odds))
        n_correct = posterior @ (votes > 0) + (1 - posterior) @ (votes < 0)
        expected = (n_correct + privacy.PRIOR_RIGHT) / (
            has_vote.sum(axis=0) + privacy.PRIOR_VOTES
        )
        soft_labels = posterior[has_positive_vote & ~is_base]
        prior = (soft_labels.sum() + privacy.PRIOR_VOTES / 2) / (
            len(soft_labels) + privacy.PRIOR_VOTES
        )

    rows = [(privacy.KINDS[0], *row) for row in zip(is_base.tolist(), votes.tolist())]
    candidates_df = spark.createDataFrame(
        rows, "kind string, is_base boolean, votes array<int>"
    )
    vote_patterns_df = candidates_df.groupBy(candidates_df.columns).count().checkpoint()
    actual = list(privacy._estimate_reliabilities(vote_patterns_df)[0].values())
    assert actual == pytest.approx(expected.tolist(), abs=0.002)
    assert actual == pytest.approx(true_accuracies.tolist(), abs=0.02)
