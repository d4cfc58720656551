"""Test toxicity scoring on synthetic texts: held-out accuracy, likelihoods and score invariance."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from aislerank.llm import toxicity
from tests.llm.corpus import make_documents_df, make_random_text

# Placeholder insults invented for these tests.
INSULTS = ["grumblehead", "snortwit", "blatherer"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = make_random_text(doc_id, 80).split()
    if doc_id % 4 == 0:
        words[rng.randrange(40)] = f"{rng.choice(INSULTS).title()}!"
        words[40 + rng.randrange(40)] = f"you {rng.choice(INSULTS)}"
    return " ".join(words)


TEXTS = {doc_id: make_synthetic_text(doc_id) for doc_id in range(600)}
TRAIN_DOC_IDS = [
    doc_id for doc_id in TEXTS if zlib.crc32(str(doc_id).encode()) % 3 != 1
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in TRAIN_DOC_IDS]
    labels += [(None, 1), (TRAIN_DOC_IDS[1], None), *labels[:5]]
    corpus = make_documents_df(spark, list(TEXTS.items()), ("toxic", "fold", "cell"))
    return toxicity.fit_toxicity(corpus, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_predicts_held_out_labels_without_leakage(spark, model, tmp_path):
    flipped_holdout_labels = [
        (n, int((n % 4 == 0) == (n in TRAIN_DOC_IDS))) for n in TEXTS
    ]
    spark.createDataFrame(flipped_holdout_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus = make_documents_df(spark, list(TEXTS.items()))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    scored = toxicity.toxicity_scores(spark, str(tmp_path)).toPandas()
    scored = scored.set_index("doc_id").sort_index()

    assert scored.index[~scored.held_out].tolist() == TRAIN_DOC_IDS
    held_out = scored[scored.held_out]
    assert (held_out.predicted == (held_out.index % 4 == 0)).mean() >= 0.98
    assert scored.predicted.equals((scored.score >= 0.7).astype("int32"))
    assert scored.score.tolist() == pytest.approx(
        [row.score for row in model.score(corpus).collect()]
    )


def test_log_likelihood_ratio_matches_reference_bigram_models(spark, model):
    def extract_bigrams(text: str) -> set[tuple]:
        words = text.lower().replace("!", "").split()
        return set(zip(["<s>", *words], words))

    bigram_counts = [
        Counter(
            b
            for n in TRAIN_DOC_IDS
            if (n % 4 == 0) == c
            for b in extract_bigrams(TEXTS[n])
        )
        for c in (0, 1)
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    scales = [len(counts) / min(map(len, bigram_counts)) for counts in bigram_counts]

    def apply_discount(counts: list[Counter], c: int, key, discount: float) -> float:
        other_class_discount = (
            toxicity.EXCESS_FACTOR * counts[1 - c][key] / scales[1 - c]
        )
        return max(counts[c][key] - (discount + other_class_discount) * scales[c], 0)

    sizes = [len(counts) + 0.5 for counts in bigram_counts]
    backoff_mass = [
        sizes[c]
        - sum(
            apply_discount(continuation_counts, c, w, 2.5)
            for w in continuation_counts[c]
        )
        for c in (0, 1)
    ]

    def bigram_prob(c: int, previous: str, word: str) -> float:
        shared = sum(
            (
                continuation_counts[k][word]
                - apply_discount(continuation_counts, k, word, 2.5)
            )
            / scales[k]
            for k in (0, 1)
        )
        shared = (shared or 1) / sum(backoff_mass[k] / scales[k] for k in (0, 1))
        unigram_prob = (
            apply_discount(continuation_counts, c, word, 2.5) + backoff_mass[c] * shared
        ) / sizes[c]
        successors = {
            key: n for key, n in bigram_counts[c].items() if key[0] == previous
        }
        discounted = {
            key: toxicity.KEPT_BIGRAM_SHARE * apply_discount(bigram_counts, c, key, 8.0)
            for key in successors
        }
        total = sum(successors.values()) + 0.5
        return (
            discounted.get((previous, word), 0)
            + (total - sum(discounted.values())) * unigram_prob
        ) / total

    baseline = math.log(backoff_mass[1] / sizes[1] / (backoff_mass[0] / sizes[0]))
    texts = [TEXTS[0], TEXTS[1], "you snortwit you unheard of"]
    for row in model.score(make_documents_df(spark, list(enumerate(texts)))).collect():
        terms = [
            math.log(bigram_prob(1, *b) / bigram_prob(0, *b)) - baseline
            for b in extract_bigrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(terms) / (len(terms) + toxicity.LENGTH_PRIOR)
        )


def test_scoring_handles_edge_cases_and_multiple_passes(spark, model, monkeypatch):
    long_text = make_random_text(1, 200_000)
    rows = [
        (1, None),
        (None, ""),
        (1, " ?! "),
        (2, TEXTS[0]),
        (2, TEXTS[0]),
        (3, long_text),
    ]
    rows.append((4, f"{long_text} you {INSULTS[0]}"))
    df = make_documents_df(spark, rows, ("score", "log_ratio", "model"))
    scored = model.score(df).collect()
    assert [row.predicted for row in scored[:6]] == [0, 0, 0, 1, 1, 0]
    assert scored[6].score > scored[5].score and all(
        0 <= row.score <= 1 for row in scored
    )

    monkeypatch.setattr(
        toxicity, "WEIGHTS_PER_PASS", math.ceil(model.weights.count() / 3)
    )
    multi_pass_scores = [row.score for row in model.score(df).collect()]
    assert multi_pass_scores == pytest.approx([row.score for row in scored])
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(20)]], ids=["none", "one class"]
)
def test_scores_are_neutral_when_a_class_is_missing(spark, labels):
    corpus = make_documents_df(spark, list(TEXTS.items())[:20])
    degenerate_model = toxicity.fit_toxicity(
        corpus, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert degenerate_model.score(corpus).where(col("score") != 0.5).isEmpty()
