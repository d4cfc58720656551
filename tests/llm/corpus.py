"""Test helpers for generating synthetic text and small document DataFrames."""

import itertools
import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba be bi da de do fa fi ga go ka ke ki la le lo ma me mi na no pa pe ra ri sa se ta to"
).split()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words, so texts with different seeds are unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with dummy `extra_columns` for testing name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *[f"`{name}` string" for name in extra_columns]]
    )
    return spark.createDataFrame(
        [(*row, *["junk"] * len(extra_columns)) for row in rows], schema
    )


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_duplicate_groups(
    rows: list[tuple], min_jaccard_pct: int
) -> list[tuple]:
    """Compare all pairs and return (ID, shingle count, smallest ID in group, is kept) per row."""
    shingles = [get_shingles(text) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        if shingles[i] and 100 * len(
            shingles[i] & shingles[j]
        ) >= min_jaccard_pct * len(shingles[i] | shingles[j]):
            merged = groups[i] | groups[j]
            for idx in merged:
                groups[idx] = merged
    min_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(row_shingles), min_id, row[0] == min_id)
        for row, row_shingles, min_id in zip(rows, shingles, min_ids)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    # Groups on both sides of the threshold, a transitive chain with dissimilar ends, and a large group.
    texts = [
        apply_random_edits(make_random_text(group_id, 150), n, 50 * group_id + n)
        for group_id in range(12)
        for n in range(9)
    ]
    chain_words = make_random_text(100, 700).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 590, 12)]
    texts += [
        apply_random_edits(make_random_text(101, 100), 1 + n % 3, 1000 + n)
        for n in range(150)
    ]
    words = make_random_text(102, 74).split()
    texts += [
        " ".join(words),
        " ".join(words[:57]),
        " ".join(words[18:]),
        " ".join(words[:56]).upper(),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb ",
        "b a",
        "é",
        "É",
        "x x x x x",
        "x " * 9,
    ]
    texts += [
        make_random_text(103, 60_000),
        apply_random_edits(make_random_text(103, 60_000), 300, 1),
    ] + [make_random_text(104, 40)] * 30
    random.Random(0).shuffle(texts)
    duplicate_or_null_id_rows = [
        (7, make_random_text(105, 30)),
        (3, texts[8]),
        (None, make_random_text(104, 40)),
        (None, "z"),
    ]
    return [*enumerate(texts, -5), *duplicate_or_null_id_rows]
