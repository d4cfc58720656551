"""Test encoding against the reference tokenizers, and counting and packing against brute force."""

import json
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aislerank.llm import sequences, subwords
from aislerank.llm.words import WordEncoder, Words
from tests.llm.corpus import make_documents_df, make_random_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=str(TOKENIZER_DIR / subwords.DEFAULT_MODEL)
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "It's É\u0301 ΟΔΟΣ \u0301x\xa0y\x1cz\x85",
    "a\x00😀\r\n  b " + " " * 40,
]
EDGE_CASE_TEXTS += [
    "same",
    "same",
    "<|endoftext|> <s>",
    "梦见" * 300,
    "=" * 5_000,
    make_random_text(1, 9_000),
]


@pytest.fixture(scope="module")
def model():
    return subwords.load_piece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return subwords.PieceEncoder(model)


def get_reference_token_ids(
    texts: list[str | None], filename: str = sequences.DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("aethins .-=\n▁"), min_size=1, max_size=8))
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_encoder_matches_sentencepiece_on_concatenated_pieces(encoder):
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(index)
        for index in range(259, REFERENCE_TOKENIZER.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(20_000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_suffix_array_is_sorted():
    symbols = np.random.default_rng(0).integers(1, 3, 5_000)
    prefixes = [
        tuple(symbols[start : start + 40])
        for start in subwords.build_suffix_array(symbols, 40)
    ]
    assert prefixes == sorted(prefixes)


def test_documents_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_random_text(2, 400_000), "a▁b"]
    df = make_documents_df(
        spark, [(None, text) for text in texts], ("ids", "round_trips")
    )
    encoded = subwords.encode_documents(df, model).checkpoint()
    decoded = subwords.decode_documents(encoded, model).collect()
    assert [row.ids for row in decoded] == REFERENCE_TOKENIZER.encode(
        [text or "" for text in texts]
    )
    assert [row.text for row in decoded] == [text or "" for text in texts[:-1]] + [
        "a b"
    ]
    assert [row.round_trips for row in decoded] == [True] * (len(texts) - 1) + [False]
    assert subwords.encode_documents(make_documents_df(spark, []), model).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    rows = [
        (None,),
        ([],),
        ([1, *word_ids, 2],),
        ([*word_ids, None, 10**6],),
        ([*word_ids, 3 + 0xFF],),
    ]
    decoded = subwords.decode_documents(
        spark.createDataFrame(rows, "ids array<int>"), model
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "word",
        "word ⁇  ⁇ ",
        "word\ufffd",
    ]


def test_per_word_encoding_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    parts = [
        "Word",
        "WORD",
        "É",
        "ß",
        "İ",
        "Σ",
        "J",
        "\u030c",
        "'s",
        "'",
        ".",
        ",!",
        "7",
        " ",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "\n", "\xa0", "×"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(5_000)]
    pieces = sequences.tokenize_and_split(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert [
        np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in pieces
    ] == get_reference_token_ids(texts)


@pytest.mark.parametrize(
    "change, unit",
    [
        ({}, "form"),
        ({"normalizer": None}, "word"),
        ({"pre_tokenizer": {"type": "WhitespaceSplit"}}, "word"),
        ({"pre_tokenizer": None}, "text"),
        (
            {
                "normalizer": {
                    "type": "Replace",
                    "pattern": {"String": "ba be"},
                    "content": "x",
                }
            },
            "text",
        ),
    ],
    ids=["as given", "cased", "split at blanks", "not split", "joins two words"],
)
def test_per_word_encoding_requires_supported_tokenizer_config(change, unit):
    config = (
        json.loads((TOKENIZER_DIR / sequences.DEFAULT_TOKENIZER).read_text("utf-8"))
        | change
    )
    texts = ["Ba be ba be, BA!", "It's  so.\n\nÉté", make_random_text(0, 300)]
    reference = Tokenizer.from_str(json.dumps(config))
    assert sequences.infer_encoding_unit(config) == unit
    assert sequences._build_text_encoder(json.dumps(config))(
        pa.array(texts)
    ).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [None, make_random_text(1, 50), make_random_text(1, 50)]],
    ids=["empty", "some"],
)
def test_jobs_read_documents_from_input_directory(spark, tmp_path, texts):
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded = sorted(subwords.sentencepiece_ids(spark, str(tmp_path)).collect())
    assert [row.ids for row in encoded] == [
        REFERENCE_TOKENIZER.encode(text or "") for text in texts
    ]
    histogram = sequences.token_length_histogram(spark, str(tmp_path))
    counts = {row.length: row.n_documents for row in histogram.collect()}
    assert counts == Counter(map(len, get_reference_token_ids(texts)))
    assert sequences.compute_length_quantiles(histogram, [0.5]).count() == bool(texts)
    assert sequences.compute_truncation_totals(histogram, [10]).count() == bool(texts)


def test_word_cache_overflow_preserves_token_ids():
    encode = WordEncoder(
        lambda uncached: pa.array(
            [list(w.as_py().encode()) for w in uncached], pa.list_(pa.int32())
        ),
        50,
    )
    for seed in range(5):
        text = make_random_text(seed, 100)
        assert encode(Words.split(pa.array([text]))).to_pylist() == [
            list(text.replace(" ", "").encode())
        ]


@pytest.mark.parametrize("name", [sequences.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_length_statistics_match_brute_force(spark, name):
    texts = (
        EDGE_CASE_TEXTS
        + [make_random_text(n, n % 37 * 30) for n in range(100)]
        + [make_random_text(0, 200_000)]
    )
    lengths = np.array([len(ids) for ids in get_reference_token_ids(texts, name)])
    df = make_documents_df(spark, [(1, text) for text in texts], ("length", "block"))
    histogram = sequences.compute_length_histogram(
        df, str(TOKENIZER_DIR / name)
    ).checkpoint()

    rows = histogram.collect()
    assert {row.length: row.n_documents for row in rows} == Counter(lengths.tolist())
    for row in rows:
        tail_lengths = lengths[lengths >= row.length]
        assert (row.documents_from, row.tokens_from) == (
            len(tail_lengths),
            tail_lengths.sum(),
        )
        assert (row.total_documents, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.quantile == pytest.approx((lengths <= row.length).mean())
    for limit, kept_tokens, n_truncated in sequences.compute_truncation_totals(
        histogram, [0, 1, 777, 10**6]
    ).collect():
        assert (kept_tokens, n_truncated) == (
            np.minimum(lengths, limit).sum(),
            (lengths > limit).sum(),
        )
    for quantile, length in sequences.compute_length_quantiles(
        histogram, [0, 0.5, 0.99, 1]
    ).collect():
        assert length == np.quantile(lengths, quantile, method="inverted_cdf")


def test_each_placement_minimises_sum_of_squares():
    rng, packer, gaps = random.Random(0), sequences.SumOfSquaresPacker(20), []

    def placement_cost(bin_index: int, size: int) -> int:
        new_gaps = [*gaps, 20]
        new_gaps[bin_index] -= size
        return sum(n**2 for gap, n in Counter(new_gaps).items() if 0 < gap < 20)

    for size in (rng.randint(1, 20) for _ in range(400)):
        feasible_bins = [
            bin_index for bin_index, gap in enumerate(gaps) if gap >= size
        ] or [len(gaps)]
        bin_index, offset = packer.place(size)
        assert bin_index in feasible_bins
        assert placement_cost(bin_index, size) == min(
            placement_cost(other, size) for other in feasible_bins
        )
        gaps += [20] * (bin_index == len(gaps))
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= size


def test_packed_sequences_contain_every_token_exactly_once(spark, monkeypatch):
    texts = (
        EDGE_CASE_TEXTS
        + [make_random_text(n, n % 90) for n in range(1_500)]
        + ["a " * 255, "a " * 256]
    )
    df = make_documents_df(spark, list(enumerate(texts)), ("ids", "length", "offset"))
    packed = sequences.pack_pieces(
        sequences.tokenize_and_split(df, capacity=256), 3, 256
    ).checkpoint()
    assembled = {
        row.sequence_id: row.ids
        for row in sequences.assemble_sequences(packed).collect()
    }

    restored = [[] for _ in texts]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == 256 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += np.frombuffer(assembled[row.sequence_id], "<u4")[
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == [[*ids, 1] for ids in get_reference_token_ids(texts)]
    n_tokens = sum(map(len, restored))
    assert max(map(len, assembled.values())) <= 4 * 256
    assert sum(map(len, assembled.values())) == 4 * n_tokens
    assert len(assembled) <= 1.02 * n_tokens / 256

    # The result must not change when the input is repartitioned or one task packs two shards.
    monkeypatch.setattr(sequences, "MAX_PACKING_TASKS", 2)
    repacked = sequences.pack_pieces(
        sequences.tokenize_and_split(df.repartition(5), capacity=256), 3, 256
    )
    assert repacked.rdd.getNumPartitions() == 2 and repacked.exceptAll(packed).isEmpty()


def test_packing_plan_includes_null_and_duplicate_rows(spark, tmp_path):
    rows = [(None, None), (1, "twice"), (1, "twice")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    plan = sequences.packing_plan(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [
        zlib.crc32(np.array([*ids, 1], "<u4"))
        for ids in get_reference_token_ids([text for _, text in rows])
    ]
    assert [row.ids_crc32 for row in plan] == expected and len(
        {row.sequence_id for row in plan}
    ) == 1


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert sequences.compute_length_histogram(empty_df).isEmpty()
    packed = sequences.pack_pieces(
        sequences.tokenize_and_split(empty_df), sequences.choose_shard_count(empty_df)
    )
    assert packed.agg(count("sequence_id")).first()[0] == 0
