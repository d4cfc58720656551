"""Tokenize documents, compute token length statistics and pack them into training sequences."""

import json
import math
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from aislerank.llm.words import WordEncoder, Words, iter_slice_bounds, iter_text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 1
LENGTHS_PER_BLOCK = 1024
# Each shard leaves one or two sequences underfilled; a shard of this size fills thousands.
DOCUMENTS_PER_SHARD = 8_000
# A large corpus has millions of shards, which would be too many partitions for one shuffle.
MAX_PACKING_TASKS = 50_000

# Steps of a `tokenizers` definition that are known never to cross a whitespace boundary.
LOCAL_NORMALISERS = [
    *(
        {"type": name}
        for name in ["NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"]
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WHITE_SPACE_SPLITS = [
    {"type": name} for name in ["Whitespace", "WhitespaceSplit", "BertPreTokenizer"]
]
WORD_AND_PUNCTUATION_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
LOCAL_PRE_TOKENIZERS = {"ByteLevel", "Digits", "Punctuation"}
LATIN_WORD_AND_PUNCTUATION_PATTERN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([[:punct:]]*)$"


# Tokenization


def infer_encoding_unit(definition: dict) -> str:
    """Return the smallest unit the tokenizer can encode independently: `text`, `word` or `form`.

    Words are independent if whitespace is dropped before any other step depends on it. Normalised
    word forms are independent if the tokenizer also lowercases and splits punctuation from letters.
    Any unrecognised step falls back to `text`.
    """

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            definition[section].get(list_key, [definition[section]])
            if definition.get(section)
            else []
        )

    normalisers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    if (
        any(step not in LOCAL_NORMALISERS for step in normalisers)
        or next(iter(pre_tokenizers), None)
        not in [*WHITE_SPACE_SPLITS, WORD_AND_PUNCTUATION_SPLIT]
        or any(step["type"] not in LOCAL_PRE_TOKENIZERS for step in pre_tokenizers[1:])
        or any(re.search(r"\s", token) for token in added_tokens)
        or definition["model"].get("dropout")
    ):
        return "text"
    # Normalising would lowercase or split an added token that can occur in a word and its punctuation.
    has_unsafe_token = any(re.fullmatch(r"\w*[\W_]*", token) for token in added_tokens)
    normalises_words = (
        pre_tokenizers[0] == WORD_AND_PUNCTUATION_SPLIT
        and {"type": "Lowercase"} in normalisers
    )
    return "form" if normalises_words and not has_unsafe_token else "word"


def _build_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids, without adding special tokens.

    Where `infer_encoding_unit` allows, each distinct word or form is encoded once, which is many
    times faster than encoding whole texts.
    """
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: pa.Array) -> pa.ListArray:
        chunks = []
        for start, stop in iter_slice_bounds(texts):
            text_batch = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
            encodings = tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)

    unit = infer_encoding_unit(json.loads(definition))
    word_encoder = WordEncoder(encode)
    if unit == "text":
        return encode

    def encode_forms(words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(
            words, LATIN_WORD_AND_PUNCTUATION_PATTERN, r"\1 \2"
        )
        normalised = pc.if_else(
            pc.not_equal(separated, words), pc.utf8_lower(separated), words
        )
        return word_encoder(Words.split(normalised))

    cached_encoder = (
        WordEncoder(encode_forms, max_words=400_000) if unit == "form" else word_encoder
    )
    return lambda texts: cached_encoder(Words.split(texts))


def _broadcast_tokenizer(
    spark: SparkSession, path: str | None
) -> Callable[[], Callable]:
    """Broadcast a tokenizer file and return a function that tasks call to get an encoder.

    A Python worker retains a broadcast between tasks. The encoder is stored in the broadcast value,
    so its word cache is reused across tasks too. A new worker starts with an empty cache.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Callable:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _build_text_encoder(
                broadcast.value["definition"]
            )
        return broadcast.value["encoder"]

    return get_encoder


# Token counts


def compute_length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents by token `length`, with reverse cumulative sums.

    Returns `length`, `n_documents`, `documents_from` and `tokens_from` (summed over this length and
    all greater ones), `total_documents`, `total_tokens`, `truncated_tokens` (the tokens retained
    under a context limit of this length) and `quantile` (the fraction of documents that fit in it).
    Null texts have length 0, duplicate rows are each counted, other columns are ignored, and empty
    input returns no rows. Each text and its ids must fit in the memory of one task.

    A corpus of T tokens has fewer than sqrt(2T) distinct lengths. Even so, the suffix sums are
    partitioned into blocks, and the unpartitioned window sees only one subtotal per block.

    Args:
        tokenizer_path: a `tokenizers` file; defaults to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`.
    """
    get_encoder = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, 2**22):
            yield pc.list_value_length(get_encoder()(texts)).cast(pa.int64())

    counts = (
        documents.groupBy(count_tokens("text").alias("length"))
        .agg(count("*").alias("documents"))
        .withColumn("tokens", col("length") * col("documents"))
        .withColumn("block", floor(col("length") / LENGTHS_PER_BLOCK))
        .checkpoint()
    )
    metrics = ["documents", "tokens"]
    longer_blocks_window = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = (
        counts.groupBy("block")
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
        .select(
            "block",
            *[
                F.sum(metric).over(longer_blocks_window).alias(f"{metric}_beyond")
                for metric in metrics
            ],
            *[
                F.sum(metric).over(Window.partitionBy()).alias(f"total_{metric}")
                for metric in metrics
            ],
        )
        .fillna(0)
    )
    suffix_window = Window.partitionBy("block").orderBy(desc("length"))
    shorter_doc_tokens = col("total_tokens") - col("tokens_from")
    n_within_limit = col("total_documents") - col("documents_from") + col("n_documents")
    return (
        counts.join(block_totals, "block")
        .select(
            "length",
            col("documents").alias("n_documents"),
            *[
                (F.sum(m).over(suffix_window) + col(f"{m}_beyond")).alias(f"{m}_from")
                for m in metrics
            ],
            "total_documents",
            "total_tokens",
        )
        .withColumn(
            "truncated_tokens",
            shorter_doc_tokens + col("length") * col("documents_from"),
        )
        .withColumn("quantile", n_within_limit / col("total_documents"))
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: list[float]
) -> DataFrame:
    """Return, for each `share`, the minimum `length` covering at least that fraction of documents.

    An empty histogram returns no rows.
    """
    return (
        histogram.withColumn("share", explode(lit([float(p) for p in probabilities])))
        .filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def compute_truncation_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Count retained tokens (`kept_tokens`) and truncated documents (`n_cut`) per context `limit`.

    An empty histogram returns no rows.
    """
    is_truncated = col("length") > col("limit")
    n_truncated = F.max(when(is_truncated, col("documents_from")).otherwise(0))
    long_doc_tokens = F.max(when(is_truncated, col("tokens_from")).otherwise(0))
    kept_tokens = F.max("total_tokens") - long_doc_tokens + col("limit") * n_truncated
    return (
        histogram.withColumn("limit", explode(lit(limits)))
        .groupBy("limit")
        .agg(kept_tokens.alias("kept_tokens"), n_truncated.alias("n_cut"))
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count all documents by token length, with the tokens retained under each context limit."""
    return compute_length_histogram(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path
    )


# Packing


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CONTEXT_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian unsigned
    32-bit integers). A null or empty text yields one piece containing only `eos_id`. Every row gets
    its own pieces, even with a null or duplicate id. Other columns are ignored, and empty input
    returns no rows. Each text and its ids must fit in the memory of one task.
    """
    get_encoder = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slice_bounds(batch["text"], 2**22):
                encoded = get_encoder()(batch["text"][start:stop].fill_null(""))
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                    "<u4"
                )

                n_ids = np.diff(offsets).astype(np.int64) + 1
                n_pieces = -(-n_ids // capacity)
                row_idx = np.repeat(np.arange(len(n_ids)), n_pieces)
                piece_idx = (
                    np.arange(len(row_idx)) - (n_pieces.cumsum() - n_pieces)[row_idx]
                )
                lengths = np.minimum(n_ids[row_idx] - piece_idx * capacity, capacity)
                byte_offsets = pa.py_buffer(
                    np.append(0, 4 * lengths.cumsum()).astype(np.int32)
                )
                buffers = [None, byte_offsets, pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start + row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(row_idx), buffers
                        ),
                    }
                )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_into_pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared bin counts per gap (remaining capacity).

    Implements the Sum-of-Squares algorithm of Csirik et al. (2006). Keeping a few bins at every gap
    size, and many full ones, leaves a close fit for any next item. Ties go to the tightest fit. A
    new bin is opened only if no open bin has room; otherwise the last and smallest items would open
    many bins.
    """

    def __init__(self, capacity: int):
        self.capacity, self.n_bins = capacity, 0
        # Full and unopened bins are not counted, so the first and last entries stay zero.
        self.counts = np.zeros(capacity + 1, np.int32)
        self.bins_by_gap = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"a piece of {size} tokens fits no sequence of {self.capacity}"
            )
        # Indexed by the resulting gap: its count rises by 1, and the count at gap + `size` falls by 1.
        source_counts = self.counts[size:]
        target_counts = self.counts[: len(self.counts) - size]
        cost_deltas = 2 * (target_counts - source_counts) + 2
        cost_deltas[0] -= 1
        cost_deltas[source_counts == 0] = np.iinfo(np.int32).max
        new_gap = int(cost_deltas.argmin())

        if source_counts[new_gap]:
            gap = new_gap + size
            bin_id = self.bins_by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            gap = self.capacity
            new_gap = self.capacity - size
            bin_id = self.n_bins
            self.n_bins += 1
        if new_gap:
            self.bins_by_gap[new_gap].append(bin_id)
            self.counts[new_gap] += 1
        return bin_id, self.capacity - gap


def pack_pieces(
    pieces: DataFrame, n_shards: int, capacity: int = CONTEXT_TOKENS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`; pieces within a sequence are contiguous.

    Pieces are hash-partitioned into shards, so shards have similar length distributions. A task
    processes its shards one at a time, streaming their pieces longest first, and keeps only one
    shard's open sequences in memory. The result depends on the number of shards, but not on the
    number of tasks or on the input's order or partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard = pmod(xxhash64("doc_id", "piece", "length"), lit(n_shards))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current_shard = None, None
        for batch in batches:
            shard_ids = batch["sequence_id"].to_numpy()
            placements = []
            for shard_id, length in zip(
                shard_ids.tolist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard:
                    packer = SumOfSquaresPacker(capacity)
                    current_shard = shard_id
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements).T
            sequence_ids = bin_ids * n_shards + shard_ids
            yield (
                batch.drop_columns("sequence_id")
                .append_column("sequence_id", pa.array(sequence_ids))
                .append_column("offset", pa.array(offsets))
            )

    # A shard's sequence ids start at its shard id and increase in steps of `n_shards`.
    sharded = pieces.withColumn("sequence_id", shard)
    n_tasks = min(n_shards, MAX_PACKING_TASKS)
    return (
        sharded.repartitionById(n_tasks, (col("sequence_id") % n_tasks).cast("int"))
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "piece")
        .mapInArrow(
            pack_partition, sharded.withColumn("offset", col("sequence_id")).schema
        )
    )


def choose_shard_count(documents: DataFrame) -> int:
    """Return a shard count that balances packing efficiency and parallelism."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_SHARD))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and list each piece with a checksum."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_and_split(documents, tokenizer_path).select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(pieces, choose_shard_count(documents))
