"""Measure text overlap with shingle fingerprints and deduplicate passages by chunk hashing."""

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aislerank.llm.arrays import bind_once
from aislerank.llm.salting import salted_join, salted_aggregate
from aislerank.llm.words import WORD, Words, iter_slice_bounds, iter_text_slices

# Fingerprints

SHINGLE_WORDS = 5
# At this rate a sketch takes two bytes per word and detects a shared 20-word run 99% of the time.
SKETCH_FRACTION = 1 / 4


def fingerprint(text: Column, fraction: float = SKETCH_FRACTION) -> Column:
    """Build a FracMinHash sketch: sorted shingle `hashes` in the lowest `fraction` of hash space.

    Each shingle is sampled by its own hash alone, so the sketch grows with the text and a
    paragraph's sketch is a subset of the full document's (Irber et al., 2022). A fixed-size sketch
    would lose the paragraph. Shingles are five lowercased words, or all words of a shorter text.
    `digest` hashes all the words, which distinguishes texts too short to have a sampled shingle.
    Null texts are treated as empty, and empty texts have no hashes.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")

    def build_sketch(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = [get(words, start + offset) for offset in range(SHINGLE_WORDS)]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(lit(0), greatest(size(words) - SHINGLE_WORDS, lit(0)))
        threshold = when(size(words) > 0, int(fraction * 2**63) - 1).otherwise(-1)
        sampled = F.filter(
            transform(starts, hash_shingle), lambda value: value <= threshold
        )
        return struct(
            xxhash64(words).alias("digest"),
            sort_array(array_distinct(sampled)).alias("hashes"),
        )

    lowercased = lower(coalesce(text, lit("")))
    return bind_once(regexp_extract_all(lowercased, lit(WORD), 0), build_sketch)


def fingerprint_documents(
    documents: DataFrame, fraction: float = SKETCH_FRACTION
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each row's full text.

    Identical texts get identical fingerprints regardless of ID. Empty input returns no rows.
    """
    return documents.withColumn("fingerprint", fingerprint(col("text"), fraction))


def serialise_fingerprint(sketch: Column) -> Column:
    """Serialise a fingerprint as `digest:hash,hash,...` in lowercase hexadecimal."""
    hashes = array_join(transform(sketch["hashes"], lambda value: F.hex(value)), ",")
    return lower(concat_ws(":", F.hex(sketch["digest"]), hashes))


def containment(query: Column, reference: Column) -> Column:
    """Estimate from two fingerprints the fraction of `query` shingles that occur in `reference`.

    The estimate is unbiased, and its standard error depends only on the query text: about
    sqrt(p * (1 - p) / n) for containment p and n sampled hashes. A query with no sampled shingles
    scores 1 if the digests match and 0 otherwise.
    """
    n_shared = size(array_intersect(query["hashes"], reference["hashes"]))
    is_equal = (query["digest"] == reference["digest"]).cast("double")
    return coalesce(try_divide(n_shared, size(query["hashes"])), is_equal)


def merge_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the union of all sketches, as one row per `hash` because it grows with the corpus."""
    return fingerprints.select(explode("fingerprint.hashes").alias("hash")).distinct()


def estimate_containment(
    fingerprints: DataFrame, merged_sketch: DataFrame
) -> DataFrame:
    """Return `n_hashes` and the estimated `containment` in a merged sketch for each `doc_id`.

    Rows with the same ID are treated as one document. Containment is null if it has no hashes.
    """
    hashes = (
        fingerprints.select("doc_id", explode_outer("fingerprint.hashes").alias("hash"))
        .distinct()
        .checkpoint()
    )
    shared = salted_aggregate(hashes, ["hash"], ["doc_id"]).join(
        merged_sketch, "hash", "left_semi"
    )
    matched = salted_join(hashes, shared, ["hash"], ["doc_id"]).select(
        "doc_id", "hash", lit(1)
    )
    return (
        hashes.withColumn("is_found", lit(0))
        .union(matched)
        .groupBy("doc_id")
        .agg(
            (count("hash") - F.sum("is_found")).alias("n_hashes"),
            F.sum("is_found").alias("n"),
        )
        .select("doc_id", "n_hashes", try_divide("n", "n_hashes").alias("containment"))
    )


# Passage deduplication

# The gear hash shifts its state by this many bits per word, so it depends on the last three words.
GEAR_SHIFT, GEAR_WORDS = 22, 3
# A chunk ends at the minimum gear hash of each sliding window of this size. Chunks therefore have
# at most ten words, and about 5.5 on average.
CHUNK_WINDOW = 10
# Chunks are compared in runs of at least this many words, as shorter runs repeat by chance. Two
# texts chunk a shared passage identically except for at most 21 words at its ends, so a passage of
# more than 50 words always contains a matching run.
MIN_RUN_WORDS = 30
DIGEST_BASE = 0x9E3779B97F4A7C15
# Chunking needs about 30 bytes of working memory per byte of text, and small slices are no slower.
SLICE_BYTES = 2**19


def hash_chunk_runs(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into content-defined chunks and hash runs of consecutive chunks.

    From each chunk, the shortest run of at least `MIN_RUN_WORDS` words is hashed. A boundary
    depends only on the dozen surrounding words, so an insertion affects only adjacent chunks.
    Returns each run's text index, start and end word positions, and 64-bit digest.
    """
    words = Words.split(texts)
    hashes = words.vocabulary_hashes()[words.codes]
    rows = words.rows()
    offsets = words.offsets
    positions = np.arange(len(hashes)) - offsets[rows]

    gear = hashes.copy()
    for lag in range(1, GEAR_WORDS):
        gear += (np.roll(hashes, lag) << GEAR_SHIFT * lag) * (positions >= lag)
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[offsets] = True
    if len(gear) >= CHUNK_WINDOW:
        window_starts = np.flatnonzero(positions >= CHUNK_WINDOW - 1) - (
            CHUNK_WINDOW - 1
        )
        is_boundary[
            window_starts
            + sliding_window_view(gear, CHUNK_WINDOW).argmin(axis=1)[window_starts]
            + 1
        ] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][
        offsets[rows[boundaries[:-1]] + 1] - boundaries[:-1] >= MIN_RUN_WORDS
    ]
    ends = boundaries[np.searchsorted(boundaries, starts + MIN_RUN_WORDS)]
    # Add a run anchored at the end of each text so that its last chunk is always covered.
    last_ends = offsets[1:][np.diff(offsets) >= MIN_RUN_WORDS]
    last_starts = boundaries[
        np.searchsorted(boundaries, last_ends - MIN_RUN_WORDS, side="right") - 1
    ]
    starts, ends = np.divmod(
        np.unique(
            np.append(starts, last_starts) * len(is_boundary)
            + np.append(ends, last_ends)
        ),
        len(is_boundary),
    )

    # Polynomial rolling hash of the word hashes, from prefix sums normalised to the run's start.
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (DIGEST_BASE, pow(DIGEST_BASE, -1, 2**64))
    )
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    digests = ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )
    text_offsets = offsets[rows[starts]]
    return rows[starts], starts - text_offsets, ends - text_offsets, digests


def _remove_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove the given word ranges from the text, including their trailing whitespace."""
    offsets = np.array([word.start() for word in re.finditer(WORD, text)] + [len(text)])
    deltas = np.bincount(starts, minlength=len(offsets)) - np.bincount(
        ends, minlength=len(offsets)
    )
    is_removed = deltas.cumsum() > 0
    bounds = offsets[np.diff(is_removed, prepend=False)].tolist()
    retained_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    return {
        "text": "".join(text[start:end] for start, end in retained_spans),
        "spans": [
            {"start": start, "end": end}
            for start, end in zip(bounds[::2], bounds[1::2])
        ],
        "n_words": int(is_removed.sum()),
    }


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove passages from `text` that occur earlier in the same text or in a lower `doc_id`.

    Duplicate passages of more than 50 words are always detected, and those under 30 never are.
    Removal follows chunk boundaries, so a few words may remain at either end. Matching ignores
    whitespace differences, and a duplicate within a text must start after its first occurrence
    ends. Adds `removed_spans` (end-exclusive code point offsets into the original text) and
    `n_removed_words`.

    Words are split on ASCII whitespace, so text in a script without it counts as a few long words.
    Null texts and texts under 30 words are unchanged; an exact duplicate of any other text becomes
    empty. Rows with the same ID are not deduplicated against each other, and a row with a null ID
    is only compared with itself. Empty input returns no rows. Each text is processed in full by a
    single task, which needs about 30 bytes of memory per byte of text.
    """

    @arrow_udf("array<long>")
    def compute_run_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, SLICE_BYTES):
            rows, _, _, digests = hash_chunk_runs(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(offsets, digests)

    runs = (
        documents.filter(col("doc_id").isNotNull())
        .select("doc_id", array_distinct(compute_run_digests("text")).alias("digests"))
        .checkpoint()
        .select("doc_id", explode("digests").alias("digest"))
    )
    shared_digests = salted_aggregate(
        runs,
        ["digest"],
        ["doc_id"],
        F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("last"),
    ).filter(col("owner") < col("last"))
    duplicates = (
        salted_join(runs, shared_digests.drop("last"), ["digest"], ["doc_id"])
        .filter(col("doc_id") > col("owner"))
        .groupBy("doc_id")
        .agg(collect_set("digest").alias("digests"))
        .checkpoint()
    )

    # Only digests were shuffled, so re-chunk each text to locate them and any internal duplicates.
    @arrow_udf("text string, spans array<struct<start int, end int>>, n_words long")
    def remove_duplicate_runs(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        row_type = pa.struct(
            [("text", pa.string()), ("spans", spans_type), ("n_words", pa.int64())]
        )
        for texts, duplicate_digests in batches:
            for start, stop in iter_slice_bounds(texts, SLICE_BYTES):
                rows, starts, ends, digests = hash_chunk_runs(
                    texts[start:stop].fill_null("")
                )
                offsets = np.searchsorted(rows, np.arange(stop - start + 1))
                results = [{"text": None, "spans": [], "n_words": 0}] * (stop - start)
                for row in np.flatnonzero(np.diff(offsets)).tolist():
                    run_idx = np.arange(offsets[row], offsets[row + 1])
                    # Runs are in text order, so `first_idx` is each digest's first occurrence.
                    _, first_idx, inverse = np.unique(
                        digests[run_idx], return_index=True, return_inverse=True
                    )
                    is_duplicate = starts[run_idx] >= ends[run_idx[first_idx[inverse]]]
                    if (shared := duplicate_digests[start + row]).is_valid:
                        is_duplicate |= np.isin(digests[run_idx], shared.values)
                    if len(run_idx := run_idx[is_duplicate]):
                        results[row] = _remove_spans(
                            texts[start + row].as_py(), starts[run_idx], ends[run_idx]
                        )
                yield pa.array(results, row_type)

    # Mark the UDF nondeterministic, or a filter on its result would rerun it in another worker.
    result = remove_duplicate_runs.asNondeterministic()(
        col("rows.text"), col("repeats.digests")
    )
    temp_col = f"cut_{uuid.uuid4().hex}"
    return (
        documents.alias("rows")
        .join(
            duplicates.alias("repeats"),
            col("rows.doc_id") == col("repeats.doc_id"),
            "left",
        )
        .select("rows.*", result.alias(temp_col))
        .withColumns(
            {
                "text": coalesce(f"{temp_col}.text", "text"),
                "removed_spans": col(f"{temp_col}.spans"),
                "n_removed_words": col(f"{temp_col}.n_words"),
            }
        )
        .drop(temp_col)
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with long passages deduplicated within and across documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(documents).select(
        "doc_id", "text", "removed_spans", "n_removed_words"
    )
