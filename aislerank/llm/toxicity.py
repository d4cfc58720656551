"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and ordinary text.

Each class has an interpolated bigram model that backs off to its continuation counts (the number
of distinct contexts in which a word appears). These back off in turn to a shared distribution built
from the discounted mass of both classes, so a rare n-gram is equally likely under both models.

Toxic text consists mostly of ordinary words, so the few informative ones would be outweighed by
small differences between the classes, such as their language mix. The discount on a count therefore
grows with the other class's count of the same n-gram, and only a clear excess stays class-specific.

The log-likelihood ratio of the two models is a sum of weights: one per word, one per preceding word
and one per bigram, all zero unless a count exceeds its discount. The counts can therefore cover the
full training set while the weight table used for scoring stays small and exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    asinh,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from aislerank.llm.words import Words, iter_slice_bounds
from aislerank.sources.storage import new_run_directory

TOXICITY_THRESHOLD = 0.7
CLASSES = ["ordinary", "toxic"]
# Models 0 to 2 each hold out the fold with the same index; model 3 is fitted on all folds.
N_FOLDS = 3
FULL_MODEL_INDEX = N_FOLDS
# Words are hashed to ids so that a model index and two word ids can be packed into one long.
ID_BITS = 30
ANY_WORD, TEXT_START = 0, 1
# A cell is a (class, fold) pair. During counting, keys hold a cell instead of a model index.
CELL_BITS = 3
BUCKETS_PER_PARTITION = 8
# Added to the length when normalising log ratios, so short texts can't get extreme scores by chance.
LENGTH_PRIOR = 50
TYPICAL_LOG_RATIO = 0.02
# Retain only the part of a count above this multiple of the other class's, adjusted for class size.
EXCESS_FACTOR = 3
# Duplicate pages inflate bigram counts but not continuation counts, so retain only a small share.
KEPT_BIGRAM_SHARE = 0.02
MAX_BROADCAST_LABELS = 4_000_000
WEIGHTS_PER_PASS = 2_000_000

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
WIDE_PUNCTUATION = "“”„‘’«»…—–¿¡"


def _extract_distinct_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, preceding word id and word id of each distinct bigram in each text.

    Deduplicating within a text stops a heavily repeated phrase from dominating the score.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    _, offsets, data_buffer = lowered.buffers()
    cleaned = pa.py_buffer(data_buffer.to_pybytes().translate(SEPARATORS))
    words = Words.split(
        pa.Array.from_buffers(lowered.type, len(lowered), [None, offsets, cleaned])
    )
    words = replace(words, vocabulary=pc.utf8_trim(words.vocabulary, WIDE_PUNCTUATION))
    hashed = (words.vocabulary_hashes() % (2**ID_BITS - 2) + 2).astype(np.int64)
    ids = np.append(hashed, TEXT_START)

    rows = words.rows()
    previous = np.roll(words.codes, 1)
    previous[np.diff(rows, prepend=-1) > 0] = len(ids) - 1
    packed = np.sort((rows * len(ids) + previous) * len(ids) + words.codes)
    packed, codes = np.divmod(packed[np.diff(packed, prepend=-1) > 0], len(ids))
    rows, previous = np.divmod(packed, len(ids))
    return rows, ids[previous], ids[codes]


def _count_ngrams(
    examples: DataFrame, word_discount: float, bigram_discount: float
) -> DataFrame:
    """Count n-grams by `previous` and `word`, as an array per class with one entry per model.

    Rows where `word` is `ANY_WORD` hold context totals, rows where `previous` is `ANY_WORD` hold
    continuation counts, and the row where both are holds the total continuation count. Rows that
    are certain to be discounted to zero are pruned, but still contribute to the totals.
    """

    spark = examples.sparkSession
    n_buckets = BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    # Pre-aggregate each slice and shuffle one array per bucket, half the size of individual rows.
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            for start, stop in iter_slice_bounds(batch["text"]):
                rows, previous, word = _extract_distinct_bigrams(
                    batch["text"][start:stop]
                )
                keys = (previous << ID_BITS | word) << CELL_BITS | cells[start + rows]
                keys, counts = np.unique(keys, return_counts=True)
                buckets = (
                    (keys >> CELL_BITS) + (keys >> CELL_BITS + ID_BITS)
                ) % n_buckets
                order = np.argsort(buckets, kind="stable")
                bucket_ids, offsets = np.unique(buckets[order], return_index=True)
                offsets = np.append(offsets, len(keys))
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids,
                        "key": pa.ListArray.from_arrays(offsets, keys[order]),
                        "n": pa.ListArray.from_arrays(
                            offsets, counts[order].astype(np.int32)
                        ),
                    }
                )

    count_aggs = {}
    for label, name in enumerate(CLASSES):
        cells = [
            col("key") % 2**CELL_BITS == label * N_FOLDS + fold
            for fold in range(N_FOLDS)
        ]
        fold_counts = [F.sum(when(cell, col("n")).otherwise(0)) for cell in cells]
        for model, held_out_count in enumerate([*fold_counts, 0]):
            count_aggs[f"{name}_{model}"] = sum(fold_counts) - held_out_count
    bigrams = (
        examples.select("text", (col("toxic") * N_FOLDS + col("fold")).alias("cell"))
        .mapInArrow(count_bigrams, "bucket long, key array<long>, n array<int>")
        .repartition("bucket")
        .select("bucket", inline(arrays_zip("key", "n")))
        .groupBy("bucket", shiftright("key", CELL_BITS).alias("bigram"))
        .agg(*[count.alias(name) for name, count in count_aggs.items()])
    )

    # Each bigram contributes to four grouping sets: bigram, context, word and grand total.
    by_previous = col("role") < 2
    by_word = col("role") % 2 == 0
    previous = when(by_previous, shiftright("bigram", ID_BITS)).otherwise(ANY_WORD)
    word = when(by_word, col("bigram") % 2**ID_BITS).otherwise(ANY_WORD)
    terms = {
        n: when(by_previous, col(n)).otherwise(least(n, lit(1))) for n in count_aggs
    }
    is_frequent = (
        greatest(*[f"{name}_{FULL_MODEL_INDEX}" for name in CLASSES]) > bigram_discount
    )
    threshold = when(col("previous") == ANY_WORD, word_discount).otherwise(
        bigram_discount
    )
    path = new_run_directory(spark, "toxicity_counts")
    (
        bigrams.withColumn("role", explode(lit([0, 1, 2, 3])))
        .where((col("role") > 0) | is_frequent)
        .groupBy(previous.alias("previous"), word.alias("word"))
        .agg(
            *[
                array([F.sum(terms[f"{name}_{m}"]) for m in range(N_FOLDS + 1)]).alias(
                    name
                )
                for name in CLASSES
            ]
        )
        .where(greatest(*[col(name)[FULL_MODEL_INDEX] for name in CLASSES]) > threshold)
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def _compute_log_ratio_weights(
    counts: DataFrame,
    scales: dict[str, float],
    word_discount: float,
    bigram_discount: float,
) -> DataFrame:
    """Compute the `key` and `weight` of each term of log(toxic / ordinary), for all four models.

    For each class, where `kept` is the count after discounting and `spare` is the backoff mass
    removed by the discount:

        P(word | previous) = (kept(previous, word) + spare(previous) * P(word)) / n(previous)
        P(word) = (kept(word) + spare * shared(word)) / n

    The second equation uses continuation counts, and `shared` is the pooled backoff distribution
    of both classes. `scales` maps each class to its size relative to the smaller class.
    """
    has_previous = col("previous") != ANY_WORD
    has_word = col("word") != ANY_WORD

    def apply_discount(name: str, other: str) -> Column:
        discount = when(has_previous, bigram_discount).otherwise(word_discount)
        discount = (discount + EXCESS_FACTOR * col(other) / scales[other]) * scales[
            name
        ]
        share = (
            when(~has_word, 0.0).when(has_previous, KEPT_BIGRAM_SHARE).otherwise(1.0)
        )
        return share * greatest(col(name) - discount, lit(0.0))

    counts = (
        counts.select(
            "previous", "word", posexplode(arrays_zip(*CLASSES)).alias("model", "n")
        )
        .select("model", "previous", "word", "n.*")
        .withColumns(
            {
                f"kept_{c}": apply_discount(c, other)
                for c, other in zip(CLASSES, CLASSES[::-1])
            }
        )
    )
    informative_ngrams = counts.where(greatest(*[f"kept_{c}" for c in CLASSES]) > 0)
    # A pseudocount of 0.5 keeps the ratios finite for contexts that a class has never seen.
    contexts = (
        counts.where(~has_word)
        .unionByName(informative_ngrams.withColumns({c: lit(0) for c in CLASSES}))
        .groupBy("model", "previous")
        .agg(
            *[(F.sum(c) + 0.5).alias(f"n_{c}") for c in CLASSES],
            *[
                (F.sum(col(c) - col(f"kept_{c}")) + 0.5).alias(f"spare_{c}")
                for c in CLASSES
            ],
        )
        .checkpoint()
    )
    backoff = {c: col(f"spare_{c}") / col(f"n_{c}") for c in CLASSES}
    backoff_weight = log(backoff["toxic"] / backoff["ordinary"])

    shared_prob = sum((col(c) - col(f"kept_{c}")) / scales[c] for c in CLASSES) / sum(
        col(f"spare_{c}") / scales[c] for c in CLASSES
    )
    probs = {
        c: col(f"kept_{c}") / col(f"n_{c}") + backoff[c] * shared_prob for c in CLASSES
    }
    totals_by_model = broadcast(contexts.where(~has_previous).drop("previous"))
    words = (
        counts.where(~has_previous & has_word & (greatest(*CLASSES) > 0))
        .join(totals_by_model, "model")
        .withColumns({f"p_{c}": probs[c] for c in CLASSES})
    )
    word_weight = log(col("p_toxic") / col("p_ordinary")) - backoff_weight

    # Words pruned for appearing in too few contexts default to a continuation count of 1.
    p_unigram = {c: coalesce(f"p_{c}", 1 / col("n_contexts")) for c in CLASSES}
    gain = {
        c: log1p(col(f"kept_{c}") / col(f"spare_{c}") / p_unigram[c]) for c in CLASSES
    }
    n_contexts = (col("n_toxic") + col("n_ordinary")).alias("n_contexts")
    bigrams = (
        informative_ngrams.where(has_previous)
        .join(contexts, ["model", "previous"])
        .join(
            words.select("model", "word", "p_toxic", "p_ordinary"),
            ["model", "word"],
            "left",
        )
        .join(totals_by_model.select("model", n_contexts), "model")
    )

    context_key = col("model").cast("long") * 2**ID_BITS + col("previous")
    key = context_key * 2**ID_BITS + col("word")
    return (
        contexts.where(has_previous)
        .withColumn("word", lit(ANY_WORD))
        .select(key.alias("key"), backoff_weight.alias("weight"))
        .union(words.select(key, word_weight))
        .union(bigrams.select(key, gain["toxic"] - gain["ordinary"]))
        .where(F.abs("weight") > 1e-12)
        .checkpoint()
    )


def _with_log_ratio(
    documents: DataFrame, weights: DataFrame, model: Column
) -> DataFrame:
    """Add `log_ratio`, the length-normalised log-likelihood ratio of toxic to ordinary.

    The baseline is a text of out-of-vocabulary words, so 0 means no evidence for either class.
    Weights are broadcast in chunks of about `WEIGHTS_PER_PASS`, with one pass over the texts per
    chunk. A shuffle join of every word in the corpus to its weight would be far more expensive.
    """
    n_passes = math.ceil(weights.count() / WEIGHTS_PER_PASS)
    documents = documents.withColumn("log_ratio", lit(0.0))
    for pass_index in range(n_passes):
        chunk = weights.where(
            pmod(xxhash64("key"), lit(n_passes)) == pass_index
        ).toArrow()
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(chunk)

        @arrow_udf("double")
        def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            keys = pd.Index(broadcast_weights.value["key"].to_numpy())
            # get_indexer returns -1 for missing keys, which selects this trailing zero weight.
            values = np.append(broadcast_weights.value["weight"].to_numpy(), 0.0)
            for texts, models in batches:
                for start, stop in iter_slice_bounds(texts):
                    rows, previous, word = _extract_distinct_bigrams(texts[start:stop])
                    model_key = (
                        models[start:stop].to_numpy().astype(np.int64)[rows]
                        << 2 * ID_BITS
                    )
                    context_key = model_key + (previous << ID_BITS)
                    lookup_keys = [model_key + word, context_key, context_key + word]
                    terms = sum(values[keys.get_indexer(key)] for key in lookup_keys)
                    lengths = np.bincount(rows, minlength=stop - start)
                    sums = np.bincount(rows, terms, stop - start)
                    yield pa.array(sums / (lengths + LENGTH_PRIOR))

        documents = documents.withColumn(
            "log_ratio", col("log_ratio") + score("text", model)
        )
        if pass_index < n_passes - 1:
            documents = documents.checkpoint()
    return documents


def _compress_log_ratio() -> Column:
    """Compress the tails of `log_ratio` to limit outliers such as duplicates of training texts.

    Negative ratios are down-weighted because ordinary words do little to make a text less toxic.
    """
    ratio = col("log_ratio") / TYPICAL_LOG_RATIO
    return asinh(greatest(ratio, ratio / 20))


def _fit_platt_scaling(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept from compressed log ratio to `toxic` log-odds (Platt, 1999)."""
    # The compressed ratio is on a log scale, so the histogram has at most a few thousand rows.
    histogram = (
        scored.groupBy(F.round(_compress_log_ratio(), 2), "toxic").count().collect()
    )
    bin_values, labels, counts = np.array(sorted(histogram), float).T
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    design = np.column_stack([bin_values, np.ones(len(bin_values))])

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.array([0.0, math.log((n_toxic + 1) / (n_ordinary + 1))])
    intercept_only = 0.0, coefs[1].item()
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (counts * (probs - targets)))
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefs.tolist()) if coefs[0] > 0 else intercept_only


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratio weights and the Platt scaling coefficients that convert the ratio to log-odds."""

    weights: DataFrame
    slope: float
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `log_ratio`, `score` (toxicity probability) and `predicted` (1 if `score` >= 0.7).

        Scores depend only on the full, untruncated text, so identical texts get identical scores.
        Null and empty texts have a log ratio of 0, and empty input returns no rows. Each text must
        fit in the memory of a single task.
        """
        log_odds = self.slope * _compress_log_ratio() + self.intercept
        return (
            _with_log_ratio(documents, self.weights, lit(FULL_MODEL_INDEX))
            .withColumn("score", 1 / (1 + exp(-log_odds)))
            .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    word_discount: float = 2.5,
    bigram_discount: float = 8.0,
) -> ToxicityModel:
    """Fit both language models on all labelled documents, and calibrate their ratio out of fold.

    Labels with a null id or value are ignored, and a document with multiple labels is toxic if any
    of them is toxic. Documents are not deduplicated. If either class has too few words for a
    comparison, the model scores every text as 0.5.

    Args:
        word_discount, bigram_discount: amount subtracted from each count of the smaller class.
    """
    if min(word_discount, bigram_discount) <= 0:
        raise ValueError("the discounts must be positive")
    labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic"))
        .checkpoint()
    )
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = broadcast(labels)
    # Assign folds by text hash so that duplicates share a fold and cannot leak into calibration.
    examples = (
        documents.select("doc_id", "text")
        .join(labels, "doc_id")
        .select("text", "toxic", pmod(F.hash("text"), lit(N_FOLDS)).alias("fold"))
    )

    counts = _count_ngrams(examples, word_discount, bigram_discount)
    total = counts.where(
        (col("previous") == ANY_WORD) & (col("word") == ANY_WORD)
    ).first()
    class_sizes = {
        name: total[name][FULL_MODEL_INDEX] if total else 0 for name in CLASSES
    }
    if min(class_sizes.values()) == 0:
        empty_weights = documents.sparkSession.createDataFrame(
            [], "key long, weight double"
        )
        return ToxicityModel(empty_weights, 0.0, 0.0)

    scales = {
        name: size / min(class_sizes.values()) for name, size in class_sizes.items()
    }
    weights = _compute_log_ratio_weights(counts, scales, word_discount, bigram_discount)
    is_full_model = shiftright("key", 2 * ID_BITS) == FULL_MODEL_INDEX
    out_of_fold = _with_log_ratio(examples, weights.where(~is_full_model), col("fold"))
    return ToxicityModel(weights.where(is_full_model), *_fit_platt_scaling(out_of_fold))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the one-third evaluation holdout; false for null ids."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return remainder.eqNullSafe(1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and score every document for toxicity."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(documents, labels.where(~is_held_out()))
    return model.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )
