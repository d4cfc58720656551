"""Web crawl filters: URL rules, link-based host reputation and compression-based text quality."""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    translate,
    when,
    xxhash64,
)

from aislerank.llm.salting import salted_join, salted_aggregate
from aislerank.llm.words import WORD, iter_text_slices
from aislerank.sources.storage import new_run_directory

# URL filtering


@dataclass(frozen=True)
class UrlRule:
    """Rule that allows or blocks a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Adjacency lists with more links than this are split across multiple rows (pieces).
LINKS_PER_PIECE = 10_000
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host in an anchor's href. Relative links are skipped, as they stay on the same host.
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def apply_url_rules(
    pages: DataFrame, rules: tuple[UrlRule, ...] = URL_RULES
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict` (both null if no match).

    ASCII letters in the host are lowercased. A null URL, or one without `://`, gets an empty host
    and path. Ties between equally long rules go to the one listed first.
    """
    url = coalesce("url", lit(""))
    host = regexp_extract(url, HOST_AND_PATH_PATTERN, 1)
    pages = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    rule_names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_matches = host_matches & col("path").startswith(rule.path)
        rule_names.append(when(rule_matches, rule.host + rule.path))
        verdicts.append(when(rule_matches, rule.verdict))
    null_string = lit(None).cast("string")
    return pages.withColumns(
        {
            "rule": coalesce(*rule_names, null_string),
            "verdict": coalesce(*verdicts, null_string),
        }
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (`source`, `target`) from the `host` and `html` columns."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST_PATTERN), 1))
    return (
        pages.select(col("host").alias("source"), explode(targets).alias("target"))
        .withColumn(
            "target",
            translate("target", string.ascii_uppercase, string.ascii_lowercase),
        )
        .filter((col("source") != "") & (col("source") != col("target")))
        .distinct()
    )


def _build_adjacency_lists(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return adjacency lists (`targets`, `degree`) per `kind` and `host`, and `n_pieces` per hub.

    Hubs are high-degree hosts whose lists are split into multiple pieces. The lists are partitioned
    and sorted by join key before caching, so joins don't reshuffle them. If an executor is lost,
    its partitions are recomputed from a checkpoint.
    """
    edges = (
        links.select(lit("trust").alias("kind"), col("source").alias("host"), "target")
        .union(links.select(lit("distrust"), "target", "source"))
        .checkpoint()
    )
    keys = ["kind", "host"]
    hubs = (
        salted_aggregate(edges, keys, ["target"], F.count("*").alias("degree"))
        .filter(col("degree") > LINKS_PER_PIECE)
        .withColumn("n_pieces", ceil(col("degree") / LINKS_PER_PIECE))
        .checkpoint()
    )
    hub_edges = salted_join(edges, hubs, keys, ["target"])
    non_hub_edges = salted_join(edges, hubs, keys, ["target"], "left_anti")
    adjacency = (
        hub_edges.unionByName(non_hub_edges, allowMissingColumns=True)
        .withColumn("piece", pmod(xxhash64("target"), coalesce("n_pieces", lit(1))))
        .groupBy(*keys, "piece")
        .agg(
            collect_list("target").alias("targets"),
            coalesce(F.max("degree"), F.count("*")).alias("degree"),
        )
        .checkpoint()
        .repartition(
            int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *keys,
            "piece",
        )
        .sortWithinPartitions(*keys, "piece")
    )
    return adjacency.cache(), hubs.select(*keys, "n_pieces")


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Propagate scores by one hop. Only the scores are shuffled, not the adjacency lists."""
    piece_ids = explode(sequence(lit(0), coalesce("n_pieces", lit(1)) - 1))
    return (
        scores.join(hubs, ["kind", "host"], "left")
        .withColumn("piece", piece_ids)
        .join(adjacency.hint("merge"), ["kind", "host", "piece"])
        .select("kind", explode("targets").alias("host"), "score", "degree")
        .groupBy("kind", "host")
        .agg(F.sum(damping * col("score") / col("degree")).alias("score"))
    )


def propagate_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    n_rounds: int | None = None,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Score each `host` by propagating seed `trust` forward and `distrust` backward along links.

    Trusted hosts rarely link to spam, and hosts that link to spam are suspect (Gyöngyi et al.,
    2004; Krishnan and Raj, 2006). Both scores are personalised PageRank: a host accumulates its
    incoming score and splits a `damping` fraction of it evenly among its neighbours. Scores are not
    normalised to sum to 1, so a seed scores at least its own weight regardless of graph size.

    Iteration stops once the total residual is at most `tolerance` per unit of seed weight. With the
    defaults this takes at most 96 rounds on a graph of any size. Set `n_rounds` to limit the number
    of hops that scores propagate.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must be from 0 to below 1, and the tolerance positive"
        )
    spark = links.sparkSession
    path = new_run_directory(links.sparkSession, "reputation")
    deltas = seeds.unpivot("host", ["trust", "distrust"], "kind", "score")
    deltas = deltas.filter(col("score") > 0)
    totals = []
    adjacency, hubs = _build_adjacency_lists(links)
    try:
        for round_num in count():
            deltas.write.parquet(f"{path}/round={round_num}")
            saved_deltas = spark.read.schema(deltas.schema).parquet(
                f"{path}/round={round_num}"
            )
            totals.append(saved_deltas.agg(F.sum("score")).first()[0] or 0.0)
            if not np.isfinite(totals[0]):
                raise ValueError("the seeds' weights must be finite")
            # Each total is at most `damping` times the last, so a geometric series bounds the residual.
            if (
                totals[-1] * damping / (1 - damping) <= tolerance * totals[0]
                or round_num == n_rounds
            ):
                break
            deltas = _propagate_scores(saved_deltas, adjacency, hubs, damping)
    finally:
        adjacency.unpersist()
    return (
        spark.read.schema(deltas.schema)
        .parquet(path)
        .groupBy("host")
        .agg(
            *[
                F.sum(when(col("kind") == kind, col("score")).otherwise(0.0)).alias(
                    kind
                )
                for kind in ["trust", "distrust"]
            ]
        )
    )


def classify_pages(
    pages: DataFrame, rules: tuple[UrlRule, ...] = URL_RULES, min_distrust: float = 0.4
) -> DataFrame:
    """Add the `apply_url_rules` columns, host `trust` and `distrust`, and a non-null `verdict`.

    Seed scores come from the rules: a host's initial trust is the fraction of its pages that are
    allowed, and its initial distrust the fraction that are blocked. A page that matches no rule is
    blocked if its host's final distrust is at least `min_distrust` and exceeds its trust.

    Pages without a host are allowed, and null HTML yields no links. Duplicate rows are kept and
    count towards their host's fractions. URLs and pages are never truncated, and empty input
    returns no rows.
    """
    labelled_pages = apply_url_rules(pages, rules)
    salt_cols = ["page_id", "url"]
    hosts = salted_aggregate(
        labelled_pages,
        ["host"],
        salt_cols,
        avg(col("verdict").eqNullSafe("allow").cast("int")).alias("trust"),
        avg(col("verdict").eqNullSafe("block").cast("int")).alias("distrust"),
    ).checkpoint()
    reputation = (
        hosts.select("host", "salts")
        .join(
            propagate_reputation(extract_host_links(labelled_pages), hosts),
            "host",
            "left",
        )
        .fillna(0.0, ["trust", "distrust"])
        .withColumns({name: F.round(name, 9) for name in ["trust", "distrust"]})
    )
    is_suspect = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    return salted_join(labelled_pages, reputation, ["host"], salt_cols).withColumn(
        "verdict", coalesce("verdict", when(is_suspect, "block").otherwise("allow"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page using the URL rules, falling back to host reputation."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_pages(pages).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


# Text quality

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CHUNK_BYTES = 1024
# (length in bytes, min ratio, max ratio): the expected compressed-to-raw size ratio for prose at
# zstandard level 3. Longer texts compress better, while base64 never drops below 0.75. Limits
# between these lengths are interpolated on a log scale.
COMPRESSION_BANDS = (
    (128, 0.42, 1.02),
    (256, 0.38, 0.92),
    (512, 0.33, 0.82),
    (1024, 0.28, 0.76),
    (4096, 0.22, 0.68),
    (16384, 0.18, 0.62),
    (65536, 0.15, 0.58),
)
ZSTD_LEVEL = 3
# Match window size at this level. Compression stops improving with length beyond it.
ZSTD_WINDOW_BYTES = 2**21
# Lengths are binned into log-scale classes, and adjacent bins are pooled until they have enough texts.
CLASSES_PER_DOUBLING = 4
MIN_POOL_TEXTS = 12
POOLS_PER_LIMIT = 5
# A text is repetitive if its ratio is below the median by both this many deviations and this fraction.
MIN_DEVIATIONS, MIN_SHORTFALL = 4.0, 0.07


def _weighted_quantile(values: np.ndarray, weights: np.ndarray, share: float) -> float:
    """Return the smallest value whose cumulative weight is at least `share` of the total."""
    order = np.argsort(values)
    return values[
        order[np.searchsorted(np.cumsum(weights[order]), share * weights.sum())]
    ]


def fit_compression_bands(
    documents: DataFrame,
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_BANDS,
) -> tuple[tuple[int, float, float], ...]:
    """Raise the bands' lower limits to fit the corpus's compression ratios at each text length.

    Generic limits miss symbol-padded text, which compresses only about 10% better than other texts
    of similar length. Ratios are normalised by a single smooth trend over log length, so sparse
    length bins can be pooled and the limits extend to the shortest and longest texts of any corpus.

    Each pool's baseline is its median ratio. Its deviation is measured above the median, so that
    repetitive texts don't inflate it. Exact duplicates count once. Both statistics are smoothed with
    a rolling median over five pools (or all, if there are fewer), so a pool dominated by
    near-duplicates doesn't skew the limits.

    Null texts and texts shorter than the first band are ignored. If no texts remain, the bands are
    returned unchanged.
    """

    @arrow_udf("long")
    def compressed_size(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(
            level=ZSTD_LEVEL, write_content_size=False
        ).compress
        for texts in iter_text_slices(batches):
            sizes = [
                len(compress(text))
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            yield pa.array(sizes, pa.int64())

    # Safe to collect: texts are under 2 GB, so there are at most 125 bins of a few thousand ratios.
    n_bytes = octet_length("text")
    histogram = (
        documents.filter(n_bytes >= bands[0][0])
        .select(
            xxhash64("text").alias("text_hash"),
            F.round(CLASSES_PER_DOUBLING * log2(n_bytes)).cast("int").alias("number"),
            F.round(compressed_size("text") / n_bytes, 3).alias("ratio"),
        )
        .distinct()
        .groupBy("number", "ratio")
        .count()
        .collect()
    )
    if not histogram:
        return bands
    bin_ids, ratios, counts = np.array(histogram).T

    # Interpolate the trend from the upper limits, extrapolating their last slope up to the zstd window.
    lengths, min_ratios, max_ratios = np.array(bands).T
    knots = CLASSES_PER_DOUBLING * np.log2(lengths)
    window_bin = max(CLASSES_PER_DOUBLING * np.log2(ZSTD_WINDOW_BYTES), knots[-1])
    bins = np.arange(round(knots[0]), round(max(window_bin, bin_ids.max())) + 1)
    slope = np.log(np.interp(knots[-1] - 1, knots, max_ratios) / max_ratios[-1])
    bins_past_end = np.clip(bins, knots[-1], window_bin) - knots[-1]
    trend = np.interp(bins, knots, max_ratios) * np.exp(-slope * bins_past_end)
    bin_indices = (bin_ids - bins[0]).astype(int)

    # The corpus's own trend may be flatter. Estimate it as the median pairwise slope between bins
    # (Theil-Sen), giving more weight to pairs that are further apart.
    observed = np.unique(bin_indices)
    bin_masks = bin_indices == observed[:, None]
    medians = [
        _weighted_quantile(ratios[mask], counts[mask], 0.5) for mask in bin_masks
    ]
    # Avoid log(0): the ratio of a highly repetitive text may have been rounded to 0.
    log_trend = np.log(trend[observed])
    log_medians = np.log(np.maximum(medians, 0.001))
    dx = log_trend[:, None] - log_trend
    dy = log_medians[:, None] - log_medians
    if (is_valid := dx > 0).any():
        trend **= np.clip(
            _weighted_quantile(dy[is_valid] / dx[is_valid], dx[is_valid], 0.5), 0, 1
        )
    detrended = ratios / trend[bin_indices]

    # Start a new pool once the current one has enough texts and enough remain to fill another.
    pool_ids = []
    pool_id = 0
    n_pooled = 0
    n_remaining = counts.sum()
    for n_texts in np.bincount(bin_indices, counts, len(bins)):
        if min(n_pooled, n_remaining) >= MIN_POOL_TEXTS:
            pool_id, n_pooled = pool_id + 1, 0
        pool_ids.append(pool_id)
        n_pooled = n_pooled + n_texts
        n_remaining = n_remaining - n_texts
    pool_ids = np.array(pool_ids)

    pool_stats = []
    for pool_id in np.unique(pool_ids):
        mask = pool_ids[bin_indices] == pool_id
        median, p84 = (
            _weighted_quantile(detrended[mask], counts[mask], q) for q in (0.5, 0.84)
        )
        pool_stats.append((median, p84 - median))

    pool_limits = []
    for pool_id in range(len(pool_stats)):
        start = max(
            min(pool_id - POOLS_PER_LIMIT // 2, len(pool_stats) - POOLS_PER_LIMIT), 0
        )
        baseline, deviation = np.median(
            pool_stats[start : start + POOLS_PER_LIMIT], axis=0
        )
        pool_limits.append(
            baseline - max(MIN_DEVIATIONS * deviation, MIN_SHORTFALL * baseline)
        )

    lower_limits = np.maximum(
        np.array(pool_limits)[pool_ids] * trend, np.interp(bins, knots, min_ratios)
    )
    bin_lengths = np.round(2 ** (bins / CLASSES_PER_DOUBLING)).astype(int)
    upper_limits = np.interp(bins, knots, max_ratios)
    return tuple(
        zip(bin_lengths.tolist(), lower_limits.tolist(), upper_limits.tolist())
    )


def _count_repeated_words(text: bytes) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def apply_quality_filters(
    documents: DataFrame,
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_BANDS,
    max_outlier_chunk_share: float = 0.3,
) -> DataFrame:
    """Add text statistics, compression metrics, a rejection `reason` (if any) and a `kept` flag.

    A text fails the base rules if it has fewer than 50 words or over half of them are in repeated
    trigrams. Otherwise it is `repetitive` or `incompressible` if its `compression_ratio` is outside
    the band for its length. It is `patchy` if too many of its bytes are in outlier chunks: 1,024-byte
    chunks whose ratio is outside the band for that size. This catches localised junk that would be
    averaged out in a long text. The last chunk is aligned to the end of the text, and a text shorter
    than one chunk has no chunks.

    Null texts are treated as empty: all counts are 0, the ratio is null and the base rules fail.
    Rows are evaluated independently, and empty input returns no rows. Each text is loaded in full by
    a single task, using about 40 bytes of memory per byte of text.
    """
    lengths, min_ratios, max_ratios = np.array(bands).T

    def get_limits(n_bytes: int) -> list[float]:
        return [
            np.interp(np.log(n_bytes), np.log(lengths), limits)
            for limits in (min_ratios, max_ratios)
        ]

    @arrow_udf(
        "n_repeat_words long, ratio double, low double, high double, odd_chunks double"
    )
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(
            level=ZSTD_LEVEL, write_content_size=False
        ).compress
        min_size, max_size = (limit * CHUNK_BYTES for limit in get_limits(CHUNK_BYTES))

        def measure_text(text: bytes) -> tuple:
            if not text:
                return 0, None, None, None, 0.0
            last_start = len(text) - CHUNK_BYTES
            starts = (
                [*range(0, last_start, CHUNK_BYTES), last_start]
                if last_start >= 0
                else []
            )
            sizes = [
                len(compress(text[start : start + CHUNK_BYTES])) for start in starts
            ]
            outliers = [
                start
                for start, size in zip(starts, sizes)
                if not min_size <= size <= max_size
            ]
            # The last two chunks may overlap, so avoid double-counting their shared bytes.
            outlier_bytes = sum(
                min(end - start, CHUNK_BYTES)
                for start, end in pairwise([*outliers, len(text)])
            )
            ratio = len(compress(text)) / len(text)
            return (
                _count_repeated_words(text),
                ratio,
                *get_limits(len(text)),
                outlier_bytes / len(text),
            )

        float_fields = [
            (name, pa.float64()) for name in ["ratio", "low", "high", "odd_chunks"]
        ]
        row_type = pa.struct([("n_repeat_words", pa.int64()), *float_fields])
        for texts in iter_text_slices(batches):
            yield pa.array(
                map(measure_text, texts.cast(pa.large_binary()).to_pylist()), row_type
            )

    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    words = regexp_extract_all(text, lit(WORD), 0)
    metrics = compute_metrics("text")
    documents = documents.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": length(array_join(words, "")).cast("long"),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(array_distinct(lines))).cast("long"),
            "n_repeat_words": metrics["n_repeat_words"],
            "compression_ratio": metrics["ratio"],
            "odd_chunk_share": metrics["odd_chunks"],
            "reason": when(metrics["ratio"] < metrics["low"], "repetitive")
            .when(metrics["ratio"] > metrics["high"], "incompressible")
            .when(metrics["odd_chunks"] > max_outlier_chunk_share, "patchy"),
        }
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return (
        documents.withColumn("base_failed", base_failed)
        .withColumn("reason", when(col("base_failed"), "base").otherwise(col("reason")))
        .withColumn("kept", col("reason").isNull())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document based on its word counts and compression ratios."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_filters(documents, fit_compression_bands(documents)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "compression_ratio",
        "odd_chunk_share",
    )
