"""Near-duplicate detection: SetSketch LSH for candidates, verified on full shingle sets.

1. Convert each text to a set of word shingles and compute its SetSketch (Ertl, 2021). Identical
   sets are deduplicated into a single node.
2. Put nodes that match on a whole band of registers in the same LSH bucket. Within each bucket, use
   the maximum-likelihood similarity estimate to link nodes into candidate components.
3. Within each candidate component, compare the full sets, after exact prefix (rarest shingles) and
   size filtering. This separates dissimilar pages that share a template in linear time.

Neither step 2 nor step 3 enumerates all pairs in a group. Each emits a spanning forest, which has
fewer edges than the group has members and the same connected components as the full set of links.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from aislerank.functions.hashing import splitmix64_hash
from aislerank.llm.components import connected_components
from aislerank.llm.salting import salted_join, salted_aggregate
from aislerank.llm.shingles import compute_shingle_sets
from aislerank.llm.similarity_join import cluster_similar_sets, compute_set_signatures
from aislerank.llm.words import iter_text_slices

# The false negative rate (no band matches) is 2 in 100,000 for a pair with similarity 0.75, and
# 1 in 10 million for a pair with similarity 0.8.
N_BANDS, REGISTERS_PER_BAND = 40, 5
N_REGISTERS = N_BANDS * REGISTERS_PER_BAND
# SetSketch log base, rate and maximum register value. 16 bits cover sets of up to 10**18 shingles.
BASE, RATE, MAX_REGISTER = 1.001, 20.0, 2**16 - 1
# Pairs are verified unless their estimate is this many standard errors below the threshold.
SAFETY_MARGIN = 5.0

# Buckets with more nodes than this skip similarity estimation and go straight to exact verification.
MAX_ESTIMATED_BUCKET = 1_000
MAX_BROADCAST_CANDIDATES = 1_000_000


# Sketching


def compute_set_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of SetSketch registers per set. Sketches merge by element-wise maximum.

    Each element generates an increasing sequence of points with exponentially distributed gaps, and
    each point is assigned to a random register. A register stores the truncated logarithm of its
    minimum point. An element stops once its points exceed all of its set's minima, which for most
    elements happens after the first point.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    seeds = np.concatenate(sets)
    last_points = np.zeros(len(set_ids))
    minima = np.full((len(sets), N_REGISTERS), np.inf)
    n_drawn = 0
    while len(seeds):
        steps = np.arange(n_drawn + 1, 2 * n_drawn + 2, dtype=np.uint64)
        draws = splitmix64_hash(seeds, steps[:, None])
        gaps = -np.log(((draws >> 24) + 0.5) / 2**40) / (RATE * N_REGISTERS)
        points = last_points + gaps.cumsum(axis=0)
        registers = ((draws & 2**24 - 1) * N_REGISTERS >> 24).astype(np.intp)
        np.minimum.at(
            minima.ravel(), (set_ids * N_REGISTERS + registers).ravel(), points.ravel()
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        seeds = seeds[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_drawn += len(steps)
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, MAX_REGISTER
    ).astype("<u2")


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity J of one set to several others from their sketches and sizes.

    Let u and v be the two set sizes as fractions of their sum. A register is larger in the first
    sketch with probability u - vJ, smaller with probability v - uJ, and otherwise equal. This returns
    the maximum-likelihood estimate for that multinomial, which has a closed form for a base near 1.
    """
    n_larger = (sketch > other_sketches).sum(axis=1)
    n_smaller = (sketch < other_sketches).sum(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    a = u**2 * (N_REGISTERS - n_larger)
    b = v**2 * (N_REGISTERS - n_smaller)
    sqrt_discriminant = np.sqrt((a - b) ** 2 + 4 * n_larger * n_smaller * (u * v) ** 2)
    return (a + b - sqrt_discriminant) / (2 * N_REGISTERS * u * v)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_shingles`, 128-bit set `digest` and `registers`."""

    @arrow_udf("n_shingles long, digest binary, registers binary")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, 2**19):
            shingle_sets = compute_shingle_sets(texts)
            yield pa.StructArray.from_arrays(
                [
                    pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
                    pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
                    ),
                    pa.array(
                        [row.tobytes() for row in compute_set_sketches(shingle_sets)]
                    ),
                ],
                names=["n_shingles", "digest", "registers"],
            )

    return documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        sketch_texts("text").alias("sketch"),
    ).select("doc_id", "text_hash", "sketch.*")


# Candidate generation and verification


def _cluster_bucket(bucket: pa.Table, percent: int) -> pa.Table:
    """Return edges from each `node` to its `root`, the smallest node reachable via candidate pairs.

    A pair is a candidate if it passes the size filter and its estimated similarity is high enough.
    Each node is only compared with unvisited nodes, so near-duplicates cost about one comparison each.
    """
    threshold = percent / 100
    min_estimate = threshold - SAFETY_MARGIN * math.sqrt(
        threshold * (1 - threshold) / N_REGISTERS
    )
    bucket = bucket.sort_by("node")
    nodes = bucket["node"].to_numpy()
    sizes = bucket["size"].to_numpy()
    sketches = np.frombuffer(b"".join(bucket["registers"].to_numpy()), "<u2")
    sketches = sketches.reshape(len(bucket), N_REGISTERS)

    roots = nodes.copy()
    unvisited = np.arange(len(nodes))
    while len(unvisited) > 1:
        stack, unvisited = [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            size, other_sizes = sizes[current := stack.pop()], sizes[unvisited]
            estimates = estimate_similarity(
                sketches[current], size, sketches[unvisited], other_sizes
            )
            size_ok = 100 * np.minimum(size, other_sizes) >= percent * np.maximum(
                size, other_sizes
            )
            is_candidate = size_ok & (estimates >= min_estimate - 1e-9)
            roots[unvisited[is_candidate]] = roots[current]
            stack.extend(unvisited[is_candidate][::-1])
            unvisited = unvisited[~is_candidate]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_candidate_components(nodes: DataFrame, percent: int) -> DataFrame:
    """Return the connected components (`node`, `root`) of candidate pairs that share an LSH band.

    Similarity estimation is quadratic in bucket size in the worst case, so all nodes in an oversized
    bucket are linked unconditionally instead. This cannot introduce false negatives.
    """
    band_bytes = 2 * REGISTERS_PER_BAND
    band_values = substring("registers", col("band") * band_bytes + 1, lit(band_bytes))
    bands = nodes.withColumn("band", explode(lit(list(range(N_BANDS))))).select(
        xxhash64("band", band_values).alias("bucket"), "node"
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
    buckets = (
        salted_aggregate(
            bands,
            ["bucket"],
            ["node"],
            count("*").alias("n_members"),
            F.min("node").alias("root"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter(col("n_members") > 1)
        .groupBy("members", "n_members", "root", "salts")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    members = salted_join(bands, buckets, ["bucket"], ["node"]).checkpoint()
    is_oversized = col("n_members") > MAX_ESTIMATED_BUCKET
    estimated_edges = (
        members.filter(~is_oversized)
        .select("bucket", "node")
        .join(nodes.select("node", "size", "registers"), "node")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _cluster_bucket(bucket, percent), "node long, root long"
        )
    )
    star_edges = members.filter(is_oversized & (col("node") != col("root"))).select(
        "node", "root"
    )
    return connected_components(estimated_edges.union(star_edges))


def _verify_candidates(
    documents: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Cluster each candidate component (`scope`) by exact similarity, returning `node` and `root`."""
    sources = candidates.select("node", "scope", "source_id", "source_hash")
    if candidates.count() <= MAX_BROADCAST_CANDIDATES:
        sources = broadcast(sources)
    # `doc_id` may not be unique, so also join on the text hash and then deduplicate by node.
    join_condition = col("doc_id").eqNullSafe(col("source_id")) & (
        xxhash64("text") == col("source_hash")
    )
    texts = (
        documents.select("doc_id", "text")
        .join(sources, join_condition)
        .select("node", "scope", "text")
        .dropDuplicates(["node"])
    )
    return cluster_similar_sets(
        compute_set_signatures(texts, candidates.select("node", "size"), percent),
        percent,
    )


def find_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least `percent`.

    Similarity is computed on shingle sets. Returns one row per input row with `doc_id`,
    `n_shingles`, `component_id` (the smallest id in the component), `kept` (whether `doc_id` equals
    `component_id`) and `text_hash` (an `xxhash64` that distinguishes rows sharing an id). Other
    input columns are ignored.

    Texts that are null or have no words are never matched. Rows with a duplicate or null id are each
    matched on their own text; a component with only null ids gets a null `component_id` and is kept.
    Empty input returns no rows. Each text is loaded in full by a single task, using about 30 bytes
    of memory per byte of text.
    """
    if not 75 <= percent <= 100:
        raise ValueError(
            "the bands are laid out for similarities from 75 to 100 percent"
        )
    sketches = sketch_documents(documents).checkpoint()
    has_words = col("n_shingles") > 0
    nodes = (
        salted_aggregate(
            sketches.filter(has_words),
            ["digest"],
            ["doc_id"],
            F.min("doc_id").alias("first_id"),
            F.min(struct("doc_id", "text_hash")).alias("source"),
            first("n_shingles").alias("size"),
            first("registers").alias("registers"),
        )
        .withColumn("node", monotonically_increasing_id())
        .checkpoint()
    )
    candidates = (
        _find_candidate_components(nodes, percent)
        .join(nodes, "node")
        .select("node", "root", "size", "source.*")
        .toDF("node", "scope", "size", "source_id", "source_hash")
        .checkpoint()
    )

    node_roots = (
        nodes.join(_verify_candidates(documents, candidates, percent), "node", "left")
        .select("digest", "salts", "first_id", coalesce("root", "node").alias("root"))
        .checkpoint()
    )
    component_ids = salted_aggregate(
        node_roots, ["root"], ["digest"], F.min("first_id").alias("component_id")
    )
    components = salted_join(node_roots, component_ids, ["root"], ["digest"])
    doc_digests = sketches.drop("registers")
    return (
        salted_join(
            doc_digests.filter(has_words),
            components.select("digest", "salts", "component_id"),
            ["digest"],
            ["doc_id"],
        )
        .unionByName(
            doc_digests.filter(~has_words).withColumn("component_id", col("doc_id"))
        )
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
            "text_hash",
        )
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 75
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return find_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"), percent
    )
