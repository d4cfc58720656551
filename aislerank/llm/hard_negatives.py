"""Exact hard negative mining for embedding training, using an inverted multi-index.

Vectors are split into two subspaces, each with its own codebook. A row's cell is the pair of its
nearest codewords (Babenko and Lempitsky, 2012). For a given anchor, the score in a subspace is
bounded by the codeword's score plus the anchor's norm times the codeword's radius, and a cell's
upper bound is the sum over both subspaces. The multi-sequence algorithm yields cells in descending
order of this bound. A search retrieves the top-k rows within a score window (a range of scores),
and stops early once the next bound rules out all remaining rows.

Rows are hash-partitioned into shards of bounded size, and each block of anchors searches every
shard. This spreads duplicate vectors evenly, and each task returns only a few rows per window.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aislerank.functions.matrices import to_matrix
from aislerank.llm.vectors import is_finite, quantise, get_modal_length
from aislerank.sources.storage import materialise

ROWS_PER_SHARD = 65_536
ANCHORS_PER_BLOCK = 8_192
SCORES_PER_STEP = 2**20
KMEANS_ITERATIONS = 10
# Bounds the scores so that multiplying one by 100 cannot overflow a long.
MAX_SQUARED_NORM = 2**56
NO_SCORE = -(2**62)

# The report uses every 100th row as an anchor and shifts every 7th label by one (mod 10) as noise.
SCALE = 256
ANCHOR_EVERY = 100
SHIFT_EVERY = 7
N_LABELS = 10


# Inverted multi-index


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((codebook**2).sum(axis=1) - 2 * points @ codebook.T).argmin(axis=1)


def _fit_codebook(points: np.ndarray, n_codewords: int) -> np.ndarray:
    """Run Lloyd's k-means on deduplicated points, so duplicates don't take up several codewords."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    codebook = points[:n_codewords].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_codewords(points, codebook)
        for codeword in np.unique(assignments):
            codebook[codeword] = points[assignments == codeword].mean(axis=0)
    return codebook


def _split_subspaces(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix.astype(float), 2, axis=1)


def cells_by_bound(
    first: list[float], second: list[float]
) -> Iterator[tuple[float, int, int]]:
    """Yield all (sum, i, j) of two descending lists, largest sum first (multi-sequence algorithm)."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        neg_sum, i, j = heapq.heappop(heap)
        yield -neg_sum, i, j
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))


class _ShardSearch:
    """Search of one shard for a block of anchors, tracking the top-k rows per score window."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, k: int, same_label: bool):
        # Sort by id so that ties can be broken by row index.
        self.rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        self.anchors = anchors
        self.same_label = same_label
        max_sq_norm = max(
            pc.max(table["squared_length"]).as_py() for table in (anchors, rows)
        )
        # Matrix multiplication is much faster in float64, which is exact for integers below 2^53.
        dtype = np.float64 if max_sq_norm < 2**52 else np.int64
        self.queries = to_matrix(anchors["vector"]).astype(dtype)
        self.vectors = to_matrix(self.rows["vector"]).astype(dtype)
        self.labels = [table["label"].to_numpy() for table in (anchors, self.rows)]
        self.numbers = [table["row"].to_numpy() for table in (anchors, self.rows)]

        windows = anchors["windows"].combine_chunks()
        self.owners = pc.list_parent_indices(windows).to_numpy()
        self.lows, self.highs = (
            windows.flatten().field(name).to_numpy() for name in ("low", "high")
        )
        self.scores = np.full((len(self.owners), k), NO_SCORE)
        self.places = np.zeros((len(self.owners), k), np.int64)
        self.n_scored = 0

    def floors(self) -> np.ndarray:
        """Return the minimum score a row needs to enter each window's current top k."""
        return np.maximum(self.lows, self.scores[:, -1])

    def scan(self, windows: np.ndarray, row_indices: np.ndarray) -> None:
        """Score the given rows against the given windows' anchors and update each window's top k."""
        anchors, inverse = np.unique(self.owners[windows], return_inverse=True)
        scores = (self.queries[anchors] @ self.vectors[row_indices].T).astype(np.int64)
        self.n_scored += scores.size
        labels_match = self.labels[0][anchors, None] == self.labels[1][row_indices]
        is_self = self.numbers[0][anchors, None] == self.numbers[1][row_indices]
        scores = np.where(
            (labels_match != self.same_label) | is_self, NO_SCORE - 1, scores
        )[inverse]
        min_scores = np.maximum(self.lows[windows], self.scores[windows, -1])
        in_range = (scores >= min_scores[:, None]) & (
            scores <= self.highs[windows, None]
        )
        has_hits = in_range.any(axis=1)
        if not has_hits.any():
            return

        windows = windows[has_hits]
        scores = np.where(in_range[has_hits], scores[has_hits], NO_SCORE)
        top_scores = [self.scores[windows]]
        top_rows = [self.places[windows]]
        idx = np.arange(len(windows))
        for _ in range(min(self.scores.shape[1], in_range.sum(axis=1).max())):
            best_cols = scores.argmax(axis=1)
            top_scores.append(scores[idx, best_cols])
            top_rows.append(row_indices[best_cols])
            scores[idx, best_cols] = NO_SCORE
        top_scores = np.column_stack(top_scores)
        top_rows = np.column_stack(top_rows)
        order = np.lexsort((top_rows, -top_scores))[:, : self.scores.shape[1]]
        self.scores[windows] = np.take_along_axis(top_scores, order, axis=1)
        self.places[windows] = np.take_along_axis(top_rows, order, axis=1)

    def run(self, codebooks: list[np.ndarray]) -> None:
        """Probe cells until no remaining cell can improve any window's top k.

        In each iteration, every anchor pops a batch of cells from its own heap, and the batch size
        doubles. Anchors that probe the same cell share one matrix multiplication.
        """
        uppers, lowers, codes = [], [], []
        for subspace, (queries, codebook) in enumerate(
            zip(_split_subspaces(self.queries), codebooks)
        ):
            used_codes, row_codes = np.unique(
                self.rows[f"code_{subspace}"], return_inverse=True
            )
            radii = np.zeros(len(used_codes))
            np.maximum.at(
                radii, row_codes, self.rows[f"distance_{subspace}"].to_numpy()
            )
            # Pad the radii well beyond floating-point error, so that tied rows are never pruned.
            radii += 1e-9 * (radii + np.linalg.norm(codebook[used_codes], axis=1))
            max_error = np.outer(np.linalg.norm(queries, axis=1), radii)
            uppers.append(queries @ codebook[used_codes].T + max_error)
            lowers.append(uppers[-1] - 2 * max_error)
            codes.append(row_codes)
        width = uppers[1].shape[1]
        cell_ids = codes[0] * width + codes[1]
        rows_by_cell = np.argsort(cell_ids, kind="stable")
        offsets = np.searchsorted(
            cell_ids[rows_by_cell], np.arange(uppers[0].shape[1] * width + 1)
        )

        orders = [np.argsort(-upper, axis=1) for upper in uppers]
        sorted_uppers = [
            np.take_along_axis(*pair, axis=1).tolist() for pair in zip(uppers, orders)
        ]
        heaps, n_probes = list(map(cells_by_bound, *sorted_uppers)), 8
        is_active = self.lows <= self.highs
        while len(active_anchors := np.unique(self.owners[is_active])):
            probes = np.array(
                [
                    list(itertools.islice(heaps[anchor], n_probes))
                    for anchor in active_anchors
                ]
            )
            if not probes.size:
                break
            first_codes, second_codes = (
                order[active_anchors[:, None], probes[:, :, 1 + subspace].astype(int)]
                for subspace, order in enumerate(orders)
            )
            is_probed = np.zeros((len(offsets) - 1, len(self.queries)), bool)
            is_probed[first_codes * width + second_codes, active_anchors[:, None]] = (
                True
            )
            for cell in np.flatnonzero(is_probed.any(axis=1) & (np.diff(offsets) > 0)):
                i, j = divmod(cell, width)
                upper, lower = (
                    b[0][self.owners, i] + b[1][self.owners, j]
                    for b in (uppers, lowers)
                )
                can_improve = (
                    is_active & (upper >= self.floors()) & (lower <= self.highs)
                )
                windows = np.flatnonzero(is_probed[cell, self.owners] & can_improve)
                row_indices = rows_by_cell[offsets[cell] : offsets[cell + 1]]
                batch_size = max(1, SCORES_PER_STEP // len(row_indices))
                for start in range(0, len(windows), batch_size):
                    self.scan(windows[start : start + batch_size], row_indices)

            last_bounds = np.full(len(self.queries), -np.inf)
            last_bounds[active_anchors] = probes[:, -1, 0]
            is_active &= last_bounds[self.owners] >= self.floors()
            n_probes *= 2

    def found(self) -> pa.Table:
        windows, ranks = np.nonzero(self.scores > NO_SCORE)
        anchor_indices = self.owners[windows]
        return pa.table(
            {
                "anchor_row": self.numbers[0][anchor_indices],
                "slot": windows - np.searchsorted(self.owners, anchor_indices),
                "vec_id": self.rows["vec_id"].take(self.places[windows, ranks]),
                "score": self.scores[windows, ranks],
            }
        )


@dataclass(frozen=True)
class MultiIndex:
    """Materialised rows, each with a `row` id and its codeword and distance to it per subspace."""

    rows: DataFrame
    n_rows: int
    codebooks: list[np.ndarray]

    def search(
        self, anchors: DataFrame, n_anchors: int, k: int, same_label: bool
    ) -> DataFrame:
        """Find the top-k rows in each score window, excluding the anchor itself.

        Returns `anchor_row`, `slot` (the zero-based window index), `rank`, `vec_id` and `score`.
        Rows are ranked by descending inner product, with ties broken by the smaller id.

        Args:
            anchors: rows of the index with a `windows` array, each element a struct of inclusive
                `low` and `high` score bounds.
            same_label: whether to search rows with the anchor's label or rows with other labels.
        """
        n_cores = anchors.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(1, math.ceil(n_anchors / ANCHORS_PER_BLOCK))
        n_shards = max(
            math.ceil(n_cores / n_blocks), math.ceil(self.n_rows / ROWS_PER_SHARD)
        )
        codebooks = self.codebooks

        def assign_tiles(
            df: DataFrame, n_buckets: int, n_replicas: int, strides: tuple[int, int]
        ) -> DataFrame:
            offset = pmod(xxhash64("row"), lit(n_buckets)) * strides[0]
            replicated = df.withColumn(
                "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            return replicated.withColumn(
                "tile", offset + col("copy").cast("long") * strides[1]
            )

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(block) or not len(shard):
                empty = np.zeros(0, np.int64)
                return pa.table(
                    dict.fromkeys(["anchor_row", "slot", "vec_id", "score"], empty)
                )
            search = _ShardSearch(block, shard, k, same_label)
            search.run(codebooks)
            return search.found()

        # An explicit partition count stops AQE from coalescing small but compute-heavy tiles.
        n_tasks = min(4 * n_blocks * n_shards, 64 * n_cores)
        blocks = assign_tiles(anchors, n_blocks, n_shards, (n_shards, 1)).repartition(
            n_tasks, "tile"
        )
        shards = assign_tiles(self.rows, n_shards, n_blocks, (1, n_shards)).repartition(
            n_tasks, "tile"
        )
        rank_spec = Window.partitionBy("anchor_row", "slot").orderBy(
            desc("score"), "vec_id"
        )
        return (
            blocks.groupBy("tile")
            .cogroup(shards.groupBy("tile"))
            .applyInArrow(
                search_tile, "anchor_row long, slot long, vec_id long, score long"
            )
            .withColumn("rank", row_number().over(rank_spec))
            .filter(col("rank") <= k)
        )


def build_index(
    rows: DataFrame, n_codewords: int = 16, sample_size: int = 4096
) -> MultiIndex:
    """Index all rows with a valid integer `vector`, passing other columns through.

    The codebooks are fitted on a random sample of at most `sample_size` rows. They only affect how
    many cells a search can prune, never its results.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = (
        rows.withColumn("squared_length", squared_norm)
        .checkpoint()
        .filter(is_finite(col("vector")) & (col("squared_length") < MAX_SQUARED_NORM))
    )
    n_dims, n_rows = get_modal_length(rows, "vector")
    rows = rows.filter(size("vector") == n_dims)
    fraction = min(1.0, sample_size / max(n_rows, 1))
    sample = (
        rows.select("vector")
        .sample(fraction, seed=0)
        .limit(sample_size)
        .toArrow()["vector"]
    )
    points = to_matrix(sample) if len(sample) else np.zeros((1, n_dims))
    codebooks = [
        _fit_codebook(subvectors, n_codewords)
        for subvectors in _split_subspaces(points)
    ]

    @arrow_udf("code_0 long, distance_0 double, code_1 long, distance_1 double")
    def encode(vectors: pa.Array) -> pa.Array:
        columns = {}
        for subspace, (points, codebook) in enumerate(
            zip(_split_subspaces(to_matrix(vectors)), codebooks)
        ):
            columns[f"code_{subspace}"] = codes = _find_nearest_codewords(
                points, codebook
            )
            columns[f"distance_{subspace}"] = np.linalg.norm(
                points - codebook[codes], axis=1
            )
        return pa.record_batch(columns).to_struct_array()

    encoded = rows.withColumns(
        {"row": monotonically_increasing_id(), "cell": encode("vector")}
    )
    index_rows = materialise(
        encoded.select(*rows.columns, "row", "cell.*"), "multi_index"
    )
    return MultiIndex(index_rows, n_rows, codebooks)


# Mining


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    n_codewords: int = 16,
) -> DataFrame:
    """For each of an anchor's top positives, find the top negatives that score just below it.

    `embeddings` must have a `vec_id`, a `label` and an integer `vector`. Scores are inner products.
    An anchor's positives are the highest-scoring other rows with the same label. The negatives for
    a positive are the highest-scoring rows with a different label that score between `min_percent`
    and 100 percent of it, which makes them hard but unlikely to be false negatives. A positive that
    scores below 0 gets no negatives. Ties are broken by the smaller id. Returns `anchor_id`,
    `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    A row is excluded if its id, label or vector is null, or if its vector is empty, contains a null,
    differs from the most common dimension or has a norm of 2^28 or more (scores would overflow).
    Rows are not deduplicated. Other columns are only used to evaluate `is_anchor`, and empty input
    returns no rows.
    """
    if min(n_positives, n_negatives, n_codewords) < 1 or not 0 <= min_percent < 100:
        raise ValueError(
            "the counts must be positive, and min_percent from 0 to below 100"
        )
    rows = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull()
    ).select(
        col("vec_id").cast("long"),
        xxhash64("label").alias("label"),
        col("vector").cast("array<long>"),
        is_anchor.alias("is_anchor"),
    )
    index = build_index(rows, n_codewords)
    anchors = index.rows.filter(col("is_anchor")).checkpoint()
    n_anchors = anchors.count()

    unbounded = struct(lit(NO_SCORE + 1).alias("low"), lit(-NO_SCORE).alias("high"))
    hits = index.search(
        anchors.withColumn("windows", array(unbounded)), n_anchors, n_positives, True
    )
    positives = (
        hits.groupBy(col("anchor_row").alias("row"))
        .agg(
            sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
                "positives"
            )
        )
        .join(anchors, "row")
        .checkpoint()
    )

    def build_negative_window(score: Column) -> Column:
        # Integer division truncates towards 0, so add 99 to round the lower bound up.
        low = call_function("div", min_percent * score + 99, lit(100))
        return struct(
            when(score >= 0, low).otherwise(0).alias("low"), score.alias("high")
        )

    queries = positives.withColumn(
        "windows", transform("positives.score", build_negative_window)
    )
    negatives = index.search(queries.drop("positives"), n_anchors, n_negatives, False)
    positive_pairs = positives.select(
        col("row").alias("anchor_row"),
        col("vec_id").alias("anchor_id"),
        posexplode("positives").alias("slot", "positive"),
    )
    return negatives.join(positive_pairs, ["anchor_row", "slot"]).select(
        "anchor_id",
        col("positive.vec_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        col("positive.score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add label noise and mine hard negatives from all embeddings, with every 100th as an anchor."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = col("label").cast("long")
    is_shifted = col("vec_id") % SHIFT_EVERY == 0
    noisy_embeddings = embeddings.select(
        "vec_id",
        when(is_shifted, (label + 1) % N_LABELS).otherwise(label).alias("label"),
        quantise(col("embedding"), SCALE).alias("vector"),
    )
    return mine_hard_negatives(noisy_embeddings, col("vec_id") % ANCHOR_EVERY == 0)
