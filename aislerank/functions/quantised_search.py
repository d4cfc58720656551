"""Approximate top-k search over an inverted file (IVF) index of 8-bit codes (Jegou et al., 2011).

Products, queries and cells are as in `vector_search`, but the cells are much smaller. Each cell
scalar-quantises its products to one byte per coordinate, scaled to the cell's minimum and maximum. A
query probes a fixed number of cross-category cells and the same number within its own categories.
Cell size, and therefore query cost, grows with the square root of the catalog size.

The scores are approximate, and intended for selecting candidates that the caller rescores with the
original vectors.

A small enough index is broadcast, which avoids shuffling the queries. Otherwise the queries are
shuffled to the runs (groups of cells) that contain their cells. Both paths give the same results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    octet_length,
    row_number,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema

from aislerank.functions.block_search import SCORES_PER_STEP, rank_within_rows
from aislerank.functions.concurrency import ensure_min_partitions, tasks_for
from aislerank.functions.joins import cut_into_tiles
from aislerank.functions.matrices import from_matrix, to_matrix
from aislerank.functions.vector_search import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_DENSE_TILE,
    compute_cell_upper_bounds,
    broadcast_cones,
    build_cells,
    result_schema,
)

MIN_PRODUCTS_PER_CELL = 256
PRODUCTS_PER_RUN = 65_536
# A query probes this many cross-category cells, and this many cells of its own split categories.
N_PROBES = 16
# Cells are ranked by the best score within this fraction of their cone's angle, favouring wide cones.
PROBE_ANGLE_FACTOR = 0.2
# Maximum number of cells from split shelves (category groups), which bounds the cone broadcast size.
MAX_CONES = 250_000


def is_quantised(index: DataFrame) -> bool:
    """Return whether the index was built by `quantise_products`."""
    return "codes" in index.columns


def _encode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cells in filter(len, batches):
        products = pa.RecordBatch.from_struct_array(cells["products"].flatten())
        sizes = pc.list_value_length(cells["products"]).to_numpy()
        offsets = np.append(0, sizes.cumsum()).astype(np.int32)
        points = np.column_stack(
            [products["category_weight"], to_matrix(products["vector"])]
        )
        low = np.minimum.reduceat(points, offsets[:-1])
        step = (np.maximum.reduceat(points, offsets[:-1]) - low) / 255
        codes = (points - low.repeat(sizes, 0)) / np.where(step > 0, step, 1).repeat(
            sizes, 0
        )
        codes = np.split(np.rint(codes).astype(np.uint8), offsets[1:-1])
        yield (
            cells.drop_columns("products")
            .append_column("low", from_matrix(low))
            .append_column("step", from_matrix(step))
            .append_column(
                "codes",
                pa.array([cell_codes.tobytes() for cell_codes in codes], pa.binary()),
            )
            .append_column(
                "product_ids", pa.ListArray.from_arrays(offsets, products["product_id"])
            )
        )


def quantise_products(products: DataFrame, k: int) -> DataFrame:
    """Build a checkpointed index, one row per cell, for `search_quantised_index` with up to k results.

    A product's category weight and vector are approximately `low` + `step` * its bytes in `codes`.
    The index can be written and read like any table.
    """
    n_products = products.count()
    cell_size = max(
        MIN_PRODUCTS_PER_CELL,
        2 * k,
        math.isqrt(n_products) // 2,
        8 * n_products // MAX_CONES,
    )
    cells = build_cells(products, k, cell_size, max(PRODUCTS_PER_RUN, cell_size))
    schema = f"""{cells.drop("products").schema.toDDL()}, low array<double>, step array<double>,
        codes binary, product_ids array<string>"""
    return cells.mapInArrow(_encode_cells, schema).checkpoint()


def select_probes(
    queries: pa.Table, cones: pa.Table, key: str, n_probes: int
) -> Iterator[pa.Table]:
    """Yield tables with one row per query and `cell` to probe, including the cell's `run`.

    A query's probes are never split across tables. The first element of `vector` is the query's
    affinity to the cell's category. The `floor` column is passed through if present.
    """
    is_cross_category = pc.equal(cones["shelf"], "*").to_numpy()
    batch_size = max(1, SCORES_PER_STEP // 4 // len(cones))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        cell_scores, affinities, unsplit_probes = compute_cell_upper_bounds(
            batch, cones, PROBE_ANGLE_FACTOR
        )
        is_selected = np.zeros(cell_scores.shape, bool)
        for cell_group in map(np.flatnonzero, (is_cross_category, ~is_cross_category)):
            if n := min(n_probes, len(cell_group)):
                top_indices = (
                    cell_scores[:, cell_group].round(9).argpartition(-n, axis=1)[:, -n:]
                )
                np.put_along_axis(is_selected, cell_group[top_indices], True, axis=1)
        rows, cells = np.nonzero(is_selected & np.isfinite(cell_scores))
        weights = np.append(affinities[rows, cells], unsplit_probes["affinity"])
        rows = np.append(rows, unsplit_probes["row"])
        cell_columns = {
            name: pa.chunked_array(
                [*cones[name].take(cells).chunks, *unsplit_probes["cell"].chunks],
                pa.string(),
            )
            for name in ("run", "cell")
        }
        vectors = np.column_stack([weights, to_matrix(batch["vector"])[rows]])
        query_columns = {
            name: batch[name].take(rows)
            for name in (key, "floor")
            if name in batch.column_names
        }
        yield pa.table(
            {**query_columns, **cell_columns, "vector": from_matrix(vectors)}
        )


class QuantisedCellScanner:
    """In-memory cells of a quantised index, padded to equal size for vectorised scanning."""

    def __init__(self, cells: pa.Table):
        self.names = cells["cell"].combine_chunks()
        flat_ids = pc.list_flatten(cells["product_ids"])
        self.ids = pc.unique(flat_ids).sort()
        self.low = to_matrix(cells["low"])
        self.step = to_matrix(cells["step"])
        sizes = pc.list_value_length(cells["product_ids"]).to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        self.products = np.full(valid_mask.shape, -1, np.int32)
        self.products[valid_mask] = pc.index_in(flat_ids, self.ids).to_numpy()
        codes = np.frombuffer(b"".join(cells["codes"].to_pylist()), np.uint8)
        self.codes = np.zeros((self.low.shape[1], *valid_mask.shape), np.uint8)
        self.codes[:, valid_mask] = codes.reshape(len(flat_ids), -1).T

    def _scan(
        self, rows: np.ndarray, cells: np.ndarray, vectors: np.ndarray, k: int
    ) -> list:
        """Return the query rows, product indices and scores of the top k probed, in rank order."""
        products = self.products[cells]
        offsets = (
            (vectors * self.low[cells]).sum(axis=1, keepdims=True).astype(np.float32)
        )
        scores = np.where(products < 0, np.float32(-np.inf), offsets)
        # Accumulate one coordinate at a time so that rounding does not depend on query batching.
        for codes, weights in zip(
            self.codes, (vectors * self.step[cells]).astype(np.float32).T
        ):
            scores += codes[cells] * weights[:, None]

        # Any cell's k-th score is a lower bound for the top k, so most scores need no sorting.
        min_scores = np.full(rows[-1] + 1, np.finfo(np.float32).min)
        if scores.shape[1] >= k:
            np.maximum.at(min_scores, rows, np.partition(scores, -k, axis=1)[:, -k])
        hits = np.nonzero(scores >= min_scores[rows, None])
        rows = rows[hits[0]]
        products = products[hits]
        scores = scores[hits]
        order = np.lexsort((products, -scores, rows))
        # Deduplicate products found in both of their cells, keeping the higher score.
        pair_keys = rows[order].astype(np.int64) * len(self.ids) + products[order]
        order = order[np.sort(np.unique(pair_keys, return_index=True)[1])]
        order = order[rank_within_rows(rows[order]) <= k]
        return [rows[order], products[order], scores[order]]

    def best(self, probes: pa.Table, key: str, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k products from the `select_probes` cells loaded in this scanner."""
        probes = probes.filter(pc.is_in(probes["cell"], self.names)).sort_by(key)
        if not len(probes):
            return
        query_keys = probes[key].combine_chunks().dictionary_encode()
        rows = query_keys.indices.to_numpy()
        cells = pc.index_in(probes["cell"], self.names).to_numpy()
        vectors = to_matrix(probes["vector"])
        batch_size = SCORES_PER_STEP // 8 // self.products.shape[1]
        batch_starts = np.unique(np.searchsorted(rows, rows[:: max(batch_size, 1)]))
        for indices in np.split(np.arange(len(rows)), batch_starts[1:]):
            result_rows, products, scores = self._scan(
                rows[indices], cells[indices], vectors[indices], k
            )
            if "floor" in probes.column_names:
                mask = (
                    scores
                    >= probes["floor"]
                    .take(np.searchsorted(rows, result_rows))
                    .to_numpy()
                )
                result_rows = result_rows[mask]
                products = products[mask]
                scores = scores[mask]
            yield pa.record_batch(
                {
                    key: query_keys.dictionary.take(result_rows),
                    "rank": pa.array(rank_within_rows(result_rows), pa.int32()),
                    "product_id": self.ids.take(products),
                    "score": scores.astype(np.float64),
                }
            )


def _scan_by_run(
    queries: DataFrame, index: DataFrame, key: str, k: int, n_probes: int
) -> DataFrame:
    """Search by shuffling the probes to the runs that contain their cells, salting skewed runs."""
    cones = broadcast_cones(index)
    schema = result_schema(queries, [key])
    arrow_schema = to_arrow_schema(schema)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes in select_probes(pa.table(batch), cones.value, key, n_probes):
                yield from probes.to_batches()

    def scan_tile(probes: pa.Table, cells: pa.Table) -> pa.Table:
        results = (
            QuantisedCellScanner(cells).best(probes, key, k)
            if len(probes) and len(cells)
            else []
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    query_ddl = queries.select(key, "floor").schema.toDDL()
    probes = queries.mapInArrow(
        generate_probes, f"{query_ddl}, run string, cell string, vector array<double>"
    )
    probes, cells = cut_into_tiles(
        probes, index, "run", [key], ["cell"], ROWS_PER_DENSE_TILE
    )
    tile_keys = ["run", "tile_row", "tile_column"]
    rank_window = Window.partitionBy(key).orderBy(desc("score"), "product_id")
    return (
        probes.groupBy(*tile_keys)
        .cogroup(cells.groupBy(*tile_keys))
        .applyInArrow(scan_tile, schema)
        .repartition(tasks_for(queries.sparkSession, 2 * k * queries.count()), key)
        .groupBy(key, "product_id")
        .agg(F.max("score").alias("score"))
        .select(
            key, row_number().over(rank_window).alias("rank"), "product_id", "score"
        )
        .where(col("rank") <= k)
    )


def search_quantised_index(
    queries: DataFrame, index: DataFrame, key: str, k: int, n_probes: int = N_PROBES
) -> DataFrame:
    """Return each query's approximate top k as its key, `rank`, `product_id` and estimated `score`.

    Each query gets k distinct products, or the entire catalog if it is smaller. The queries should
    be checkpointed and have unique, non-null keys. If they have a `floor` column, products with an
    estimated score below it are dropped.

    Args:
        index: the output of `quantise_products` for the catalog, built for at least this k.
        n_probes: at least 2. More probes improve recall at a higher cost.
    """
    spark = queries.sparkSession
    schema = result_schema(queries, [key])
    floor_column = (
        "floor" if "floor" in queries.columns else lit(-math.inf).alias("floor")
    )
    queries = ensure_min_partitions(
        queries.select(key, "affinities", "vector", floor_column), [key]
    )
    # Each task pads every cell to the largest size, using one byte per coordinate and four per product.
    padded_bytes = count("*") * F.max(size("product_ids") * (size("low") + 4))
    text_bytes = F.sum(
        octet_length(concat_ws("....", "shelf", "run", "cell", "product_ids"))
    )
    (n_bytes,) = index.agg(padded_bytes + text_bytes + F.sum(24 * size("low"))).first()
    if n_bytes is None:
        return spark.createDataFrame([], schema)
    if n_bytes > MAX_BROADCAST_BYTES:
        return _scan_by_run(queries, index, key, k, n_probes)
    broadcast_index = spark.sparkContext.broadcast(index.toArrow())
    cones = broadcast_cones(index)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = None
        for batch in batches:
            scanner = scanner or QuantisedCellScanner(broadcast_index.value)
            for probes in select_probes(pa.table(batch), cones.value, key, n_probes):
                yield from scanner.best(probes, key, k)

    return queries.mapInArrow(scan_partition, schema)
