"""Find each query's top-k products by inner product, without materialising the cross join.

Products have a `category`, a non-negative `category_weight` and a dense `vector`. Queries have
`affinities`, a map from category to weight, and a `vector` of the same dimension. A pair's score is

    affinities[category] * category_weight + query vector . product vector

which is the inner product with one-hot encoded categories, stored sparsely.

A catalog that passes a size check is broadcast, and each task searches it block by block with early
termination. A larger one is indexed so that the same pruning applies to whole cells of similar
products. It is partitioned into cells twice: across categories and within each category. A query is
first shuffled to its most promising cells to obtain a score threshold, and then only to the cells
whose bounding cone can reach that threshold. It is sent once per run (a group of neighbouring
cells), and only products that reach the threshold are returned.

The results are exact. `quantised_search` approximates them closely at a fraction of the cost.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    row_number,
    sort_array,
    sqrt,
    transform_values,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from aislerank.functions.block_search import (
    SCORES_PER_STEP,
    TIE_MARGIN,
    BlockSearch,
    flatten_affinities,
    compute_cone_upper_bounds,
    partition_into_cones,
)
from aislerank.functions.concurrency import ensure_min_partitions, tasks_for
from aislerank.functions.joins import cut_into_tiles
from aislerank.functions.matrices import from_matrix, to_matrix
from aislerank.functions.statistics import add_running_totals
from aislerank.settings import TIE_DECIMALS

MAX_BROADCAST_PRODUCTS = 250_000
MAX_BROADCAST_BYTES = 64 * 2**20
PRODUCTS_PER_CELL = 8192
CELLS_PER_RUN = 8
ROWS_PER_DENSE_TILE = 8192
# Number of top scores sampled from each probed cell, evenly spaced by rank.
MARKS_PER_PROBE = 10

CONE_COLUMNS = ["half_angle", "min_length", "max_length"]


def build_cells(
    products: DataFrame, k: int, cell_size: int, run_size: int
) -> DataFrame:
    """Return one row per `cell` with its `products`, their bounding cone and their range of norms.

    `shelf` is '*' for a cross-category cell, or else '=' followed by the category. A cell that
    covers its entire shelf uses the shelf as its id. A `run` is a group of neighbouring cells
    built by one task, and is identified by its smallest cell id.
    """
    # Among products with identical features, only the k smallest ids can reach the top k.
    duplicate_window = Window.partitionBy(
        "category", "category_weight", "vector"
    ).orderBy("product_id")
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    orthant = aggregate(
        F.slice("vector", 1, 12), lit(0), lambda acc, x: 2 * acc + (x > 0).cast("int")
    )
    with_sort_keys = (
        products.withColumn("copy", row_number().over(duplicate_window))
        .where(col("copy") <= k)
        .select(
            *products.columns,
            explode(array(lit("*"), concat(lit("="), "category"))).alias("shelf"),
            F.round(log2(squared_norm + 1e-30)).alias("magnitude"),
            orthant.alias("orthant"),
            get("vector", 0).alias("lead"),
            lit(1).alias("n"),
        )
    )
    # This order keeps similar products together, and splitting by row position caps the run size.
    order = ["magnitude", "orthant", "lead", "product_id"]
    run_number = floor(col("n_before") / run_size)
    runs = add_running_totals(with_sort_keys, ["shelf"], order, ["n"]).withColumn(
        "run", run_number
    )

    def split_run(run: pa.Table) -> pa.Table:
        shelf = run["shelf"][0].as_py()
        is_single_cell = run["n_total"][0].as_py() <= cell_size
        run = run.sort_by("product_id").select(
            ["product_id", "category", "category_weight", "vector"]
        )
        weights = run["category_weight"].to_numpy() * (shelf != "*")
        cells, cones = partition_into_cones(
            np.column_stack([weights, to_matrix(run["vector"])]), cell_size
        )
        min_ids = (
            run["product_id"].take([members.min() for members in cells]).to_pylist()
        )
        offsets = np.cumsum([0] + [len(members) for members in cells], dtype=np.int32)
        product_structs = (
            run.take(np.concatenate(cells)).to_struct_array().combine_chunks()
        )
        cell_ids = [
            shelf if is_single_cell else f"/{shelf[0]}{min_id}" for min_id in min_ids
        ]
        return pa.table(
            {
                "cell": cell_ids,
                "shelf": [shelf] * len(cells),
                "run": [min(cell_ids)] * len(cells),
                "axis": from_matrix(cones["axis"]),
                **{name: cones[name] for name in CONE_COLUMNS},
                "products": pa.ListArray.from_arrays(offsets, product_structs),
            }
        )

    return runs.groupBy("shelf", "run").applyInArrow(
        split_run,
        """cell string, shelf string, run string, axis array<double>, half_angle double,
        min_length double, max_length double, products array<struct<product_id: string,
        category: string, category_weight: double, vector: array<double>>>""",
    )


def _get_count_and_broadcast_capacity(products: DataFrame) -> tuple[int, int]:
    """Return the product count and the estimated number of rows that fit in `MAX_BROADCAST_BYTES`."""
    text_bytes = octet_length("product_id") + octet_length("category")
    n_products, row_bytes = products.agg(
        count("*"), coalesce(F.max(8 * F.size("vector") + text_bytes + 64), lit(1))
    ).first()
    return n_products, MAX_BROADCAST_BYTES // row_bytes


def build_product_index(products: DataFrame, k: int) -> DataFrame:
    """Build an index for `search_top_k` that supports up to k results per query.

    Returns checkpointed cells, or the catalog unchanged if it is small enough to broadcast. An
    index can be written and read like any table, and indexing it again is a no-op.
    """
    if "shelf" in products.columns:
        return products
    n_products, max_rows = _get_count_and_broadcast_capacity(products)
    if n_products <= min(MAX_BROADCAST_PRODUCTS, max_rows):
        return products
    # Cells grow with the catalog, so that the cones of multi-cell shelves always fit in a broadcast.
    cell_size = max(PRODUCTS_PER_CELL, math.ceil(8 * n_products / max_rows))
    # A task searches a whole run, so use fewer cells per run for high-dimensional vectors.
    cells_per_run = min(CELLS_PER_RUN, math.ceil(max_rows / cell_size))
    return build_cells(products, k, cell_size, cell_size * cells_per_run).checkpoint()


def broadcast_cones(index: DataFrame, *extra_columns: Column) -> Broadcast:
    """Broadcast the bounding cones of cross-category cells and of multi-cell categories.

    A single-cell category is never pruned and needs no cone, so there may be any number of
    those. The cell size bounds the number of the other cells.
    """
    has_cone = (col("shelf") == "*") | (col("cell") != col("shelf"))
    cones = (
        index.where(has_cone)
        .select("cell", "shelf", "run", "axis", *CONE_COLUMNS, *extra_columns)
        .toArrow()
    )
    return index.sparkSession.sparkContext.broadcast(cones.sort_by("cell"))


def compute_cell_upper_bounds(
    queries: pa.Table, cells: pa.Table, angle_scale: float
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return each query's `compute_cone_upper_bounds` and affinity per cell of `broadcast_cones`.

    Also returns the `row`, `cell` and `affinity` of the queries' categories that have no cone.
    """
    cones = {"axis": to_matrix(cells["axis"])} | {
        name: cells[name].to_numpy() for name in CONE_COLUMNS
    }
    shelves = cells["shelf"].combine_chunks().dictionary_encode()
    is_cross_category = pc.equal(cells["shelf"], "*").to_numpy()
    rows, names, weights = flatten_affinities(queries)
    names = pc.binary_join_element_wise("=", names, "")
    codes = pc.index_in(names, shelves.dictionary).fill_null(-1).to_numpy()
    # Single-cell categories have code -1, which maps to an unused extra column.
    affinities = np.full((len(queries), len(shelves.dictionary) + 1), np.nan)
    affinities[rows, codes] = weights
    affinities = np.where(
        is_cross_category, 0.0, affinities[:, shelves.indices.to_numpy()]
    )
    single_cell_routes = pa.table(
        {"row": rows, "cell": names, "affinity": weights}
    ).filter(codes < 0)
    return (
        compute_cone_upper_bounds(
            cones, to_matrix(queries["vector"]), affinities, angle_scale
        ),
        affinities,
        single_cell_routes,
    )


def _bounding_box_columns() -> list[Column]:
    """Return the `low` and `high` corners of the bounding box of a cell's dense vectors."""
    vectors = col("products.vector")
    return [
        aggregate(
            vectors, vectors[0], lambda acc, vector: zip_with(acc, vector, combine)
        ).alias(name)
        for name, combine in [
            ("low", lambda x, y: least(x, y)),
            ("high", lambda x, y: greatest(x, y)),
        ]
    ]


def compute_box_upper_bounds(
    vectors: np.ndarray, cells: pa.Table, query_idx: np.ndarray, cell_idx: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score of each (query, cell) pair from the cell's bounding box.

    Among vectors with norm at most L, the one of norm L aligned with the query scores highest. A
    vector at distance d from it scores at least d^2 / 2L less per unit of the query's norm.
    """
    norms = np.linalg.norm(vectors, axis=1)
    directions = vectors / np.maximum(norms, 1e-300)[:, None]
    radii = np.maximum(cells["max_length"].to_numpy(), 1e-100)[cell_idx]
    squared_distances = 0.0
    for component, low, high in zip(
        directions.T, to_matrix(cells["low"]).T, to_matrix(cells["high"]).T
    ):
        optimum = component[query_idx] * radii
        squared_distances = (
            squared_distances
            + (optimum - optimum.clip(low[cell_idx], high[cell_idx])) ** 2
        )
    return norms[query_idx] * (radii - squared_distances / (2 * radii))


def _route_queries_to_cells(
    queries: DataFrame, cones_broadcast: Broadcast, only_best: bool
) -> DataFrame:
    """Replicate each query once per `cell` to search, both cross-category and in its own categories.

    The targets are the runs with a cone that can reach the query's `floor` or, with `only_best`,
    the most promising cell of each kind. Cross-category searches exclude the query's own
    categories, so no product is returned twice.
    """

    def route_batch(batch: pa.Table, cells: pa.Table) -> pa.Table:
        bounds, _, single_cell_routes = compute_cell_upper_bounds(
            batch, cells, 0.0 if only_best else 1.0
        )
        thresholds = batch["floor"].to_numpy() - TIE_MARGIN
        selected = bounds > thresholds[:, None]
        is_cross_category = pc.equal(cells["shelf"], "*").to_numpy()
        if only_best:
            best_cells = [
                np.where(mask, bounds, -np.inf).argmax(axis=1)
                for mask in (is_cross_category, ~is_cross_category)
            ]
            selected &= (np.arange(len(cells)) == np.array(best_cells)[:, :, None]).any(
                axis=0
            )
        else:
            rows, columns = np.nonzero(selected & is_cross_category)
            box_bounds = compute_box_upper_bounds(
                to_matrix(batch["vector"]), cells, rows, columns
            )
            selected[rows, columns] = box_bounds > thresholds[rows]
        query_idx, target_idx = np.nonzero(selected)
        target_ids = (
            cells["cell" if only_best else "run"].combine_chunks().dictionary_encode()
        )
        route_keys = np.unique(
            query_idx * len(cells) + target_ids.indices.to_numpy()[target_idx]
        )
        query_idx, target_idx = np.divmod(route_keys, len(cells))
        targets = [
            target_ids.dictionary.take(target_idx),
            *single_cell_routes["cell"].chunks,
        ]
        replicated = batch.take(np.append(query_idx, single_cell_routes["row"]))
        return replicated.append_column("cell", pa.chunked_array(targets, pa.string()))

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = max(1, SCORES_PER_STEP // 16 // len(cones_broadcast.value))
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield from route_batch(
                    pa.table(batch.slice(start, batch_size)), cones_broadcast.value
                ).to_batches()

    # Recomputing the routing on each use is cheaper than storing a copy of the query per target.
    routed_queries = queries.mapInArrow(
        route_partition, queries.withColumn("cell", lit("")).schema
    )
    masked_affinities = transform_values("affinities", lambda _, weight: lit(-math.inf))
    affinities = when(col("cell").rlike(r"^/?\*"), masked_affinities).otherwise(
        col("affinities")
    )
    return routed_queries.withColumn("affinities", affinities)


def result_schema(queries: DataFrame, keys: list[str]) -> StructType:
    """Return the search result schema: the query keys, `rank`, `product_id` and `score`."""
    schema = StructType(
        [StructField(key, queries.schema[key].dataType) for key in keys]
    )
    return (
        schema.add("rank", "integer").add("product_id", "string").add("score", "double")
    )


def search_cells(
    routed_queries: DataFrame,
    products: DataFrame,
    keys: list[str],
    k: int,
    cell_size: int = 0,
) -> DataFrame:
    """Return the query keys and `best`, the query's top k, for each tile of the cells it is routed to.

    Both inputs need a `cell` column, and the queries also a minimum score `floor`. Pairs are scored
    inside tasks. Each entry of `best` has the `score`, the `product_id` and any extra product
    columns. Cells with at most `cell_size` products are never split across tiles.
    """
    payload_schema = products.drop(
        "cell", "category", "category_weight", "vector"
    ).schema
    entry_schema = StructType(
        [StructField(field.name, field.dataType) for field in payload_schema]
    )
    schema = StructType(
        [StructField(key, routed_queries.schema[key].dataType) for key in keys]
    )
    schema.add("best", ArrayType(entry_schema.add("score", "double")))
    arrow_schema = to_arrow_schema(schema)
    payload_columns = payload_schema.names

    def score_tile(tile_queries: pa.Table, tile_products: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_products):
            return arrow_schema.empty_table()
        # Row indices in id order break ties the same way as the ids, and index the payload columns.
        sorted_products = tile_products.sort_by("product_id")
        row_indices = pa.array(np.arange(len(sorted_products)))
        search = BlockSearch(
            sorted_products.drop_columns("product_id").append_column(
                "product_id", row_indices
            )
        )
        payload = sorted_products.select(payload_columns)
        batches = []
        for matches in filter(len, search.best(tile_queries.combine_chunks(), keys, k)):
            starts = np.flatnonzero(matches["rank"].to_numpy() == 1)
            entries = payload.take(matches["product_id"]).append_column(
                "score", matches["score"]
            )
            offsets = np.append(starts, len(matches)).astype(np.int32)
            top_k = pa.ListArray.from_arrays(
                offsets, entries.to_struct_array().combine_chunks()
            )
            query_keys = matches.select(keys).take(starts)
            batches.append(query_keys.append_column("best", top_k).cast(arrow_schema))
        return pa.Table.from_batches(batches, arrow_schema)

    tile_shape = [
        max(ROWS_PER_DENSE_TILE, size) for size in (cell_size // 2, cell_size)
    ]
    query_tiles, product_tiles = cut_into_tiles(
        routed_queries, products, "cell", keys, ["product_id"], *tile_shape
    )
    tile_keys = ["cell", "tile_row", "tile_column"]
    tiles = query_tiles.groupBy(*tile_keys).cogroup(product_tiles.groupBy(*tile_keys))
    return tiles.applyInArrow(score_tile, schema)


def compute_score_threshold(
    tile_results: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Return `to_beat`, a lower bound on each query's k-th best score, from `search_cells` output.

    It is null if no tile returned k products.
    """
    return tile_results.groupBy(*keys).agg(
        F.max(get("best.score", k - 1)).alias("to_beat")
    )


def _compute_joint_score_threshold(
    tile_results: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Like `compute_score_threshold`, but pool scores across result lists, which must be disjoint."""
    step = math.ceil(k / MARKS_PER_PROBE)
    sampled_scores = F.filter("best.score", lambda _, i: i % step == step - 1)
    joint_threshold = get(
        sort_array(flatten(collect_list(sampled_scores)), asc=False), (k - 1) // step
    )
    tile_threshold = F.max(get("best.score", k - 1))
    return tile_results.groupBy(*keys).agg(
        greatest(joint_threshold, tile_threshold).alias("to_beat")
    )


def find_top_k_candidates(
    queries: DataFrame, index: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Return the keys, `product_id` and `score` of candidates for each query's top k above `floor`.

    The index comes from `build_product_index`. If it has cells, the result is a superset of the
    top k; otherwise it is exactly the top k and also includes `rank`.
    """
    queries = ensure_min_partitions(
        queries.select(*keys, "affinities", "vector", "floor"), keys
    )
    if "shelf" not in index.columns:
        catalog = queries.sparkSession.sparkContext.broadcast(index.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search = None
            for batch in batches if len(catalog.value) else ():
                search = search or BlockSearch(catalog.value)
                yield from search.best(pa.table(batch), keys, k)

        return queries.mapInArrow(search_partition, result_schema(queries, keys))

    cones_broadcast = broadcast_cones(index, *_bounding_box_columns())
    cells = index.select("cell", inline("products"))
    probe_results = search_cells(
        _route_queries_to_cells(queries, cones_broadcast, only_best=True),
        cells,
        keys,
        k,
    )
    with_thresholds = (
        queries.join(
            _compute_joint_score_threshold(probe_results, keys, k), keys, "left"
        )
        .withColumn("floor", greatest("to_beat", "floor"))
        .drop("to_beat")
        .checkpoint()
    )
    routed_queries = _route_queries_to_cells(
        ensure_min_partitions(with_thresholds, keys), cones_broadcast, only_best=False
    )
    runs = index.select(col("run").alias("cell"), inline("products"))
    (max_run_size,) = runs.groupBy("cell").count().agg(F.max("count")).first()
    return search_cells(routed_queries, runs, keys, k, max_run_size).select(
        *keys, inline("best")
    )


def search_top_k(
    queries: DataFrame, products: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Return each query's keys with the `rank`, `product_id` and `score` of its top k products.

    Both inputs should be checkpoints or cheap views of them. `products` may also be an index
    from `build_product_index`.
    """
    index = build_product_index(products, k)
    candidates = find_top_k_candidates(
        queries.withColumn("floor", lit(-math.inf)), index, keys, k
    )
    return (
        _deduplicate_and_rank(candidates, queries, keys, k)
        if "shelf" in index.columns
        else candidates
    )


def search_top_k_by_norm(
    queries: DataFrame, products: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Like `search_top_k`, for high-dimensional vectors with skewed norms and no category weights.

    Cones prune little in that case, but norms prune well. The products with the largest norms are
    broadcast and give each query a score threshold. The rest are bucketed by norm, and a query is
    only shuffled to the buckets whose maximum norm can reach that threshold.
    """
    n_products, max_rows = _get_count_and_broadcast_capacity(products)
    n_broadcast = min(MAX_BROADCAST_PRODUCTS, max_rows)
    if n_products <= n_broadcast or n_broadcast < k:
        return search_top_k(queries, products, keys, k)

    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    norms = products.select("product_id", norm.alias("length")).checkpoint()
    # Among zero-norm products, only the k smallest ids can reach the top k.
    zero_norms = norms.where(col("length") == 0).orderBy("product_id").limit(k)
    sorted_norms = norms.where(col("length") > 0).orderBy(desc("length"), "product_id")
    head_ids = broadcast(
        sorted_norms.limit(n_broadcast - k).union(zero_norms).checkpoint()
    )
    head_products = products.join(head_ids, "product_id", "left_semi")
    head_results = search_top_k(queries, head_products, keys, k).checkpoint()

    tail_products = products.join(head_ids, "product_id", "left_anti").withColumn(
        "length", norm
    )
    cell = ceil(log2(greatest("length", lit(TIE_MARGIN))) / 2).alias("cell")
    tail_products = tail_products.where(col("length") > 0).select(
        cell, *products.columns
    )
    buckets = (
        norms.join(head_ids, "product_id", "left_anti")
        .where(col("length") > 0)
        .groupBy(cell)
        .agg(F.max("length").alias("max_length"))
        .checkpoint()
    )
    thresholds = head_results.where(col("rank") == k).select(
        *keys, col("score").alias("floor")
    )
    required_norm = try_divide(col("floor") - TIE_MARGIN, norm)
    (max_tail_norm,) = buckets.agg(coalesce(F.max("max_length"), lit(0.0))).first()
    pending_queries = (
        queries.join(thresholds.hint("shuffle_hash"), keys, "left")
        .withColumn("needed", required_norm)
        .fillna(-math.inf, ["floor", "needed"])
        .where(col("needed") <= max_tail_norm)
        .checkpoint()
    )
    routed_queries = pending_queries.join(
        broadcast(buckets), col("needed") <= col("max_length")
    )
    tail_results = search_cells(
        routed_queries, tail_products, keys, k, n_broadcast
    ).select(*keys, inline("best"))
    return _deduplicate_and_rank(
        head_results.drop("rank").unionByName(tail_results), queries, keys, k
    )


def _deduplicate_and_rank(
    candidates: DataFrame, queries: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Deduplicate each query's candidate products and return the top k by score."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("score", TIE_DECIMALS).desc(), "product_id"
    )
    return (
        candidates.repartition(
            tasks_for(queries.sparkSession, 2 * k * queries.count()), *keys
        )
        .groupBy(*keys, "product_id")
        .agg(F.max("score").alias("score"))
        .select(
            *keys, row_number().over(rank_window).alias("rank"), "product_id", "score"
        )
        .where(col("rank") <= k)
    )
