"""Top-k inner product search within one task, using product blocks and early termination.

Products are partitioned into blocks of similar norm and direction. A block's upper bound is the
score of its longest vector at the nearest edge of its bounding cone (Teflioudi et al., 2015; Ram and
Gray, 2012). A query scans blocks in descending bound order and stops at the first whose bound is
below its k-th score, so the fraction of products scored decreases as the catalog grows.

Every product is indexed in two blocks. One is based on its dense vector alone, and is used by queries
with no affinity to its category. The other is built within its category, and is used by queries with
such an affinity. An affinity of negative infinity excludes a category.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislerank.functions.matrices import to_matrix
from aislerank.settings import TIE_DECIMALS

PRODUCTS_PER_BLOCK = 256
MAX_BLOCKS_PER_ROUND = 8
SCORES_PER_STEP = 2**22
# Tolerance applied to bounds, so that rounding error never prunes a tied product.
TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS


def partition_into_cones(
    points: np.ndarray, size: int
) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
    """Bisect the points by norm or direction until each partition has at most `size` points.

    Returns the partitions' point indices and their bounding cones, as `axis`, `half_angle`,
    `min_length` and `max_length` arrays.
    """
    norms = np.linalg.norm(points, axis=1)
    directions = points / np.maximum(norms, 1e-300)[:, None]
    coordinates = np.column_stack([np.log2(norms + 1e-15), directions])
    pending, partitions = [np.arange(len(points))], []
    while pending:
        indices = pending.pop()
        if len(indices) > size:
            split_dim = coordinates[indices].var(axis=0).argmax()
            order = np.argsort(coordinates[indices, split_dim], kind="stable")
            pending += np.array_split(indices[order], 2)
        else:
            partitions.append(indices)

    axes = np.array([directions[indices].sum(axis=0) for indices in partitions])
    axes /= np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1e-300)
    cosines = [
        (directions[indices] @ axis).min() for indices, axis in zip(partitions, axes)
    ]
    return partitions, {
        "axis": axes,
        "half_angle": np.arccos(np.clip(np.array(cosines) - 1e-12, -1, 1)),
        "min_length": np.array([norms[indices].min() for indices in partitions]),
        "max_length": np.array([norms[indices].max() for indices in partitions]),
    }


def compute_cone_upper_bounds(
    cones: dict[str, np.ndarray],
    vectors: np.ndarray,
    affinities: np.ndarray,
    angle_factor: float,
) -> np.ndarray:
    """Compute an upper bound on each query's score in each cone.

    The first coordinate of a cone's axis is the category dimension.

    Args:
        affinities: each query's affinity per cone; NaN for a cone that the query should skip.
        angle_factor: the fraction of each cone's angle to use. At 0, only its axis is used.
    """
    parallel = vectors @ cones["axis"][:, 1:].T + affinities * cones["axis"][:, 0]
    squared_norms = (vectors**2).sum(axis=1, keepdims=True) + affinities**2
    norms = np.sqrt(squared_norms)
    orthogonal = np.sqrt(np.abs(squared_norms - parallel**2))
    cosines = np.cos(angle_factor * cones["half_angle"])
    sines = np.sin(angle_factor * cones["half_angle"])
    unit_bounds = np.where(
        parallel >= norms * cosines, norms, parallel * cosines + orthogonal * sines
    )
    return np.fmax(
        np.maximum(
            unit_bounds * cones["max_length"], unit_bounds * cones["min_length"]
        ),
        -np.inf,
    )


def flatten_affinities(queries: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten the queries' `affinities` maps into arrays of row indices, categories and weights."""
    entry_type = pa.list_(pa.struct([("key", pa.string()), ("value", pa.float64())]))
    entries = queries["affinities"].combine_chunks().cast(entry_type)
    categories, weights = entries.flatten().flatten()
    return pc.list_parent_indices(entries).to_numpy(), categories, weights.to_numpy()


class BlockSearch:
    """In-memory block index of products. `n_scored` counts the query-product pairs scored."""

    def __init__(self, products: pa.Table):
        products = products.sort_by("product_id")
        encoded = products["category"].combine_chunks().dictionary_encode()
        self.ids = products["product_id"]
        self.categories = encoded.dictionary
        self.n_scored = 0
        codes = encoded.indices.to_numpy()
        weights = products["category_weight"].to_numpy()
        vectors = to_matrix(products["vector"])

        # A shelf is a group of categories. Shelf 0 contains all products, each large category
        # gets its own shelf, and small categories are bucketed together.
        sizes = np.bincount(codes)
        is_small = sizes < PRODUCTS_PER_BLOCK // 4
        buckets = (sizes * is_small).cumsum() // (PRODUCTS_PER_BLOCK // 2)
        shelves = np.where(is_small, buckets, -1 - np.arange(len(sizes)))
        self.shelf_of = 1 + np.unique(shelves, return_inverse=True)[1]
        shelf_order = np.argsort(self.shelf_of[codes], kind="stable")
        groups = np.split(
            shelf_order, np.flatnonzero(np.diff(self.shelf_of[codes[shelf_order]])) + 1
        )

        self.blocks, cones = [], []
        for shelf, group in enumerate([np.arange(len(codes)), *groups]):
            points = np.column_stack([weights[group] * (shelf > 0), vectors[group]])
            partitions, shelf_cones = partition_into_cones(points, PRODUCTS_PER_BLOCK)
            cones.append(shelf_cones | {"shelf": np.full(len(partitions), shelf)})
            for indices in (group[partition] for partition in partitions):
                self.blocks.append(
                    (indices, vectors[indices].T, codes[indices], weights[indices])
                )
        self.cones = {
            name: np.concatenate([chunk[name] for chunk in cones]) for name in cones[0]
        }

    def _score(
        self, block: int, vectors: np.ndarray, affinities: np.ndarray
    ) -> np.ndarray:
        """Score one block, returning -inf for pairs that are scored in the product's other block."""
        _, transposed, codes, weights = self.blocks[block]
        scores = vectors @ transposed
        block_affinities = affinities.take(codes, axis=1)
        self.n_scored += scores.size
        if self.cones["shelf"][block] == 0:
            return np.where(np.isnan(block_affinities), scores, -np.inf)
        return np.fmax(scores + block_affinities * weights, -np.inf)

    def _search(self, queries: pa.Table, k: int) -> list[np.ndarray]:
        """Return the query rows, product indices and scores of each query's top k, in rank order."""
        vectors = to_matrix(queries["vector"])
        min_scores = queries["floor"].to_numpy().copy()
        rows, categories, weights = flatten_affinities(queries)
        codes = pc.index_in(categories, self.categories).fill_null(-1).to_numpy()
        rows, codes, weights = (
            entries[codes >= 0] for entries in (rows, codes, weights)
        )
        affinities = np.full((len(queries), len(self.categories)), np.nan)
        shelf_affinities = np.full((len(queries), self.shelf_of.max() + 1), np.nan)
        affinities[rows, codes], shelf_affinities[:, 0] = weights, 0.0
        np.fmax.at(
            shelf_affinities,
            (rows, self.shelf_of[codes]),
            np.where(weights > -np.inf, weights, np.nan),
        )
        bounds = compute_cone_upper_bounds(
            self.cones, vectors, shelf_affinities[:, self.cones["shelf"]], 1.0
        )
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        product_indices = np.concatenate([block[0] for block in self.blocks])
        block_offsets = np.cumsum([0] + [len(block[0]) for block in self.blocks])

        candidates = [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        top_scores = np.full((len(queries), k), -np.inf)
        start = 0
        while start < len(self.blocks):
            stop = start + min(start + 2, MAX_BLOCKS_PER_ROUND)
            rows, steps = np.nonzero(
                bounds[:, start:stop] > min_scores[:, None] - TIE_MARGIN
            )
            if not len(rows):
                break
            active_rows, inverse = np.unique(rows, return_inverse=True)
            scores = np.full(
                (len(active_rows), stop - start, PRODUCTS_PER_BLOCK), -np.inf
            )
            blocks = order[rows, start + steps]
            block_order = np.argsort(blocks, kind="stable")
            for group in np.split(
                block_order, np.flatnonzero(np.diff(blocks[block_order])) + 1
            ):
                block_scores = self._score(
                    blocks[group[0]], vectors[rows[group]], affinities[rows[group]]
                )
                scores[inverse[group], steps[group], : block_scores.shape[1]] = (
                    block_scores
                )

            merged_scores = np.hstack(
                [top_scores[active_rows], scores.reshape(len(active_rows), -1)]
            )
            merged_scores.partition(-k, axis=1)
            top_scores[active_rows] = merged_scores[:, -k:]
            min_scores[active_rows] = np.maximum(
                min_scores[active_rows], merged_scores[:, -k]
            )
            hits = np.nonzero(scores > min_scores[active_rows, None, None] - TIE_MARGIN)
            rows = active_rows[hits[0]]
            products = product_indices[
                block_offsets[order[rows, start + hits[1]]] + hits[2]
            ]
            candidates = list(
                map(np.append, candidates, (rows, products, scores[hits]))
            )
            start = stop
            if len(candidates[0]) > 4 * k * len(queries):
                candidates = _select_top_k(*candidates, min_scores, k)
        return _select_top_k(*candidates, min_scores, k)

    def best(
        self, queries: pa.Table, keys: list[str], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k products with `rank` and `score`, omitting any below its `floor`."""
        width = max(
            len(self.blocks),
            len(self.categories),
            MAX_BLOCKS_PER_ROUND * PRODUCTS_PER_BLOCK,
        )
        batch_size = max(1, SCORES_PER_STEP // width)
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            rows, products, scores = self._search(batch, k)
            yield from (
                batch.select(keys)
                .take(rows)
                .append_column("rank", pa.array(rank_within_rows(rows), pa.int32()))
                .append_column("product_id", self.ids.take(products))
                .append_column("score", pa.array(scores))
                .to_batches()
            )


def rank_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based position among equal row indices, which must be sorted."""
    return np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)


def _select_top_k(
    rows: np.ndarray,
    products: np.ndarray,
    scores: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    indices = np.flatnonzero(scores > min_scores[rows] - TIE_MARGIN)
    indices = indices[
        np.lexsort(
            (products[indices], -scores[indices].round(TIE_DECIMALS), rows[indices])
        )
    ]
    indices = indices[rank_within_rows(rows[indices]) <= k]
    return [rows[indices], products[indices], scores[indices]]
