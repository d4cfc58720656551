"""Find the top-scoring products that appear in several of a profile's neighbour lists.

The overlaps between popular products' lists grow much faster than the number of purchases, so they
are never materialised as rows. Similarities are partitioned by neighbour into shards, and profiles
into tiles, both of bounded size. Each task intersects the lists of one tile within one shard. This
gives it exact scores for those neighbours, so it returns only each profile's top-k candidates.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislerank.functions.block_search import TIE_MARGIN, flatten_affinities
from aislerank.functions.matrices import to_matrix

ENTRIES_PER_SHARD = 2_000_000
LISTS_PER_TILE = 200_000
ENTRIES_PER_STEP = 2**17
BYTES_PER_CHUNK = 2**20

SIMILARITY_COLUMNS = ["product_id", "other_product_id", "similarity"]
CONTENT_COLUMNS = ["product_id", "category", "category_weight", "vector"]
SHARD_CHUNK_SCHEMA = "shard int, start long, n_bytes long, piece binary"
RESULT_SCHEMA = """
    profile string, cross_terms double,
    best array<struct<product_id: string, cf: double, content: double>>
"""


@dataclass(frozen=True)
class Shard:
    """A sparse similarity matrix of all neighbour lists, restricted to a subset of the neighbours.

    Attributes:
        ids: the shard's neighbour ids, aligned with the rows of `details` if that is given.
        keys: each entry's flat index in the `owners` by `ids` matrix, in ascending order.
    """

    ids: pa.Array
    details: pa.Table | None
    owners: pa.Array
    keys: np.ndarray
    similarities: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, details: pa.Table | None) -> "Shard":
        ids = pc.unique(entries["other_product_id"])
        if details is not None and len(ids):
            details = details.filter(pc.is_in(details["product_id"], ids))
            ids = details["product_id"].combine_chunks()
            details = details.drop_columns("product_id")
        columns = pc.index_in(entries["other_product_id"], ids)
        entries = entries.append_column("column", columns).drop_null()
        owners = entries["product_id"].combine_chunks().dictionary_encode()
        keys = (
            owners.indices.to_numpy().astype(np.int64) * len(ids)
            + entries["column"].to_numpy()
        )
        order = keys.argsort()
        return cls(
            ids,
            details,
            owners.dictionary,
            keys[order],
            entries["similarity"].to_numpy()[order],
        )

    def walk(self, profile_owners: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of profile rows, neighbours, similarity sums, cross terms and list counts.

        A profile is never split across batches. Its longest list is not scanned, only probed for
        the neighbours that appear in its other lists.
        """
        n_columns, keys = len(self.ids), self.keys
        starts = keys.searchsorted(np.arange(len(self.owners) + 1) * n_columns)
        owners = (
            pc.index_in(profile_owners.flatten(), self.owners)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        rows = pc.list_parent_indices(profile_owners).to_numpy()[owners >= 0]
        owners = owners[owners >= 0]
        order = np.lexsort((-np.diff(starts)[owners], rows))
        rows, owners = rows[order], owners[order]
        is_longest = np.diff(rows, prepend=-1) > 0
        longest = np.zeros(len(profile_owners), np.int64)
        longest[rows[is_longest]] = owners[is_longest]
        rows = rows[~is_longest]
        owners = owners[~is_longest]
        list_sizes = np.diff(starts)[owners]
        batch_ids = (np.bincount(rows, list_sizes).cumsum() // ENTRIES_PER_STEP)[rows]
        for batch in filter(
            len, np.split(np.arange(len(rows)), np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            sizes = list_sizes[batch]
            entry_idx = (starts[owners[batch] + 1] - sizes.cumsum()).repeat(
                sizes
            ) + np.arange(sizes.sum())
            pair_keys = keys[entry_idx] + (
                (rows[batch] - owners[batch]) * n_columns
            ).repeat(sizes)
            pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
            profiles, columns = np.divmod(pair_keys, n_columns)
            probe_keys = longest[profiles] * n_columns + columns
            probe_idx = keys.searchsorted(probe_keys).clip(max=len(keys) - 1)
            is_hit = keys[probe_idx] == probe_keys
            values = self.similarities[entry_idx]
            scan_sums = np.bincount(inverse, values)
            probe_values = self.similarities[probe_idx] * is_hit
            cross_terms = scan_sums * (scan_sums + 2 * probe_values) - np.bincount(
                inverse, values**2
            )
            yield profiles, columns, scan_sums + probe_values, cross_terms, np.bincount(
                inverse
            ) + is_hit


class _ContentScorer:
    """Compute content scores for (profile, product) pairs from one tile and one shard."""

    def __init__(self, profiles: pa.Table, details: pa.Table):
        categories = details["category"].combine_chunks().dictionary_encode()
        self.codes = categories.indices.to_numpy()
        self.n_codes = len(categories.dictionary) + 1
        self.weights = details["category_weight"].to_numpy()
        self.tastes = to_matrix(profiles["vector"])
        self.vectors = to_matrix(details["vector"])
        rows, names, affinities = flatten_affinities(profiles)
        codes = (
            pc.index_in(names, categories.dictionary)
            .fill_null(self.n_codes - 1)
            .to_numpy()
        )
        self.keys, order = np.unique(rows * self.n_codes + codes, return_index=True)
        self.affinities = affinities[order]

    def __call__(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        lookup_keys = rows * self.n_codes + self.codes[columns]
        indices = self.keys.searchsorted(lookup_keys).clip(max=len(self.keys) - 1)
        affinities = self.affinities[indices] * (self.keys[indices] == lookup_keys)
        dense_scores = np.einsum(
            "ij,ij->i", self.tastes.take(rows, 0), self.vectors.take(columns, 0)
        )
        return affinities * self.weights[columns] + dense_scores


def _top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Flag entries whose score bounds allow a top-k rank within consecutive groups of `sizes`."""
    thresholds = np.full(len(sizes), -np.inf)
    ends = sizes.cumsum()
    for group in np.flatnonzero(sizes > k):
        thresholds[group] = np.partition(
            lower[ends[group] - sizes[group] : ends[group]], -k
        )[-k]
    return upper >= thresholds.repeat(sizes) - TIE_MARGIN


def _search(shard: Shard, profiles: pa.Table, k: int) -> Iterator[pa.Table]:
    content_scorer = (
        None if shard.details is None else _ContentScorer(profiles, shard.details)
    )
    if content_scorer:
        factors = (
            to_matrix(profiles["factors"])
            .reshape(len(profiles), -1, 3)
            .transpose(1, 2, 0)
        )
    for rows, columns, cf, cross_terms, n_lists in shard.walk(
        profiles["owners"].combine_chunks()
    ):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        sizes = np.diff(starts, append=len(rows))
        if content_scorer:
            content = content_scorer(rows, columns)
            is_candidate = np.zeros(len(rows), bool)
            for cf_low, cf_high, content_factor in factors:
                content_term = content_factor[rows] * content
                is_candidate |= _top_k_candidate_mask(
                    cf_low[rows] * cf + content_term,
                    cf_high[rows] * cf + content_term,
                    sizes,
                    k,
                )
        else:
            content = np.zeros(len(rows))
            is_candidate = _top_k_candidate_mask(cf, cf, sizes, k)
        candidates = np.flatnonzero(is_candidate & (n_lists > 1))
        entries = pa.StructArray.from_arrays(
            [shard.ids.take(columns[candidates]), cf[candidates], content[candidates]],
            ["product_id", "cf", "content"],
        )
        offsets = np.append(candidates.searchsorted(starts), len(candidates)).astype(
            np.int32
        )
        yield pa.table(
            {
                "profile": profiles["profile"].take(rows[starts]),
                "cross_terms": np.add.reduceat(cross_terms, starts),
                "best": pa.ListArray.from_arrays(offsets, entries),
            }
        ).filter(np.maximum.reduceat(n_lists, starts) > 1)


def find_top_shared_neighbours(
    profiles: DataFrame, similarity: DataFrame, k: int, details: DataFrame | None = None
) -> DataFrame:
    """Return a `RESULT_SCHEMA` row per profile and shard for products in two or more of its lists.

    `best` is a superset of the shared products in the profile's top k, each with its summed
    similarity `cf`. `cross_terms` is the squared sum of similarities minus the sum of squared
    similarities, totalled over all shared products.

    Args:
        profiles: each `profile` with the distinct `owners` of its lists. It is read twice.
        details: the distinct products, with the columns described in `vector_search`. If given,
            the candidates cover the top k under each of several blends of `cf` and `content`.
            Profiles must then also have `affinities`, a `vector` and three `factors` per blend:
            the lower and upper bound of the `cf` weight, and the `content` weight.
    """
    profiles = profiles.where(size("owners") > 1)
    schema = StructType.fromDDL(RESULT_SCHEMA)
    (n_lists,) = profiles.agg(F.sum(size("owners"))).first()
    n_entries = max(similarity.count(), 1 if details is None else details.count(), 1)
    n_tiles = math.ceil((n_lists or 1) / LISTS_PER_TILE)
    n_shards = math.ceil(n_entries / ENTRIES_PER_SHARD)
    arrow_schema = to_arrow_schema(schema)

    def add_hash_bucket(
        df: DataFrame, bucket_col: str, key: str, n_buckets: int
    ) -> DataFrame:
        return df.withColumn(
            bucket_col, pmod(xxhash64(key), lit(n_buckets)).cast("int")
        )

    def replicate(df: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
        return df.withColumn(bucket_col, explode(sequence(lit(0), lit(n_buckets - 1))))

    def serialise_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        rows = pa.Table.from_batches(batches)
        products = None
        if "vector" in rows.column_names:
            products = rows.filter(rows["similarity"].is_null()).select(CONTENT_COLUMNS)
        pickled = pickle.dumps(
            vars(Shard.of(rows.select(SIMILARITY_COLUMNS), products))
        )
        compressed = pa.compress(pickled, "zstd", asbytes=True)
        for start in range(0, len(compressed), BYTES_PER_CHUNK):
            yield pa.record_batch(
                {
                    "shard": pa.array([rows["shard"][0]]),
                    "start": [start],
                    "n_bytes": [len(pickled)],
                    "piece": [compressed[start : start + BYTES_PER_CHUNK]],
                }
            )

    def search_tile(tile: pa.Table, chunks: pa.Table) -> pa.Table:
        results = [arrow_schema.empty_table()]
        if len(tile) and len(chunks):
            compressed = b"".join(chunks.sort_by("start")["piece"].to_pylist())
            shard = Shard(
                **pickle.loads(
                    pa.decompress(compressed, chunks["n_bytes"][0].as_py(), "zstd")
                )
            )
            if len(shard.keys):
                results += [
                    table.cast(arrow_schema) for table in _search(shard, tile, k)
                ]
        return pa.concat_tables(results)

    sharded = add_hash_bucket(
        similarity.select(SIMILARITY_COLUMNS), "shard", "other_product_id", n_shards
    )
    if details is not None:
        sharded_details = add_hash_bucket(details, "shard", "product_id", n_shards)
        sharded = sharded.unionByName(sharded_details, allowMissingColumns=True)
    shards = sharded.repartitionById(n_shards, "shard").mapInArrow(
        serialise_shard, SHARD_CHUNK_SCHEMA
    )
    tiles = replicate(
        add_hash_bucket(profiles, "tile", "profile", n_tiles), "shard", n_shards
    )
    shards = replicate(shards, "tile", n_tiles).groupBy("tile", "shard")
    return (
        tiles.groupBy("tile", "shard").cogroup(shards).applyInArrow(search_tile, schema)
    )
