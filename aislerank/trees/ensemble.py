"""Store fitted trees as a table in shared storage and use them to score pairs.

A model may be far larger than driver memory. It is written block by block during training, and is
only broadcast if it fits in a single block.
"""

import functools
import itertools
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from aislerank.sources.storage import new_run_directory, write_document
from aislerank.trees.binning import BinnedPairs
from aislerank.trees.groves import Grove, TreeRouter

# A stored node takes 44 bytes.
NODES_PER_BLOCK = 1_000_000
# Target number of values per tile (a partition of pairs) when a model is too large to broadcast.
VALUES_PER_TILE = 2**24
# With fewer pairs per tile, a task would spend more time fetching the trees than scoring.
MIN_SCORED_ROWS_PER_TILE = 50_000
TREES_PER_FILE = 1_000
# Keep row groups small: readers load an entire row group, and each row is an entire tree.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
}

# One row per tree and one array entry per node. Node 0 is the root, and leaves have child indices
# of -1. A row goes left if its feature is at most the threshold. `cover` counts the training pairs
# that reach the node. The right child's index is always `left + 1`.
TREE_SCHEMA = """
    model int, tree int, depth int, feature array<int>, threshold array<double>, left array<int>,
    right array<int>, value array<double>, gain array<double>, cover array<long>
"""
NODE_FIELDS = ["feature", "threshold", "left", "right", "value", "gain", "cover"]

Tree = dict[str, np.ndarray]
TreeFunction = Callable[[pa.Table, Iterator[Tree]], pa.Table]


def unpack_trees(trees: pa.Table | pa.RecordBatch) -> Iterator[Tree]:
    """Yield each row of a tree table as a dict of its `model` ID and node arrays."""
    for row_idx, model_id in enumerate(trees["model"].to_pylist()):
        yield {"model": model_id} | {
            name: trees[name][row_idx].values.to_numpy() for name in NODE_FIELDS
        }


def to_feature_matrix(pairs: pa.Table, features: list[str]) -> np.ndarray:
    return np.column_stack([pairs[name].to_numpy() for name in features]).astype(
        float, copy=False
    )


def build_tree_router(pairs: pa.Table, features: list[str]) -> TreeRouter:
    return TreeRouter(np.array([pairs[name].to_numpy() for name in features], float))


def sum_leaf_values(router: TreeRouter, trees: Iterator[Tree]) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    return sum(
        router.pick(tree["value"], tree | {"cut": tree["threshold"]}, 0)
        for tree in trees
    )


def to_probabilities(raw_scores: np.ndarray, boosted: bool) -> np.ndarray:
    """Apply the sigmoid to boosted log-odds, or clip a forest's summed probabilities to [0, 1]."""
    return 1 / (1 + np.exp(-raw_scores)) if boosted else np.clip(raw_scores, 0, 1)


@dataclass(frozen=True)
class StoredTrees:
    """A `TREE_SCHEMA` table and its total node count."""

    table: DataFrame
    n_nodes: int

    @functools.cached_property
    def _shared(self) -> Broadcast:
        trees = self.table.toArrow().sort_by(
            [("model", "ascending"), ("tree", "ascending")]
        )
        return self.table.sparkSession.sparkContext.broadcast(trees)

    def __add__(self, other: "StoredTrees") -> "StoredTrees":
        return StoredTrees(self.table.union(other.table), self.n_nodes + other.n_nodes)

    def map_pairs(
        self,
        pairs_df: DataFrame,
        func: TreeFunction,
        schema: StructType | str,
        values_per_pair: int,
        only_scores: bool = False,
    ) -> DataFrame:
        """Apply `func` to bounded batches of pairs, passing all trees in order to each call.

        A single-block model is broadcast. A larger one bypasses the driver: pairs are partitioned
        into tiles, and a shuffle replicates the trees to every tile. The results are the same.

        Args:
            only_scores: whether `func` is inexpensive and reads neither `gain` nor `cover`.
        """
        if self.n_nodes > NODES_PER_BLOCK:
            pairs_df, n_cores = (
                pairs_df.checkpoint(),
                pairs_df.sparkSession.sparkContext.defaultParallelism,
            )
            n_pairs, trees = pairs_df.count(), self
            n_tiles = math.ceil(n_pairs * values_per_pair / VALUES_PER_TILE)
            if only_scores:
                n_cores = min(n_cores, n_pairs // MIN_SCORED_ROWS_PER_TILE + 1)
                empty_columns = {
                    name: array().cast(self.table.schema[name].dataType)
                    for name in ("gain", "cover")
                }
                trees = StoredTrees(self.table.withColumns(empty_columns), self.n_nodes)
            return trees._stream_past(pairs_df, func, schema, max(n_tiles, n_cores))
        broadcast_trees = self._shared

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from func(
                    pa.table(batch), unpack_trees(broadcast_trees.value)
                ).to_batches()

        return pairs_df.mapInArrow(process_partition, schema)

    def _stream_past(
        self,
        pairs_df: DataFrame,
        func: TreeFunction,
        schema: StructType | str,
        n_tiles: int,
    ) -> DataFrame:
        # Checkpointed pairs have a stable order, so a retried task assigns the same tile IDs.
        tile_id = pmod(xxhash64(monotonically_increasing_id()), lit(n_tiles)).cast(
            "int"
        )
        all_tile_ids = explode(sequence(lit(0), lit(n_tiles - 1)))
        tiled_df = pairs_df.select(
            tile_id.alias("tile"), struct("*").alias("pair")
        ).unionByName(
            self.table.select(all_tile_ids.alias("tile"), struct("*").alias("tree")),
            allowMissingColumns=True,
        )

        def unpack_struct(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_struct_array(batch[column].drop_null())

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pair_batches = []
            for batch in batches:
                pair_batches.append(unpack_struct(batch, "pair"))
                if len(pair_batches[-1]) < len(batch):
                    break
            if any(len(pair_batch) for pair_batch in pair_batches):
                tree_batches = (
                    unpack_struct(raw_batch, "tree")
                    for raw_batch in itertools.chain([batch], batches)
                )
                trees = itertools.chain.from_iterable(map(unpack_trees, tree_batches))
                yield from func(pa.Table.from_batches(pair_batches), trees).to_batches(
                    10_000
                )

        return (
            tiled_df.repartitionById(n_tiles, "tile")
            .sortWithinPartitions("tree.model", "tree.tree")
            .mapInArrow(process_partition, schema)
        )


@dataclass(frozen=True)
class TreeRanker:
    features: list[str]
    trees: StoredTrees
    boosted: bool

    def score(self, pairs_df: DataFrame) -> DataFrame:
        features = self.features
        boosted = self.boosted
        pairs_df = pairs_df.drop("score")

        def predict(pairs: pa.Table, trees: Iterator[Tree]) -> pa.Table:
            raw_scores = sum_leaf_values(build_tree_router(pairs, features), trees)
            return pairs.append_column(
                "score", pa.array(to_probabilities(raw_scores, boosted))
            )

        schema = StructType(list(pairs_df.schema)).add("score", "double")
        return self.trees.map_pairs(
            pairs_df, predict, schema, len(features), only_scores=True
        )

    def depth(self) -> int:
        """Return the maximum tree depth, measured in splits."""
        return self.trees.table.agg(F.max("depth")).first()[0]

    def gains(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all 0 if no tree splits."""
        nodes_df = self.trees.table.select(
            inline(arrays_zip("feature", "left", "gain"))
        )
        feature_gains = dict(
            nodes_df.filter(col("left") >= 0).groupBy("feature").sum("gain").collect()
        )
        total_gain = math.fsum(feature_gains.values()) or 1.0
        return {
            name: feature_gains.get(idx, 0.0) / total_gain
            for idx, name in enumerate(self.features)
        }

    def save(self, spark: SparkSession, path: str) -> None:
        write_trees(self.trees.table, f"{path}/trees", "overwrite")
        metadata = {
            "family": "boosted" if self.boosted else "forest",
            "features": self.features,
            "n_nodes": self.trees.n_nodes,
        }
        write_document(spark, f"{path}/model.json", json.dumps(metadata, indent=2))


def write_trees(trees_df: DataFrame, path: str, mode: str) -> None:
    trees_df.write.mode(mode).options(**SMALL_ROW_GROUP_OPTIONS).parquet(
        path, compression="zstd"
    )


def read_models(
    spark: SparkSession, path: str, features: list[str], boosted: bool
) -> list[TreeRanker]:
    """Load the models from a `TREE_SCHEMA` table, ordered by model ID."""
    trees_df = spark.read.schema(TREE_SCHEMA).parquet(path)
    node_counts = trees_df.groupBy("model").agg(F.sum(size("feature"))).collect()
    return [
        TreeRanker(
            features,
            StoredTrees(trees_df.filter(col("model") == model_id), n_nodes),
            boosted,
        )
        for model_id, n_nodes in sorted(node_counts)
    ]


class TreeWriter:
    """Buffers fitted trees from multiple models and writes them one block at a time.

    Args:
        folds: the held-out fold of each model.
    """

    def __init__(self, spark: SparkSession, pairs: BinnedPairs, folds: list[int]):
        self.spark = spark
        self.pairs = pairs
        self.folds = folds
        self.path = new_run_directory(spark, "trees")
        self.block: list[tuple[int, Grove]] = []
        self.n_in_block = 0

    def add(self, model_id: int, grove: Grove) -> None:
        if self.block and self.n_in_block + len(grove.nodes) > NODES_PER_BLOCK:
            self._write_block()
        self.block.append((model_id, grove))
        self.n_in_block += len(grove.nodes)

    def close(self, features: list[str], boosted: bool) -> list[TreeRanker]:
        self._write_block()
        return read_models(self.spark, self.path, features, boosted)

    def _write_block(self) -> None:
        fold_routes = [
            (self.folds[model_id], grove.routes()) for model_id, grove in self.block
        ]
        n_lanes = self.pairs.n_lanes

        def count_leaf_rows(shard: dict) -> Iterator[tuple]:
            get_routers = functools.lru_cache(1)(
                lambda fold: [TreeRouter(bins) for bins, _, _ in shard["chunks"][fold]]
            )
            assigned_indices = range(shard["lane"], len(fold_routes), n_lanes)
            for grove_idx in sorted(
                assigned_indices, key=lambda grove_idx: fold_routes[grove_idx][0]
            ):
                fold, routes = fold_routes[grove_idx]
                counts = np.zeros(len(routes["left"]), np.int64)
                for router, root in itertools.product(
                    get_routers(fold), routes["roots"]
                ):
                    path_ids, path_to_leaf = router.route(routes, root)
                    np.add.at(
                        counts,
                        path_to_leaf,
                        np.bincount(path_ids, minlength=len(path_to_leaf)),
                    )
                yield grove_idx, (counts,)

        leaf_counts = self.pairs.total(count_leaf_rows, lambda _, counts: counts)
        tables = []
        for grove_idx, (model_id, grove) in enumerate(self.block):
            cover = propagate_cover(grove.nodes, leaf_counts[grove_idx])
            tables.append(
                build_tree_table(
                    model_id, grove.nodes, cover, self.pairs.edges[self.folds[model_id]]
                )
            )
        broadcast_trees = self.spark.sparkContext.broadcast(
            pa.concat_tables(tables).combine_chunks()
        )

        def read_tree_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in batch["id"].to_pylist():
                    yield from broadcast_trees.value.slice(
                        offset, TREES_PER_FILE
                    ).to_batches()

        # Use a broadcast, since a local relation would be copied into the query plan and every task.
        offsets = range(0, sum(map(len, tables)), TREES_PER_FILE)
        offsets_df = self.spark.range(0, offsets.stop, TREES_PER_FILE, len(offsets))
        offsets_df.mapInArrow(read_tree_batches, TREE_SCHEMA).write.mode(
            "append"
        ).parquet(self.path)
        broadcast_trees.destroy()
        self.block, self.n_in_block = [], 0


def propagate_cover(nodes: np.ndarray, cover: np.ndarray) -> np.ndarray:
    """Propagate training pair counts from the leaves to the internal nodes, in place."""
    internal_nodes = np.flatnonzero(nodes["left"] >= 0)
    depths = nodes["depth"][internal_nodes]
    left = nodes["left"]
    for depth in range(depths.max(initial=0), -1, -1):
        parents = internal_nodes[depths == depth]
        cover[parents] = cover[left[parents]] + cover[left[parents] + 1]
    return cover


def build_tree_table(
    model_id: int, nodes: np.ndarray, cover: np.ndarray, bin_edges: np.ndarray
) -> pa.Table:
    """Build a `TREE_SCHEMA` Arrow table from a `Grove`'s nodes and their training pair counts."""
    is_split, left = nodes["left"] >= 0, nodes["left"]
    order = np.argsort(nodes["tree"], kind="stable")
    tree_ids, starts, sizes = np.unique(
        nodes["tree"][order], return_index=True, return_counts=True
    )
    local_indices = np.empty(len(nodes), np.int32)
    local_indices[order] = np.arange(len(nodes)) - starts.repeat(sizes)
    columns = {
        "feature": np.where(is_split, nodes["feature"], -1).astype(np.int32),
        "threshold": np.where(is_split, bin_edges[nodes["feature"], nodes["cut"]], 0.0),
        "left": np.where(is_split, local_indices[left], -1),
        "right": np.where(is_split, local_indices[left] + 1, -1),
        "value": np.where(is_split, 0.0, nodes["value"]),
        "gain": np.where(is_split, nodes["gain"], 0.0),
        "cover": cover,
    }
    offsets = np.append(starts, len(nodes)).astype(np.int32)
    return pa.table(
        {
            "model": np.full(len(tree_ids), model_id, np.int32),
            "tree": tree_ids,
            "depth": np.maximum.reduceat(nodes["depth"][order], starts),
            **{
                name: pa.ListArray.from_arrays(offsets, v[order])
                for name, v in columns.items()
            },
        }
    )
