"""Exact Jaccard join of shingle sets, using prefix filtering on token combinations (Wang et al., 2016).

1. Identical sets are deduplicated into one node, and token frequencies are counted over all nodes.
   A token unique to one node can't be in any intersection, so nodes with too many unique tokens
   can't match and are pruned. This removes most nodes.
2. Each remaining node sorts its tokens by ascending frequency and generates signatures from a
   prefix. A rare token is a signature by itself. Frequent tokens form signatures only in pairs or
   triples, which far fewer nodes share, and the prefix is extended to compensate. Two similar sets
   always share a signature.
3. Nodes that share a signature are verified against their sets, in tiles of bounded size. Nodes are
   first merged within their own block; only those still in different components probe other blocks.

No step enumerates all pairs in a component. Each tile returns a spanning forest of its matches.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    unhex,
    xxhash64,
)

from aislerank.functions.hashing import splitmix64_hash
from aislerank.functions.joins import cut_into_tiles, look_up
from aislerank.llm.components import connected_components
from aislerank.llm.salting import salted_join, salted_aggregate
from aislerank.llm.shingles import compute_shingle_sets
from aislerank.llm.words import iter_slice_bounds, iter_text_slices
from aislerank.sources.storage import materialise

# Token frequency thresholds: above the first, signatures are pairs; above the second, triples.
CLASS_LIMITS = (64, 16_384)
# A set's tokens are combined only within hash groups of about this size; otherwise the number of
# combinations would grow polynomially with the set size.
TOKENS_PER_GROUP = 8

# A task counts about this many tokens at a time, and a tile holds two blocks of tokens.
TOKENS_PER_BUCKET, MIN_BUCKETS = 2_000_000, 256
BLOCK_WEIGHT = 500_000
# Per-node overhead on top of its tokens and signatures, so that blocks of tiny sets are bounded too.
NODE_WEIGHT = 500

EMPTY_INT_ARRAY = np.zeros(0, np.int64)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _pack_buckets(
    keys: np.ndarray, n_buckets: int, nodes: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Partition `nodes` and the other arrays by key into one compressed row per `bucket`.

    Node ids are delta-encoded, and all values are split into byte planes before compression. This
    shuffles under eight bytes per token, compared with over twenty for one row per token.
    """
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    deltas = np.diff(nodes[order], prepend=0)
    deltas[starts] = nodes[order[starts]]
    columns = {"bucket": buckets[order[starts]].astype(np.int64)}
    compress = zstandard.ZstdCompressor(level=1).compress
    for name, values in (
        {"nodes": deltas} | {name: a[order] for name, a in arrays.items()}
    ).items():
        chunks = np.split(values.view(np.uint8).reshape(-1, 8), starts)[1:]
        columns[name] = pa.array(
            [compress(chunk.T.tobytes()) for chunk in chunks], pa.binary()
        )
    return pa.table(columns)


def _unpack_bucket_array(packed: pa.Table, name: str) -> np.ndarray:
    """Decode one array written by `_pack_buckets`, concatenated over all rows of a bucket."""
    chunks = [EMPTY_INT_ARRAY]
    for byte_planes in map(
        zstandard.ZstdDecompressor().decompress, packed[name].to_pylist()
    ):
        values = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
            .ravel()
        )
        chunks.append(values.cumsum() if name == "nodes" else values)
    return np.concatenate(chunks)


# Signatures


def compute_prefix_signatures(
    tokens: np.ndarray, counts: np.ndarray, size: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, its reach: the largest match size it is needed for.

    A candidate that shares no signature must be missing every single-token signature in the prefix,
    and all but k - 1 of the prefix tokens in each group that combines k tokens at a time. The prefix
    ends once that is more than a similar set can be missing. Two similar sets therefore share a
    signature whose reach, on each side, is at least the size of the other set.

    The number of groups depends on the bit length of the smaller set's size, so signatures are
    generated for each bit length that this set or a smaller match may have.

    Args:
        tokens: the tokens that also occur in other sets, sorted by ascending `counts` and then by
            value. The set's remaining tokens, up to its `size`, precede them in that order.
    """
    min_overlap = -(-percent * size // 100)
    signatures = [EMPTY_INT_ARRAY]
    size_bounds = [EMPTY_INT_ARRAY]
    for bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_groups = 2 ** (bits - 1) // TOKENS_PER_GROUP
        n_extra_tokens = np.searchsorted(CLASS_LIMITS, counts) * (n_groups > 0)
        groups = n_extra_tokens * n_groups + tokens % max(n_groups, 1)
        order = np.argsort(groups, kind="stable")
        rank_in_group = np.arange(len(tokens)) - np.searchsorted(
            groups[order], groups[order]
        )
        positions = np.argsort(order)

        emits_signature = rank_in_group[positions] >= n_extra_tokens
        max_overlap = len(tokens) - emits_signature.cumsum() + emits_signature
        prefix_idx = np.flatnonzero(emits_signature & (max_overlap >= min_overlap))
        size_bound = (100 + percent) * max_overlap[prefix_idx] // percent - size
        if bits < size.bit_length():
            size_bound = np.minimum(size_bound, 2**bits - 1)

        # Extend each emitting token with every combination of earlier tokens in its group.
        positions = positions[prefix_idx]
        n_remaining = n_extra_tokens[prefix_idx]
        hashes = splitmix64_hash(tokens[prefix_idx], bits * (n_remaining > 0))
        while len(positions):
            signatures.append(hashes[n_remaining == 0].view(np.int64))
            size_bounds.append(size_bound[n_remaining == 0])
            n_choices = rank_in_group[positions] * (n_remaining > 0)
            positions = _concat_ranges(positions - n_choices, n_choices)
            hashes = splitmix64_hash(hashes.repeat(n_choices), tokens[order[positions]])
            size_bound = size_bound.repeat(n_choices)
            n_remaining = n_remaining.repeat(n_choices) - 1

    signatures = np.concatenate(signatures)
    size_bounds = np.concatenate(size_bounds)
    descending_order = np.argsort(-size_bounds, kind="stable")
    unique_signatures, first_idx = np.unique(
        signatures[descending_order], return_index=True
    )
    return unique_signatures, size_bounds[descending_order[first_idx]]


def compute_set_signatures(
    texts: DataFrame, sizes: DataFrame, percent: int
) -> DataFrame:
    """Materialise `size`, shared `tokens`, `signatures` and `reaches` for each node that may match.

    Args:
        texts: one `text` per `node`. If a `scope` column is present, tokens are counted per scope,
            and nodes in different scopes share no tokens.
        sizes: the materialised `size` of each node's set.
    """
    n_tokens = sizes.agg(F.sum("size")).first()[0] or 0
    # Node ids come in runs that start at multiples of a power of two, so use an odd count to avoid skew.
    n_buckets = max(MIN_BUCKETS, math.ceil(n_tokens / TOKENS_PER_BUCKET)) | 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slice_bounds(batch["text"]):
                shingle_sets = compute_shingle_sets(batch["text"][start:stop])
                tokens = np.concatenate(shingle_sets)
                lengths = list(map(len, shingle_sets))
                if "scope" in batch.column_names:
                    tokens = splitmix64_hash(
                        tokens, batch["scope"][start:stop].to_numpy().repeat(lengths)
                    )
                nodes = batch["node"][start:stop].to_numpy().repeat(lengths)
                # The bucket id is the remainder, so only the quotient needs to be shuffled.
                yield from _pack_buckets(
                    tokens, n_buckets, nodes, tokens=tokens // n_buckets
                ).to_batches()

    def count_shared_tokens(bucket: pa.Table) -> pa.Table:
        tokens = (
            _unpack_bucket_array(bucket, "tokens") * n_buckets
            + bucket["bucket"][0].as_py()
        )
        codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)[codes]
        nodes, tokens, counts = (
            a[counts > 1]
            for a in (_unpack_bucket_array(bucket, "nodes"), tokens, counts)
        )
        return _pack_buckets(nodes, n_buckets, nodes, tokens=tokens, counts=counts)

    def build_signatures(shared_tokens: pa.Table, node_sizes: pa.Table) -> pa.Table:
        nodes, tokens, counts = (
            _unpack_bucket_array(shared_tokens, name)
            for name in ("nodes", "tokens", "counts")
        )
        order = np.argsort(nodes)
        node_ids = node_sizes["node"].to_numpy()
        set_sizes = node_sizes["size"].to_numpy()
        starts, ends = (
            np.searchsorted(nodes[order], node_ids, side) for side in ("left", "right")
        )
        candidate_rows = np.flatnonzero(100 * (ends - starts) >= percent * set_sizes)
        list_columns = {"tokens": [], "signatures": [], "reaches": []}
        for row in candidate_rows:
            token_idx = order[starts[row] : ends[row]]
            token_idx = token_idx[np.lexsort((tokens[token_idx], counts[token_idx]))]
            signature_arrays = compute_prefix_signatures(
                tokens[token_idx], counts[token_idx], int(set_sizes[row]), percent
            )
            for column, values in zip(
                list_columns.values(), (tokens[token_idx], *signature_arrays)
            ):
                column.append(values)
        arrays = {
            name: pa.array(column, pa.list_(pa.int64()))
            for name, column in list_columns.items()
        }
        return pa.table(
            {
                "node": node_ids[candidate_rows],
                "size": set_sizes[candidate_rows],
                **arrays,
            }
        )

    postings_schema = "bucket long, nodes binary, tokens binary"
    signed = (
        texts.mapInArrow(emit_postings, postings_schema)
        .groupBy("bucket")
        .applyInArrow(count_shared_tokens, f"{postings_schema}, counts binary")
        .groupBy("bucket")
        .cogroup(
            sizes.withColumn("bucket", pmod("node", lit(n_buckets))).groupBy("bucket")
        )
        .applyInArrow(
            build_signatures,
            "node long, size long, tokens array<long>, signatures array<long>, reaches array<long>",
        )
    )
    return materialise(signed, "signed_sets")


# Verification


def _count_shared(
    is_own: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
):
    """Return the intersection size of each set (a slice of `codes`) with the set masked by `is_own`."""
    is_shared = is_own[codes[_concat_ranges(starts, lengths)]]
    return np.add.reduceat(is_shared, lengths.cumsum() - lengths, dtype=np.int64)


def find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges (`node`, `root`) between the `root`s that are connected by matches in the tile.

    A graph traversal from each root probes an inverted index of the signatures. Visited sets are
    never verified again and are periodically removed from the index, so near-duplicates take about
    one comparison each.
    """
    tile = tile.sort_by("root")
    sizes = tile["size"].to_numpy()
    roots, first_rows, component_ids = np.unique(
        tile["root"], return_index=True, return_inverse=True
    )
    members = np.split(np.arange(len(tile)), first_rows[1:])

    def encode_column(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = (
            pa.array(_flatten_column(tile, name)).dictionary_encode().indices.to_numpy()
        )
        lengths = pc.list_value_length(tile[name]).to_numpy().astype(np.int64)
        return codes, lengths.cumsum() - lengths, lengths

    tokens, token_starts, n_tokens = encode_column("tokens")
    signatures, signature_starts, n_signatures = encode_column("signatures")
    signature_rows, size_bounds = np.arange(len(tile)).repeat(
        n_signatures
    ), _flatten_column(tile, "reaches")
    index = np.argsort(signatures, kind="stable")
    index = index[size_bounds[index] >= sizes.min()]
    index_keys, n_stale_hits = signatures[index], 0
    is_visited, token_mask = np.zeros(len(tile), bool), np.zeros(len(tokens), bool)

    def find_candidates(row: int) -> np.ndarray:
        nonlocal index, index_keys, n_stale_hits
        if n_stale_hits > len(index):
            index = index[~is_visited[signature_rows[index]]]
            index_keys, n_stale_hits = signatures[index], 0
        probe_idx = signature_starts[row] + np.arange(n_signatures[row])
        starts = np.searchsorted(index_keys, signatures[probe_idx])
        n_hits = np.searchsorted(index_keys, signatures[probe_idx], "right") - starts
        hits = index[_concat_ranges(starts, n_hits)]
        hit_rows = signature_rows[hits]
        n_stale_hits += np.count_nonzero(is_visited[hit_rows])
        within_bounds = (size_bounds[hits] >= sizes[row]) & (
            size_bounds[probe_idx].repeat(n_hits) >= sizes[hit_rows]
        )
        return np.flatnonzero(
            np.bincount(hit_rows[within_bounds & ~is_visited[hit_rows]])
        )

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        row_tokens = tokens[token_starts[row] : token_starts[row] + n_tokens[row]]
        token_mask[row_tokens] = True
        overlap = _count_shared(
            token_mask, tokens, token_starts[candidates], n_tokens[candidates]
        )
        token_mask[row_tokens] = False
        return candidates[
            100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    new_roots = roots.copy()
    for root_idx, root in enumerate(roots):
        stack = [] if is_visited[first_rows[root_idx]] else members[root_idx].tolist()
        is_visited[stack] = True
        while stack:
            if len(candidates := find_candidates(row := stack.pop())):
                for component in np.unique(
                    component_ids[verify_candidates(row, candidates)]
                ):
                    new_roots[component], is_visited[members[component]] = root, True
                    stack += members[component].tolist()
    return pa.table({"node": roots, "root": new_roots}).filter(roots != new_roots)


def _link_tiles(placed: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Run `find_tile_edges` on each (`block`, `strip`) tile of `node` and `root` rows in `placed`."""
    return (
        signed.join(placed.select("node", "root", "block", "strip"), "node")
        .groupBy("block", "strip")
        .applyInArrow(
            lambda tile: find_tile_edges(tile, percent), "node long, root long"
        )
    )


def _assign_blocks(signed: DataFrame) -> DataFrame:
    """Assign each node a `weight` and a `block`.

    The blocking key is the minimum token, which near-duplicates usually share, so they are colocated.
    """
    weight = F.size("tokens") + 2 * F.size("signatures") + NODE_WEIGHT
    nodes = signed.select(
        "node", array_min("tokens").alias("home"), weight.alias("weight")
    )
    nodes = nodes.checkpoint()
    n_cores = signed.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        n_cores, math.ceil((nodes.agg(F.sum("weight")).first()[0] or 0) / BLOCK_WEIGHT)
    )
    # Split keys into half-block pieces, so blocks stay balanced when several pieces hash to the same one.
    n_pieces = ceil(2 * F.sum("weight") / BLOCK_WEIGHT).alias("n_pieces")
    piece_counts = salted_aggregate(nodes, ["home"], ["node"], n_pieces)
    piece = pmod(xxhash64("node"), "n_pieces")
    return salted_join(nodes, piece_counts, ["home"], ["node"]).select(
        "node", "weight", pmod(xxhash64("home", piece), lit(n_blocks)).alias("block")
    )


def _merge_components(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Assign each member its `root` from a star forest, along with that root's rank (`standing`).

    Larger components rank higher, and only the lower-ranked of two is shuffled to the other.
    """
    with_roots = members.select("node", "weight", "block").join(forest, "node", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node")).checkpoint()
    log_size = floor(log2(count("*")))
    rank = (shiftleft(log_size, 57) + col("root")).alias("standing")
    component_ranks = salted_aggregate(with_roots, ["root"], ["node"], rank)
    return materialise(
        salted_join(with_roots, component_ranks, ["root"], ["node"]), "set_groups"
    )


def _build_active_postings(signed: DataFrame, members: DataFrame) -> DataFrame:
    """Materialise one row per node and signature that could still connect two different components.

    `top` is the highest component rank (`standing`) among the signature's nodes, and `top_block` is
    one of that component's blocks.
    """
    postings = signed.join(members, "node").select(
        "node",
        "size",
        "standing",
        "block",
        inline(arrays_zip("signatures", "reaches")).alias("signature", "reach"),
    )
    signature_stats = salted_aggregate(
        postings,
        ["signature"],
        ["node"],
        F.min("standing").alias("bottom"),
        F.max("standing").alias("top"),
        max_by("block", "standing").alias("top_block"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    ).filter((col("bottom") < col("top")) & (col("most_reach") >= col("least_size")))
    within_bounds = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    active_postings = salted_join(
        postings, signature_stats, ["signature"], ["node"]
    ).filter(within_bounds)
    return materialise(
        active_postings.drop("bottom", "least_size", "most_reach"), "open_postings"
    )


def _route_to_top_block(postings: DataFrame) -> DataFrame:
    """Route each node to one block of the highest-ranked component it shares a signature with."""
    return (
        postings.filter(col("standing") < col("top"))
        .groupBy("node")
        .agg(max_by("top_block", "top").alias("block"))
    )


def _route_to_all_blocks(postings: DataFrame) -> DataFrame:
    """Route each node to every other block where a higher-ranked component shares a signature."""
    targets = postings.groupBy("signature", col("block").alias("host_block")).agg(
        F.max("standing").alias("host_standing"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    probes, targets = cut_into_tiles(
        postings.filter(col("standing") < col("top")),
        targets,
        "signature",
        ["node"],
        ["host_block"],
    )
    return (
        probes.join(targets, ["signature", "tile_row", "tile_column"])
        .filter(
            (col("standing") < col("host_standing"))
            & (col("block") != col("host_block"))
        )
        .filter((col("reach") >= col("host_size")) & (col("size") <= col("host_reach")))
        .select("node", col("host_block").alias("block"))
        .distinct()
    )


def _assign_probes_to_tiles(routes: DataFrame, members: DataFrame) -> DataFrame:
    """Split each block's probes into strips of bounded weight, and replicate its own nodes to each."""
    probes = routes.join(members.drop("block"), "node").checkpoint()
    n_strips = ceil(F.sum("weight") / BLOCK_WEIGHT).alias("n_strips")
    strip_counts = salted_aggregate(probes, ["block"], ["node"], n_strips)
    probe_strip = pmod(xxhash64("node", "block"), "n_strips")
    all_strips = explode(sequence(lit(0), col("n_strips") - 1))
    targets = members.join(strip_counts.drop("salts"), "block").withColumn(
        "strip", all_strips
    )
    probes = salted_join(probes, strip_counts, ["block"], ["node"]).withColumn(
        "strip", probe_strip
    )
    return probes.unionByName(targets)


def cluster_similar_sets(signed: DataFrame, percent: int) -> DataFrame:
    """Map each `node` from `compute_set_signatures` to `root`, the smallest node in its component.

    One probe per node first merges large components that span many blocks, at linear cost. Only the
    nodes that remain unmerged then probe every block with a candidate, so no match is missed.
    """
    members = materialise(_assign_blocks(signed), "set_blocks")
    local_tiles = members.withColumns({"root": col("node"), "strip": lit(0)})
    members = _merge_components(members, _link_tiles(local_tiles, signed, percent))
    active_members = members
    for route_probes in (_route_to_top_block, _route_to_all_blocks):
        postings = _build_active_postings(signed, active_members)
        if postings.isEmpty():
            break
        active_nodes = postings.select("node").distinct().checkpoint()
        placed = _assign_probes_to_tiles(
            route_probes(postings), members.join(active_nodes, "node")
        )
        edges = _link_tiles(placed, signed, percent).checkpoint()
        if not edges.isEmpty():
            # The edges connect roots, so propagate each new root to the old root's members.
            root_mapping = connected_components(edges).toDF("root", "new_root")
            remapped = look_up(members, root_mapping, ["root"], ["node"])
            members = _merge_components(
                members,
                remapped.select("node", coalesce("new_root", "root").alias("root")),
            )
        active_members = members.join(active_nodes, "node")
    return members.select("node", "root")


# Documents


def cluster_similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard similarity >= `percent`.

    A document's set holds its distinct five-word shingles, ASCII-lowercased, as 64-bit hashes; a
    shorter text forms a single shingle. No pair at or above the threshold is missed.

    Returns one row per input row: `doc_id`, `n_shingles` and `component_id`, the smallest id in its
    component. Other columns are ignored, and empty input returns no rows. Texts that are null or
    have no words match nothing. Rows with a duplicate or null id are each clustered by their own
    text, and a component with only null ids gets a null `component_id`. Each text is loaded whole
    by one task, which needs about 30 bytes of memory per byte of text.
    """
    if not 50 <= percent <= 100:
        raise ValueError(
            "the prefixes are laid out for similarities from 50 to 100 percent"
        )

    @arrow_udf("size long, digest binary")
    def fingerprint_shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = compute_shingle_sets(texts)
            sizes = list(map(len, shingle_sets))
            digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
            yield pa.StructArray.from_arrays([sizes, digests], ["size", "digest"])

    text_digest = unhex(md5("text")).alias("text_digest")
    fingerprints = documents.select(
        "doc_id", text_digest, fingerprint_shingle_set("text").alias("set")
    )
    fingerprints = fingerprints.select("doc_id", "text_digest", "set.*").checkpoint()
    has_words = col("size") > 0
    # Assign node ids in the order their texts will be read, so the ids delta-encode well.
    nodes = (
        salted_aggregate(
            fingerprints.filter(has_words),
            ["digest", "size"],
            ["doc_id"],
            F.min("doc_id").alias("first_id"),
            F.min("text_digest").alias("text_digest"),
        )
        .repartition(
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "text_digest",
        )
        .sortWithinPartitions("text_digest")
        .withColumn("node", monotonically_increasing_id())
        .checkpoint()
    )
    # Texts are deduplicated map-side, and the join reuses that shuffle.
    texts = (
        documents.select(text_digest, "text")
        .dropDuplicates(["text_digest"])
        .join(nodes.select("text_digest", "node").hint("merge"), "text_digest")
        .select("node", "text")
    )
    roots = cluster_similar_sets(
        compute_set_signatures(texts, nodes.select("node", "size"), percent), percent
    )

    clustered = nodes.select("node", "first_id").join(roots, "node").checkpoint()
    root_min_ids = salted_aggregate(
        clustered, ["root"], ["node"], F.min("first_id").alias("least_id")
    )
    node_min_ids = salted_join(clustered, root_min_ids, ["root"], ["node"]).select(
        "node", "least_id"
    )
    components = nodes.join(node_min_ids, "node", "left").select(
        "digest", "salts", coalesce("least_id", "first_id").alias("component_id")
    )
    return (
        salted_join(fingerprints.filter(has_words), components, ["digest"], ["doc_id"])
        .unionByName(
            fingerprints.filter(~has_words).withColumn("component_id", col("doc_id"))
        )
        .select("doc_id", col("size").alias("n_shingles"), "component_id")
    )


def similar_document_groups(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Assign every document to a cluster using an exact Jaccard join of five-word shingles."""
    return cluster_similar_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), percent
    )
