"""Embed the product catalog in two dimensions with a distributed UMAP implementation.

UMAP (McInnes et al., 2018) builds a k-nearest-neighbour graph, then applies attraction along its
edges and repulsion from negative samples. Neighbours are searched within bounded chunks of several
locality-sensitive hash (LSH) orderings. A bounded sample is embedded first, and every point is
initialised near its closest sampled points. The full layout is then optimised in rounds: each round
splits it into spatial partitions ("districts") of bounded size, and each task updates one
partition's points while holding all other points fixed.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    atan,
    ceil,
    col,
    collect_list,
    conv,
    dense_rank,
    desc,
    floor,
    inline,
    lit,
    posexplode,
    product,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aislerank.functions.joins import look_up
from aislerank.functions.matrices import from_matrix, sum_over_batches, to_matrix
from aislerank.functions.statistics import add_running_totals
from aislerank.operators.exploration import PCA_COLUMNS, standardise
from aislerank.operators.features import product_features
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.storage import new_run_directory, materialise, write_document

N_ORDERS = 6
HYPERPLANES_PER_ORDER = 48
POINTS_PER_RUN = 2048
POINTS_PER_DISTRICT = 4096
# Size of the global sample used to approximate repulsion from points outside a partition.
N_LANDMARKS = 20_000
STEPS_PER_EPOCH = 4
REPULSIONS_PER_LINK = 5
MAX_STEP = 4.0
# Partitions are updated in parallel, so a low learning rate stops them overshooting each other.
FIRST_RATE, FIRST_RATE_IN_DISTRICTS = 1.0, 0.03
MAP_RADIUS = 10.0
N_NAMED_CATEGORIES = 8

COORDINATES_SCHEMA = "point long, x double, y double"


@dataclass(frozen=True)
class LayoutSettings:
    """UMAP hyperparameters.

    `min_distance` controls how tightly neighbours can be packed. Epochs are split across rounds.
    """

    n_neighbours: int = 15
    min_distance: float = 0.1
    n_epochs: int = 200
    n_rounds: int = 3


def _assign_chunks(points: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Split each group, ordered by `code`, into chunks of at most `size` rows, indexed by `run`."""
    ranked = add_running_totals(
        points.withColumn("n", lit(1)), keys, ["code", "point"], ["n"]
    )
    n_chunks = ceil(col("n_total") / size)
    chunk_id = floor(col("n_before") * n_chunks / col("n_total"))
    return ranked.select(*points.columns, chunk_id.alias("run"))


def find_approx_nearest_neighbours(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each point's approximate k nearest neighbours as (`point`, `other`, `distance`) rows.

    Each LSH ordering sorts the points by a random-hyperplane hash of their `vector`.
    """

    @arrow_udf("array<long>")
    def lsh_hash(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        rng = np.random.default_rng(seed)
        shape = N_ORDERS, HYPERPLANES_PER_ORDER
        projections = np.tensordot(
            matrix, rng.normal(size=(matrix.shape[1], *shape)), 1
        )
        return from_matrix(
            (projections > rng.normal(size=shape)) @ 2 ** np.arange(shape[1])
        )

    def search_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("point")
        ids = chunk["point"].to_numpy()
        matrix = to_matrix(chunk["vector"])
        n_neighbours = min(k, len(chunk) - 1)
        partial_sq_dists = (matrix**2).sum(axis=1) - 2 * matrix @ matrix.T
        np.fill_diagonal(partial_sq_dists, np.inf)
        neighbour_idx = partial_sq_dists.argpartition(n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        query_idx = np.arange(len(chunk)).repeat(n_neighbours)
        distances = np.linalg.norm(matrix[query_idx] - matrix[neighbour_idx], axis=1)
        return pa.table(
            {
                "point": ids[query_idx],
                "other": ids[neighbour_idx],
                "distance": distances,
            }
        )

    hashed = points.select(
        "*", posexplode(lsh_hash("vector")).alias("order", "code")
    ).checkpoint()
    distance_window = Window.partitionBy("point").orderBy("distance", "other")
    return (
        _assign_chunks(hashed, ["order"], POINTS_PER_RUN)
        .groupBy("order", "run")
        .applyInArrow(search_chunk, "point long, other long, distance double")
        .withColumn("rank", dense_rank().over(distance_window))
        .filter(col("rank") <= k)
        .distinct()
    )


def build_neighbour_graph(neighbours: DataFrame) -> DataFrame:
    """Build a symmetric graph whose edge `weight` is the fuzzy union of both directed memberships.

    A point's nearest neighbour has membership strength 1. The rest decay exponentially, at a rate
    chosen so that the strengths sum to log2 of the neighbour count.
    """

    @arrow_udf("array<double>")
    def compute_memberships(distances: pa.Array) -> pa.Array:
        sizes = distances.value_lengths().to_numpy()
        flat_distances = distances.flatten().to_numpy()
        offsets = np.append(0, sizes.cumsum())
        shifted_distances = flat_distances - flat_distances[offsets[:-1]].repeat(sizes)
        exponents = np.zeros(len(sizes))
        for step in 16.0 / 2 ** np.arange(32):
            strengths = np.exp(-shifted_distances * (2**exponents).repeat(sizes))
            exponents += step * np.sign(
                np.add.reduceat(strengths, offsets[:-1]) - np.log2(sizes)
            )
        return pa.ListArray.from_arrays(offsets, strengths)

    sorted_neighbours = sort_array(collect_list(struct("distance", "other"))).alias(
        "near"
    )
    directed_edges = (
        neighbours.groupBy("point")
        .agg(sorted_neighbours)
        .select(
            "point", "near.other", compute_memberships("near.distance").alias("weight")
        )
        .select("point", inline(arrays_zip("other", "weight")))
    )
    reverse_edge = struct(col("other").alias("point"), col("point").alias("other"))
    return (
        directed_edges.select(
            inline(array(struct("point", "other"), reverse_edge)), "weight"
        )
        .groupBy("point", "other")
        .agg((1 - product(1 - col("weight"))).alias("weight"))
    )


def fit_ab_params(min_distance: float) -> tuple[float, float]:
    """Fit a and b so that 1 / (1 + a * d^(2b)) stays near 1 up to `min_distance`, then decays."""
    distances = np.linspace(0, 3, 300)[1:]
    target = np.exp(np.minimum(min_distance - distances, 0))
    a = 1.0
    b = 1.0
    for _ in range(100):
        power = distances ** (2 * b)
        fitted = 1 / (1 + a * power)
        jacobian = (
            -(fitted**2) * power * np.array([distances**0, 2 * a * np.log(distances)])
        )
        a, b = (a, b) + np.linalg.lstsq(jacobian.T, target - fitted)[0] / 2
    return float(a), float(b)


def _to_complex_coordinates(table: pa.Table) -> np.ndarray:
    return table["x"].to_numpy() + 1j * table["y"].to_numpy()


def _optimise_partition_layout(
    points: pa.Table,
    edges: pa.Table,
    landmarks: pa.Table,
    n_points: int,
    learning_rates: np.ndarray,
    min_distance: float,
    seed: list[int],
) -> pa.Table:
    """Optimise one partition's coordinates with SGD, taking one step per learning rate."""
    points, edges = points.sort_by("point"), edges.sort_by("other").sort_by("point")
    ids = points["point"].to_numpy()
    weights = edges["weight"].to_numpy() / STEPS_PER_EPOCH
    heads, tails = (
        np.searchsorted(ids, edges[endpoint]) for endpoint in ("point", "other")
    )
    tails = np.where(
        np.isin(edges["other"], ids), tails, len(ids) + np.arange(len(edges))
    )
    external_coords = _to_complex_coordinates(landmarks)[
        ~np.isin(landmarks["point"], ids)
    ]
    # The partition's own points come first and are the only ones updated.
    coords = np.concatenate(
        [
            _to_complex_coordinates(points),
            _to_complex_coordinates(edges),
            external_coords,
        ]
    )
    local_share = len(ids) / n_points
    negative_pools = [
        (0, len(ids), local_share),
        (len(coords) - len(external_coords), len(coords), 1 - local_share),
    ][: 1 + bool(len(external_coords))]
    (a, b), rng = fit_ab_params(min_distance), np.random.default_rng(
        [*seed, abs(int(ids[0]))]
    )

    def apply_gradients(
        head_idx: np.ndarray, tail_idx: np.ndarray, scale: float, attracts: bool
    ) -> None:
        deltas = coords[head_idx] - coords[tail_idx]
        sq_dists = np.maximum(deltas.real**2 + deltas.imag**2, 1e-24)
        power = a * sq_dists**b
        grad_coeffs = (
            2
            * b
            / (1 + power)
            * (-power / sq_dists if attracts else 1 / (0.001 + sq_dists))
        )
        steps = (
            (grad_coeffs * deltas).view(float).clip(-MAX_STEP, MAX_STEP).view(complex)
        )
        np.add.at(coords, head_idx, scale * steps)

    for rate in learning_rates:
        sampled_edges = np.flatnonzero(rng.random(len(weights)) < weights)
        # UMAP attracts both endpoints; double the rate to include the reverse edge's contribution.
        apply_gradients(
            heads[sampled_edges], tails[sampled_edges], 2 * rate, attracts=True
        )
        repelled_idx = heads[sampled_edges].repeat(REPULSIONS_PER_LINK)
        for start, stop, pool_share in negative_pools:
            apply_gradients(
                repelled_idx,
                rng.integers(start, stop, len(repelled_idx)),
                pool_share * rate,
                False,
            )
    return pa.table(
        {"point": ids, "x": coords[: len(ids)].real, "y": coords[: len(ids)].imag}
    )


def _project_onto_principal_axes(points: DataFrame, n_points: int) -> DataFrame:
    """Project each point's vector onto the top two principal axes to get its `x` and `y`."""
    moments = sum_over_batches(
        points, lambda batch: to_matrix(batch["vector"]).T @ to_matrix(batch["vector"])
    )
    # Round off floating-point noise from the summation order, which the layout would amplify.
    variances, axes = np.linalg.eigh((moments / n_points).round(6) + 0.0)
    basis = axes.T[:-3:-1] * MAP_RADIUS / 3 / np.sqrt(variances[-1] or 1)

    def project(axis: np.ndarray) -> Column:
        return sum(col("vector")[i] * weight for i, weight in enumerate(axis.tolist()))

    return points.select(
        "point", project(basis[0]).alias("x"), project(basis[1]).alias("y")
    )


def _initialise_from_sample(
    points: DataFrame, layout: LayoutSettings, seed: int
) -> DataFrame:
    """Embed a partition-sized sample and initialise each point from its two nearest samples."""
    sample = (
        points.orderBy(xxhash64(lit(seed), "point"))
        .limit(POINTS_PER_DISTRICT)
        .checkpoint()
    )
    sample_layout = (
        sample.join(compute_layout(sample, layout, seed), "point")
        .toArrow()
        .sort_by("point")
    )
    sample_bc = points.sparkSession.sparkContext.broadcast(sample_layout)

    def initialise_coords(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_vectors = to_matrix(sample_bc.value["vector"])
        sample_coords = _to_complex_coordinates(sample_bc.value)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(POINTS_PER_RUN):
                partial_sq_dists = (sample_vectors**2).sum(axis=1) - 2 * to_matrix(
                    chunk["vector"]
                ) @ sample_vectors.T
                first, second = sample_coords[
                    partial_sq_dists.argpartition(1, axis=1)[:, :2]
                ].T
                coords = first + (second - first) / 20
                yield pa.record_batch(
                    {"point": chunk["point"], "x": coords.real, "y": coords.imag}
                )

    return points.mapInArrow(initialise_coords, COORDINATES_SCHEMA)


def _z_order_code(angle: float) -> Column:
    """Return the Z-order (Morton) code on a grid rotated by `angle` to shift cell boundaries."""
    x, y = col("x"), col("y")
    cos = float(np.cos(angle))
    sin = float(np.sin(angle))

    def spread_bits(value: Column) -> Column:
        cell = floor((atan(value / MAP_RADIUS) / np.pi + 0.5) * 2**24)
        return conv(F.bin(cell), 4, 10).cast("long")

    return 2 * spread_bits(cos * x + sin * y) + spread_bits(cos * y - sin * x)


def compute_layout(points: DataFrame, layout: LayoutSettings, seed: int) -> DataFrame:
    """Compute `x` and `y` coordinates for each `point` from its `vector`.

    `points` must be materialised. The result does not depend on how the input is partitioned.
    """
    n_points = points.count()
    sc = points.sparkSession.sparkContext
    if n_points < 2:
        return points.select("point", lit(0.0).alias("x"), lit(0.0).alias("y"))
    edges = materialise(
        build_neighbour_graph(
            find_approx_nearest_neighbours(points, layout.n_neighbours, seed)
        ),
        "map_links",
    )
    schedule = np.linspace(1, 0, layout.n_epochs * STEPS_PER_EPOCH, endpoint=False)

    def run_round(
        coords: DataFrame, round_idx: int, learning_rates: np.ndarray
    ) -> DataFrame:
        landmarks = coords.orderBy(xxhash64(lit(round_idx), "point")).limit(N_LANDMARKS)
        landmarks_bc = sc.broadcast(landmarks.toArrow())

        def optimise_partition(
            local_points: pa.Table, local_edges: pa.Table
        ) -> pa.Table:
            return _optimise_partition_layout(
                local_points,
                local_edges,
                landmarks_bc.value,
                n_points,
                learning_rates,
                layout.min_distance,
                [seed, round_idx],
            )

        partitions = _assign_chunks(
            coords.withColumn("code", _z_order_code(round_idx)), [], POINTS_PER_DISTRICT
        )
        partitioned_edges = edges.join(
            coords.withColumnRenamed("point", "other"), "other"
        ).join(partitions.select("point", col("run").alias("district")), "point")
        cogrouped = partitions.groupBy("run").cogroup(
            partitioned_edges.groupBy("district")
        )
        return materialise(
            cogrouped.applyInArrow(optimise_partition, COORDINATES_SCHEMA), "map"
        )

    if n_points <= POINTS_PER_DISTRICT:
        return run_round(
            materialise(_project_onto_principal_axes(points, n_points), "map"),
            0,
            FIRST_RATE * schedule,
        )
    coords = materialise(_initialise_from_sample(points, layout, seed), "map")
    round_schedules = np.array_split(
        FIRST_RATE_IN_DISTRICTS * schedule, layout.n_rounds
    )
    for round_idx, learning_rates in enumerate(round_schedules):
        coords = run_round(coords, round_idx, learning_rates)
    return coords


def product_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: LayoutSettings = LayoutSettings(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Embed the catalog's standardised features in 2D to show whether categories cluster.

    Products with identical features share coordinates. `legend` labels the eight largest categories
    and groups the rest as 'other'. Writes `product_map` and `product_map_settings.json`.
    """
    output_dir = output_dir or new_run_directory(spark, "product_map")
    products = product_features(spark, data_dir, settings).checkpoint()
    standardised = standardise(products, PCA_COLUMNS)
    vector = array(
        [F.round(standardised.get(name, lit(0.0)), 6) for name in PCA_COLUMNS]
    )
    products = products.select("product_id", "category", vector.alias("vector"))
    products = products.withColumn("point", xxhash64("vector"))
    points = products.select("point", "vector").dropDuplicates(["point"]).checkpoint()

    category_counts = (
        products.groupBy("category").count().orderBy(desc("count"), "category")
    )
    is_top_category = col("category").isin(
        [row.category for row in category_counts.take(N_NAMED_CATEGORIES)]
    )
    legend = when(is_top_category, col("category")).otherwise("other").alias("legend")
    embedding = look_up(
        products,
        compute_layout(points, layout, settings.seed),
        ["point"],
        ["product_id"],
    )
    embedding = embedding.select("product_id", "category", legend, "x", "y")
    embedding.write.mode("overwrite").parquet(f"{output_dir}/product_map")
    document = {
        **asdict(layout),
        "features": PCA_COLUMNS,
        "settings": settings.to_document(),
    }
    write_document(
        spark, f"{output_dir}/product_map_settings.json", json.dumps(document, indent=2)
    )
    return spark.read.schema(embedding.schema).parquet(f"{output_dir}/product_map")
