"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

Executors aggregate the mean and then the centred covariance, whose size depends only on the
embedding dimension. Its leading eigenpairs are found by spectrum slicing (Parlett, 1980). By
Sylvester's law of inertia, the number of positive pivots in the LDL' factorisation of the shifted
covariance equals the number of eigenvalues above the shift. Bisection on these counts isolates each
eigenvalue, Rayleigh quotient iteration converges on it, and two more counts certify its index.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from aislerank.functions.matrices import from_matrix, sum_over_batches, to_matrix
from aislerank.llm.vectors import is_finite, quantise

MAX_ITERATIONS = 200
# The report quantises to integers, offset far enough from 0 to expose precision loss in centring.
SCALE, OFFSET = 1024, 100_000


# Spectrum slicing


def build_eigenvalue_counter(matrix: np.ndarray) -> Callable[[float], int]:
    """Return a function that counts the eigenvalues of a symmetric matrix above a given shift.

    The matrix is first tridiagonalised with Householder reflections, which preserve inertia. Its
    LDL' factorisation then takes linear time and gives the correct signs without pivoting.
    """
    block = matrix
    diagonal = []
    off_diagonal_sq = [0.0]
    while len(block):
        diagonal.append(float(block[0, 0]))
        reflector = block[1:, 0].copy()
        block = block[1:, 1:]
        off_diagonal_sq.append(float(reflector @ reflector))
        if off_diagonal_sq[-1] > 0:
            reflector[0] += np.copysign(np.sqrt(off_diagonal_sq[-1]), reflector[0])
            reflector /= np.linalg.norm(reflector)
            update = 2 * (
                block @ reflector - (reflector @ block @ reflector) * reflector
            )
            block = block - np.outer(reflector, update) - np.outer(update, reflector)

    def count_above(shift: float) -> int:
        pivot, n_positive = 1.0, 0
        for diag, off_diag_sq in zip(diagonal, off_diagonal_sq):
            pivot = (diag - float(shift) - off_diag_sq / pivot) or -1e-300
            n_positive += pivot > 0
        return n_positive

    return count_above


def compute_leading_eigenpairs(
    covariance: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get an arbitrary but
    deterministic orthonormal basis of their eigenspace. Each eigenvector's sign is chosen so that
    its largest-magnitude element is positive.
    """
    dim, trace = len(covariance), np.trace(covariance)
    values, vectors = [], np.zeros((0, dim))
    if not trace > 0:
        return np.array(values), vectors
    matrix = covariance / trace
    resolution = 16 * np.sqrt(dim) * np.finfo(float).eps
    count_above = build_eigenvalue_counter(matrix)
    rng = np.random.default_rng(0)

    for k in range(1, min(n_pairs, count_above(8 * resolution)) + 1):
        low = 0.0
        high = 1 + resolution
        vector = rng.normal(size=dim)
        while high - low > resolution and count_above(low) - count_above(high) > 1:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(middle) >= k else (low, middle)

        shift = (low + high) / 2
        for _ in range(MAX_ITERATIONS):
            vector = _solve_shifted(matrix, shift, vector, resolution)
            # Orthogonalise twice: with clustered eigenvalues, one pass can leave a large overlap.
            for _ in range(2):
                vector -= vectors.T @ (vectors @ vector)
                vector /= np.linalg.norm(vector)
            quotient = vector @ matrix @ vector
            residual = np.linalg.norm(matrix @ vector - quotient * vector)
            tol = 4 * resolution
            is_certified = (
                count_above(quotient + tol) < k <= count_above(quotient - tol)
            )
            if residual <= tol and is_certified:
                break
            # A quotient outside the bracket is converging on another eigenvalue, so bisect instead.
            low, high = (shift, high) if count_above(shift) >= k else (low, shift)
            shift = quotient if low < quotient < high else (low + high) / 2
        else:
            raise ArithmeticError(f"eigenvalue {k} could not be certified")
        values.append(quotient * trace)
        vectors = np.vstack(
            [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return np.array(values), vectors


def _solve_shifted(
    matrix: np.ndarray, shift: float, vector: np.ndarray, jitter: float
) -> np.ndarray:
    """Run one step of inverse iteration, perturbing the shift if it is exactly an eigenvalue."""
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _solve_shifted(matrix, shift + jitter, vector, jitter)


# Whitening


def _compute_mean_and_covariance(
    vectors: DataFrame, centre_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of `centre_fn(vector)`, which must be roughly zero-mean."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [centre_fn(to_matrix(batch["vector"])), np.ones(len(batch))]
        )
        return augmented.T @ augmented

    sums = sum_over_batches(vectors, compute_moments)
    mean = sums[-1, :-1] / sums[-1, -1]
    return mean, sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean)


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening fitted on `n_rows` vectors, with `components` as rows by descending variance."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def fits(self, vector: Column) -> Column:
        return is_finite(vector) & (size(vector) == len(self.mean))

    def _project(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.components.T / np.sqrt(self.variances)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace `whitened`, with one element per component; null for invalid vectors."""

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            if not is_valid.any():
                return pa.nulls(len(vectors), pa.list_(pa.float64()))
            whitened = from_matrix(self._project(to_matrix(vectors.drop_null())))
            return whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        return df.withColumn(
            "whitened", whiten(when(self.fits(col(column)), col(column)))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float | None:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This measures numerical error on the training data and drift on new data. Returns None if
        no vector is valid for this model.
        """
        vectors = df.select(col(column).alias("vector")).filter(
            self.fits(col("vector"))
        )
        if vectors.isEmpty():
            return None
        _, covariance = _compute_mean_and_covariance(vectors, self._project)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def fit_whitening(
    df: DataFrame, n_components: int = 8, column: str = "embedding"
) -> WhiteningModel:
    """Fit PCA whitening on all valid vectors, using the population covariance (divisor n).

    A vector is invalid if it is null or empty, has a null or non-finite element, or does not have
    the most common length. Rows are not deduplicated, and other columns are ignored. Components
    with zero variance are dropped, so there may be fewer than `n_components`; empty input has none.
    """
    vectors = df.select(col(column).cast("array<double>").alias("vector"))
    mean = Summarizer.mean(array_to_vector(col("vector")))
    stats = (
        vectors.filter(is_finite(col("vector")))
        .groupBy(size("vector").alias("length"))
        .agg(count("*").alias("n"), mean.alias("mean"))
        .orderBy(desc("n"), desc("length"))
        .first()
    )
    if stats is None:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = stats.mean.toArray()
    valid_df = vectors.filter(
        is_finite(col("vector")) & (size("vector") == stats.length)
    )
    correction, covariance = _compute_mean_and_covariance(
        valid_df, lambda matrix: matrix - centre
    )
    variances, components = compute_leading_eigenpairs(covariance, n_components)
    return WhiteningModel(
        stats.n, centre + correction, components, variances, float(covariance.trace())
    )


def whitening_report(embeddings: DataFrame, n_components: int = 8) -> DataFrame:
    """Quantise and whiten each `embedding`, returning a row per valid `vec_id` and `component`.

    Each row has the `whitened` value, the valid row count `n`, the component's `explained` variance
    ratio and the model's `identity_error`. `deviation` is the exact squared norm of n * x - sum(x),
    where x is the quantised vector, or null if that overflows a long.
    """
    x = F.transform(quantise(col("embedding"), SCALE), lambda element: element + OFFSET)
    quantised_df = embeddings.select("vec_id", x.alias("x")).checkpoint()
    model = fit_whitening(quantised_df, n_components, "x")
    quantised_df = quantised_df.filter(model.fits(col("x")))

    exploded_df = quantised_df.select(posexplode("x").alias("place", "entry"))
    totals = exploded_df.groupBy("place").agg(try_sum(col("entry") - OFFSET)).collect()
    sums = lit([total for _, total in sorted(totals)]).cast("array<long>")
    n = lit(model.n_rows).cast("long")
    diffs = zip_with(
        "x", sums, lambda x, s: try_subtract(try_multiply(n, x - OFFSET), s)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    return (
        model.transform(quantised_df, "x")
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
            lit(model.identity_error(quantised_df, "x"))
            .cast("double")
            .alias("identity_error"),
        )
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Whiten all embeddings along their leading principal components."""
    return whitening_report(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), n_components
    )
