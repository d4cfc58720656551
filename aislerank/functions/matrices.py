"""Conversions between Arrow array columns and numpy matrices, and distributed matrix sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size matrix statistic over all Arrow batches of a non-empty DataFrame.

    Each task sums its own batches and a shuffle aggregates the partial sums by matrix row, so the
    driver receives one matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(statistic(batch) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": from_matrix(total)}
            )

    rows = (
        df.mapInArrow(sum_partition, "row long, sums array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
        )
        .toArrow()
    )
    return to_matrix(rows.sort_by("row")["sums"])
