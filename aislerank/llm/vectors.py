"""Validation and quantisation helpers for operators that need finite, equal-length embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    floor,
    forall,
    lit,
    size,
    transform,
    when,
)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-empty and has no null, infinite or NaN elements."""
    all_finite = forall(vector, lambda element: F.abs(element) < float("inf"))
    return coalesce((size(vector) > 0) & all_finite, lit(False))


def quantise(vector: Column, scale: int) -> Column:
    """Scale each element and floor it to a long; null unless the scaled magnitude is below 2^53."""

    def to_long(element: Column) -> Column:
        scaled = scale * element.cast("double")
        return when(F.abs(scaled) < 2.0**53, floor(scaled))

    return transform(vector, to_long)


def get_modal_length(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the most common vector length and its row count, preferring the longer on ties."""
    length_counts = df.groupBy(size(column).alias("length")).count()
    return tuple(length_counts.orderBy(desc("count"), desc("length")).first() or (0, 0))
