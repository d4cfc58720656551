"""Salted aggregation and joins for attaching per-group values to rows with skewed keys.

A window function would send all rows of a hot key to a single task. Instead, groups are reduced
with map-side aggregation, and the summary is joined back on the key and a salt. The summary records
which salts each group uses, so only large groups are replicated across many salts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
)

# One salt per bit of a long. Adaptive query execution splits any partitions that remain skewed.
N_SALTS = 64


def salted_aggregate(
    df: DataFrame, keys: list[str], salt_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group with its aggregates and the `salts` bitmask `salted_join` needs.

    `salt_cols` are hashed to derive the salt and should vary within a group.
    """
    salt = pmod(F.hash(*salt_cols), lit(N_SALTS))
    salt_bit = call_function("shiftleft", lit(1).cast("long"), salt)
    return df.groupBy(*keys).agg(*aggregates, bit_or(salt_bit).alias("salts"))


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `summary` on the keys and a salt, adding or replacing the summary's columns.

    `summary` comes from `salted_aggregate` and may since have been filtered or given more columns.
    With `how="left_anti"`, return the rows whose group is not in the summary instead.
    """
    value_cols = [name for name in summary.columns if name not in [*keys, "salts"]]
    used_salts = F.filter(
        lit(list(range(N_SALTS))), lambda salt: bit_get("salts", salt) == 1
    )
    salted_summary = summary.select(
        *keys, *value_cols, explode(used_salts).alias("salt")
    )
    row_salt = pmod(F.hash(*[f"rows.{name}" for name in salt_cols]), lit(N_SALTS))
    key_conditions = [col(f"rows.{key}") == col(f"summary.{key}") for key in keys]
    return (
        df.drop(*value_cols)
        .alias("rows")
        .join(
            salted_summary.alias("summary"),
            [*key_conditions, row_salt == col("summary.salt")],
            how,
        )
        .select(
            "rows.*", *[f"summary.{name}" for name in value_cols if how != "left_anti"]
        )
    )
