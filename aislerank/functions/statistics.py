"""Exact order statistics, histograms and bootstrap intervals for groups of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from aislerank.functions.concurrency import tasks_for
from aislerank.settings import TIE_DECIMALS

# Spark's exact percentile keeps a group's values in one task's memory. Larger groups than this
# are ranked across the cluster instead.
MAX_VALUES_PER_TASK = 500_000


def add_running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    weights: list[str],
    n_partitions: int = 0,
) -> DataFrame:
    """Add the exclusive running sum `W_before` and the group total `W_total` for each weight W.

    Keys must not be null, and `order` must be unique within a group. An ordinary window would
    sort each group in one task. Here the rows are evenly range-partitioned, each partition sums
    its own rows, and the group-level window only sees one subtotal per partition.

    Args:
        n_partitions: the number of range partitions, for inputs with a few large groups. Each
            partition then runs in its own task.
    """
    # Range bounds are sampled, so checkpoint to give both uses below the same partitions.
    partitioned = (
        df.repartitionByRange(*([n_partitions] if n_partitions else []), *keys, *order)
        .withColumn("slice", spark_partition_id())
        .checkpoint()
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(*[F.sum(w).alias(w) for w in weights])
        .select(
            *keys,
            "slice",
            *[
                (F.sum(w).over(group_window.orderBy("slice")) - col(w)).alias(
                    f"{w}_skip"
                )
                for w in weights
            ],
            *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weights],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if n_partitions:
        partitioned = partitioned.repartitionById(n_partitions, "slice")
        offsets = broadcast(offsets)
    return partitioned.join(offsets, [*keys, "slice"]).select(
        *df.columns,
        *[
            (col(f"{w}_skip") + F.sum(w).over(running_window) - col(w)).alias(
                f"{w}_before"
            )
            for w in weights
        ],
        *[f"{w}_total" for w in weights],
    )


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    column: str,
    probabilities: list[float],
    weight: str | None = None,
) -> DataFrame:
    """Return the keys and an array of linearly interpolated `quantiles` for each non-empty group.

    Null values are skipped, and keys must not be null. `weight` names an optional frequency column.
    The input is read more than once, so pass a plain scan or a checkpoint.
    """
    values = df.select(
        *keys,
        col(column).cast("double").alias("value"),
        (col(weight) if weight else lit(1)).alias("n"),
    ).filter(col("value").isNotNull())
    percentiles = percentile("value", probabilities, col("n")).alias("quantiles")
    large_groups = (
        values.groupBy(*keys).count().filter(col("count") > MAX_VALUES_PER_TASK)
    )
    (n_values,) = large_groups.agg(F.sum("count")).first()
    if n_values is None:
        return values.groupBy(*keys).agg(percentiles)

    # Large groups are necessarily few, so broadcast their keys. A shuffle join would sort each
    # entire group in a single task.
    large_groups = broadcast(large_groups.select(*keys).checkpoint())
    counts = (
        values.join(large_groups, keys, "left_semi")
        .groupBy(*keys, "value")
        .agg(F.sum("n").alias("n"))
    )
    interpolated = []
    for probability in probabilities:
        position = probability * (col("n_total") - 1)
        lower = F.max(when(col("n_before") <= floor(position), col("value")))
        upper = F.max(when(col("n_before") <= ceil(position), col("value")))
        interpolated.append(lower + (position - floor(position)) * (upper - lower))
    large_group_quantiles = (
        add_running_totals(
            counts, keys, ["value"], ["n"], tasks_for(df.sparkSession, n_values)
        )
        .groupBy(*keys, "n_total")
        .agg(array(*interpolated).alias("quantiles"))
        .drop("n_total")
    )
    small_group_quantiles = (
        values.join(large_groups, keys, "left_anti").groupBy(*keys).agg(percentiles)
    )
    return small_group_quantiles.unionByName(large_group_quantiles)


def column_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float]
) -> dict[str, list[float | None]]:
    """Return each column's exact quantiles over all rows; all None if it has no non-null values."""
    values = df.select(*[col(column).cast("double") for column in columns]).unpivot(
        [], columns, "column_name", "number"
    )
    quantiles = dict(
        exact_quantiles(values, ["column_name"], "number", probabilities).collect()
    )
    return {
        column: quantiles.get(column, [None] * len(probabilities)) for column in columns
    }


def compute_histogram(values: DataFrame, key: str, n_bins: dict[str, int]) -> DataFrame:
    """Count the `value` column in equal-width bins that span each group's range.

    `n_bins` maps each group to include to its number of bins. Returns the key, `bin`,
    `lower_edge`, `upper_edge` and `n`, empty bins included. A constant group gets a range of
    width 1 centred on its value, and a group without values has no rows.
    """
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    n_bins_by_group = create_map(
        *[lit(part) for entry in n_bins.items() for part in entry]
    )
    values = values.filter(col(key).isin(*n_bins) & col("value").isNotNull())
    ranges = values.groupBy(key).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
        n_bins_by_group[col(key)].alias("n_bins"),
    )

    position = F.round(
        (col("value") - col("low")) / col("span") * col("n_bins"), TIE_DECIMALS
    )
    counts = (
        # Safe to broadcast: the ranges have at most one row per entry of n_bins.
        values.join(broadcast(ranges), key)
        .groupBy(
            key, least(floor(position), col("n_bins") - 1).cast("int").alias("bin")
        )
        .agg(count("*").alias("n"))
    )
    width = col("span") / col("n_bins")
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), col("n_bins") - 1)))
        .join(counts, [key, "bin"], "left")
        .select(
            key,
            "bin",
            (col("low") + col("bin") * width).alias("lower_edge"),
            (col("low") + (col("bin") + 1) * width).alias("upper_edge"),
            coalesce("n", lit(0)).alias("n"),
        )
    )


def bootstrap_interval_from_counts(
    losses: Column, ties: Column, wins: Column, seed: int, n_resamples: int = 1000
) -> Column:
    """Return struct(lo, hi), the 95% bootstrap interval of the mean, from counts of -1, 0 and 1.

    Resampling n observations with replacement only changes the count of each outcome, and those
    counts are multinomial. So Spark counts the three outcomes and the resamples are drawn from
    the counts: the ordinary percentile bootstrap, at a cost that doesn't grow with n. Both bounds
    are null if all counts are 0.
    """

    def compute_interval(counts: np.ndarray) -> dict:
        n = counts.sum()
        if n == 0:
            return {"lo": None, "hi": None}
        samples = np.random.default_rng(seed).multinomial(
            n, counts / n, size=n_resamples
        )
        return dict(
            zip(
                ["lo", "hi"],
                np.quantile((samples[:, 2] - samples[:, 0]) / n, [0.025, 0.975]),
            )
        )

    @arrow_udf("struct<lo: double, hi: double>")
    def resample(losses: pa.Array, ties: pa.Array, wins: pa.Array) -> pa.Array:
        intervals = [
            compute_interval(counts) for counts in np.column_stack([losses, ties, wins])
        ]
        return pa.array(
            intervals, pa.struct([("lo", pa.float64()), ("hi", pa.float64())])
        )

    return resample(losses, ties, wins)


def bootstrap_interval(outcome: Column, seed: int) -> Column:
    """Aggregate outcomes of -1, 0 or 1 with `bootstrap_interval_from_counts`, skipping nulls."""
    return bootstrap_interval_from_counts(
        count_if(outcome < 0), count_if(outcome == 0), count_if(outcome > 0), seed
    )


def _bootstrap_weighted_units(
    unit_counts: DataFrame, keys: list[str], seed: int, n_resamples: int
) -> DataFrame:
    """Return each group's unit count `n`, `mean` (total `value` / total `size`), `lo` and `hi`.

    Each input row represents `n` identical units. As in `bootstrap_interval_from_counts`, a
    resample is a multinomial draw over the rows, so its cost doesn't grow with the unit count.
    """

    def resample(group: pa.Table) -> pa.Table:
        group = group.sort_by([("value", "ascending"), ("size", "ascending")])
        counts, values, sizes = (
            group[name].to_numpy() for name in ("n", "value", "size")
        )
        n, rng = counts.sum(), np.random.default_rng(seed)

        def weighted_mean(weights: np.ndarray) -> float:
            return weights / (weights @ sizes) @ values

        means = [
            weighted_mean(rng.multinomial(n, counts / n)) for _ in range(n_resamples)
        ]
        lo, hi = np.quantile(means, [0.025, 0.975])
        stats = {"n": [n], "mean": [weighted_mean(counts)], "lo": [lo], "hi": [hi]}
        return pa.table({key: group[key][:1] for key in keys} | stats)

    schema = f"{unit_counts.select(keys).schema.toDDL()}, n long, mean double, lo double, hi double"
    return unit_counts.groupBy(*keys).applyInArrow(resample, schema)


def bootstrap_mean_intervals(
    df: DataFrame, keys: list[str], column: str, seed: int, n_resamples: int = 1000
) -> DataFrame:
    """Return each group's `n`, `mean` and 95% bootstrap interval (`lo`, `hi`) for values in [-1, 1].

    The values are grouped into at most 20,001 narrow bins, each represented by its mean.
    Null values are skipped.
    """
    # Clamp to the bin's min and max so that the mean of identical values stays exact.
    bin_mean = greatest(least(avg(column), F.max(column)), F.min(column))
    bins = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, F.round(column, 4))
        .agg(count("*").alias("n"), bin_mean.alias("value"), lit(1).alias("size"))
    )
    return _bootstrap_weighted_units(bins, keys, seed, n_resamples)


def bootstrap_paired_intervals(
    df: DataFrame, keys: list[str], baseline: str, variants: list[str], seed: int
) -> DataFrame:
    """Return `n` and a struct(mean, lo, hi) for the baseline and each variant column, per group.

    Variant statistics describe the paired, per-row difference from the baseline, which controls
    for some users being easier to serve than others.
    """
    differences = df.withColumns({name: col(name) - col(baseline) for name in variants})
    values = differences.unpivot(keys, [baseline, *variants], "subject", "outcome")
    return (
        bootstrap_mean_intervals(values, [*keys, "subject"], "outcome", seed)
        .groupBy(*keys, "n")
        .pivot("subject", [baseline, *variants])
        .agg(first(struct("mean", "lo", "hi")))
    )


def bootstrap_ratio_intervals(
    units: DataFrame,
    keys: list[str],
    events: str,
    trials: str,
    seed: int,
    n_resamples: int = 1000,
) -> DataFrame:
    """Like `bootstrap_mean_intervals`, but for a ratio of summed counts, resampling whole units.

    A unit's absolute event count must not exceed its trial count. T trials in total then give at
    most about 1.3 T^(2/3) distinct (events, trials) pairs, and far fewer on non-adversarial data.
    """
    grouped = units.groupBy(
        *keys, col(events).alias("value"), col(trials).alias("size")
    )
    return _bootstrap_weighted_units(
        grouped.agg(count("*").alias("n")), keys, seed, n_resamples
    )
