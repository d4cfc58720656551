"""Salted joins for skewed keys, and a Bloom filter to prune unmatched rows before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

ROWS_PER_TILE = 1024
# A key that needs at most this many tiles (salt buckets) is not worth salting.
MAX_UNSPLIT_TILES = 4
# When joining to a table with one row per key, a tile's output is no larger than its input.
ROWS_PER_LOOKUP_TILE = 250_000
MAX_BROADCAST_GRIDS = 100_000
# This load factor gives a false positive rate of about 1%. The rate rises once the filter is full.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 2**20


def _materialise_skewed_keys(skewed_keys: DataFrame) -> DataFrame | None:
    """Materialise the skewed keys: None if empty, broadcast if small enough, else checkpointed."""
    collected = skewed_keys.limit(MAX_BROADCAST_GRIDS + 1).toArrow()
    if len(collected) == 0:
        return None
    if len(collected) <= MAX_BROADCAST_GRIDS:
        return broadcast(
            skewed_keys.sparkSession.createDataFrame(collected, skewed_keys.schema)
        )
    return skewed_keys.checkpoint()


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    id_columns: list[str],
    rows_per_tile: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting skewed keys to limit the rows per task.

    The rows of a skewed key are hashed into tiles by `id_columns`, and its lookup row is replicated
    to each tile. `df` is read twice, so it should be a checkpoint or a cheap view of one.
    """
    n_tiles = ceil(count("*") / (rows_per_tile or ROWS_PER_LOOKUP_TILE)).cast("int")
    tile_counts = df.groupBy(keys).agg(n_tiles.alias("n_tiles"))
    skewed_keys = _materialise_skewed_keys(
        tile_counts.filter(col("n_tiles") > MAX_UNSPLIT_TILES)
    )
    if skewed_keys is None:
        return df.join(lookup_df, keys, how)

    n_tiles = coalesce("n_tiles", lit(1))
    salted_df = df.join(skewed_keys, keys, "left").withColumn(
        "tile", pmod(F.hash(*id_columns), n_tiles)
    )
    replicated_df = lookup_df.join(skewed_keys, keys, "left").withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    return (
        salted_df.drop("n_tiles")
        .join(replicated_df.drop("n_tiles"), [*keys, "tile"], how)
        .drop("tile")
    )


def cut_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ids: list[str],
    right_ids: list[str],
    rows_per_tile: int | None = None,
    right_rows_per_tile: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both DataFrames with `tile_row` and `tile_column`, to join or cogroup on with the key.

    A key with m rows on the left and n on the right produces m * n pairs. Adaptive query execution
    only considers input bytes, so it assigns a key with modest input and huge output to a single
    task. Here each skewed key is split into a grid of tiles: left rows are hashed by their ids to a
    grid row and replicated across its columns, and right rows the other way round. Every pair then
    occurs in exactly one tile of bounded size. Other keys use a single tile and are not replicated.

    If `right` has one row per key, no left row is replicated, so a left join is safe.
    Both DataFrames are read twice, so they should be checkpoints or cheap views of them.
    """
    tile_height = rows_per_tile or ROWS_PER_TILE
    tile_width = right_rows_per_tile or tile_height
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    skewed_keys = (
        left.select(key, lit(True).alias("is_left"))
        .unionByName(right.select(key, lit(False).alias("is_left")))
        .groupBy(key)
        .agg(
            ceil(n_left / tile_height).cast("int").alias("n_tile_rows"),
            greatest(ceil(n_right / tile_width), lit(1))
            .cast("int")
            .alias("n_tile_columns"),
        )
        .filter(
            col("n_tile_rows").cast("long") * col("n_tile_columns") > MAX_UNSPLIT_TILES
        )
    )
    if (skewed_keys := _materialise_skewed_keys(skewed_keys)) is None:
        single_tile = {"tile_row": lit(0), "tile_column": lit(0)}
        return left.withColumns(single_tile), right.withColumns(single_tile)

    n_rows = coalesce("n_tile_rows", lit(1))
    n_columns = coalesce("n_tile_columns", lit(1))
    salted_left = left.join(skewed_keys, key, "left").select(
        *left.columns,
        pmod(F.hash(*left_ids), n_rows).alias("tile_row"),
        explode(sequence(lit(0), n_columns - 1)).alias("tile_column"),
    )
    salted_right = right.join(skewed_keys, key, "left").select(
        *right.columns,
        explode(sequence(lit(0), n_rows - 1)).alias("tile_row"),
        pmod(F.hash(*right_ids), n_columns).alias("tile_column"),
    )
    return salted_left, salted_right


def add_bloom_filter_flag(
    df: DataFrame, build_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `may_match`, true for every row whose keys are in `build_df` and a few false positives.

    The keys of `build_df` are broadcast as a Bloom filter of bounded size, so `df` is not shuffled.
    The keys must have the same types in both DataFrames. `build_df` is read twice.
    """
    n_words = min(MAX_FILTER_WORDS, build_df.count() // KEYS_PER_FILTER_WORD + 1)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(n_words)).alias("filter_word")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 46, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = build_df.groupBy(word_index).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    may_match = col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return (
        df.select("*", word_index)
        .join(broadcast(bloom_filter), "filter_word", "left")
        .select(*df.columns, may_match.alias("may_match"))
    )
