"""Skew-resistant aggregation and join helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillworks.session import parallelism

# Label of the total row in a report, covering every value of a filter.
ALL = "All"

# Keys above this share of the rows are salted. There can be at most 1 / HOT_KEY_SHARE of them.
HOT_KEY_SHARE = 0.005

# Each key sets a few bits in one 64-bit word of the Bloom filter, giving a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# Caps the broadcast size of a Bloom filter. Additional keys only raise the false positive rate.
MAX_FILTER_KEYS = 2**24


def mode_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by the lowest value."""
    counts_df = df.dropna(subset=[key, value_col]).groupBy(key, value_col).count()
    mode_struct = F.min(struct((-col("count")).alias("rarity"), value_col))
    return counts_df.groupBy(key).agg(mode_struct[value_col].alias(value_col))


def with_share(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Add each row's ``share`` of the column's total."""
    return counts_df.withColumn(
        "share", col(count_col) / counts_df.agg(F.sum(count_col)).scalar()
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size with unique join keys, salting hot keys to avoid skew.

    Hot keys, including null, are detected in one pass over ``df``, or over ``keys_like`` if given as a cheaper scan.
    Their rows are spread across all partitions by ``row_id``, and only the lookup rows for those keys are replicated.
    """
    key_hash = xxhash64(key)
    key_hashes_df = (df if keys_like is None else keys_like).select(
        key_hash.alias("key")
    )
    hot_key_hashes = key_hashes_df.stat.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    num_salts = when(
        key_hash.isin(hot_key_hashes), parallelism(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Iterable[str], expected_items: int
) -> DataFrame:
    """Keep the rows of ``df`` whose keys may be in ``build_df``, without shuffling ``df``. Allows false positives."""
    word_index = pmod(
        xxhash64(*keys), lit(min(expected_items, MAX_FILTER_KEYS) // KEYS_PER_WORD + 1)
    )
    # A 64-bit shift uses only the lowest six bits of the shift amount, so the positions need no masking.
    bit_positions = [shiftright(F.hash(*keys), 6 * i) for i in range(BITS_PER_KEY)]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    bloom_cols = {
        "_word": word_index,
        "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
    bloom_df = (
        build_df.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
    probed_df = df.withColumns(bloom_cols).join(broadcast(bloom_df), "_word")
    return probed_df.filter(
        col("_bits").bitwiseAND(col("_mask")) == col("_mask")
    ).select(*df.columns)
