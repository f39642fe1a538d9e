"""Joins with a low match rate that avoid shuffling most unmatched rows.

A small lookup table is broadcast. For a larger one, only a blocked Bloom filter is broadcast
(Putze, Sanders and Singler, 2007), and rows that pass it go through an exact shuffle join. The
filter size is capped; overloading it adds false positives, which cost time but not correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from marketvane.operators.relational import measure_table_size
from marketvane.runtime import checkpoint_to_shared_dir

MAX_BROADCAST_BYTES = 2**25
# Each key sets its bits in one 64-bit word. Up to this load, the false positive rate is 1 in 200.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4
# The filter has at most 2**22 words (32 MB) and is broadcast in pages of 2**6 words.
MAX_ADDRESS_BITS, PAGE_BITS = 22, 6


def sparse_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute `rows.join(lookup_df, join_keys, how)` for an `inner`, `left` or `anti` join.

    The join keys must have the same types on both sides. `lookup_df` is evaluated once. Left and
    anti joins may evaluate `rows` twice, so it must be deterministic.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"Cannot do a sparse {how} join")
    if rows.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise ValueError(
            f"The types of {join_keys} differ between the sides, and so would their hashes"
        )
    lookup_df = checkpoint_to_shared_dir(lookup_df)
    lookup_count, size_bytes = measure_table_size(lookup_df)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(join_keys), how)

    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, lookup_df, join_keys, lookup_count
    )
    joined_df = candidates_df.join(lookup_df, list(join_keys), how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], lookup_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup_df`.

    `lookup_count` is the row count of `lookup_df` and determines the filter size.
    """
    address_bits = min(
        max((lookup_count // KEYS_PER_WORD).bit_length(), PAGE_BITS), MAX_ADDRESS_BITS
    )
    key_hash = xxhash64(*join_keys).alias("_hash")
    address = col("_hash").bitwiseAND(2**address_bits - 1)
    page = shiftright(address, PAGE_BITS)
    mask = _bloom_bit_mask(col("_hash"))

    empty_filter_df = lookup_df.sparkSession.range(2**address_bits).withColumn(
        "bits", lit(0)
    )
    words = sort_array(collect_list(struct("id", "bits")))["bits"]
    pages_df = checkpoint_to_shared_dir(
        empty_filter_df.union(lookup_df.select(key_hash).select(address, mask))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(shiftright("id", PAGE_BITS).alias("_page"))
        .agg(words.alias("_words"))
    )
    word = get("_words", address.bitwiseAND(2**PAGE_BITS - 1).cast("int"))
    might_match = word.bitwiseAND(mask) == mask
    probed_df = rows.select("*", key_hash).join(
        broadcast(pages_df), page == col("_page")
    )
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask within its word from the hash bits not used for addressing."""

    def single_bit_mask(index: int) -> Column:
        bit_position = shiftright(key_hash, MAX_ADDRESS_BITS + 6 * index).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("long"), bit_position.cast("int"))

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(single_bit_mask, range(BITS_PER_KEY))
    )
