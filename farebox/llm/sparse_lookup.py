"""A lookup join for wide rows with a low match rate, which avoids shuffling most unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from farebox.llm.columns import unique_column_name
from farebox.operators.skew import can_broadcast, lookup_stored

# Maximum size of the broadcast Bloom filter, in 64-bit words. At the cap, more keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD, _BITS_PER_KEY = 2, 5


def sparse_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` with a materialized ``table`` that has one row per ``key``.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that pass
    the filter are shuffled. In that case ``rows`` is scanned more than once. The false positive rate is about 0.1%
    at 8 million keys and 20% at 70 million.
    """
    if can_broadcast(table):
        return rows.join(broadcast(table), key, "left")
    n_words = min(table.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    slot_col = unique_column_name(rows, "slot")
    bits_col = unique_column_name(rows, "bits")
    word_index = pmod(xxhash64(key), lit(n_words))
    mask = _bloom_mask(key)
    bloom_filter_df = table.groupBy(word_index.alias(slot_col)).agg(
        bit_or(mask).alias(bits_col)
    )

    probed_df = rows.withColumn(slot_col, word_index).join(
        broadcast(bloom_filter_df), slot_col, "left"
    )
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    candidates_df, unmatched_df = (
        probed_df.where(condition).drop(slot_col, bits_col)
        for condition in (may_match, ~may_match)
    )
    return lookup_stored(candidates_df, table, [key]).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _bloom_mask(key: str) -> Column:
    mask = lit(0).cast("long")
    for salt in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(salt)))
        )
    return mask
