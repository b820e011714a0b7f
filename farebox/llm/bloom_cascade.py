"""Bloom filter cascade: exact set membership over a known universe of keys, as a column expression.

The first filter holds the members. The second holds the first filter's false positives from the universe, the
third holds the members that pass the second, and so on until a level has no false positives (Larisch et al.,
"CRLite", 2017). A key is a member if the first level to reject it is one that holds non-members.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from farebox.functions.basics import array_literal
from farebox.session import write_and_reread

# False positive probability of every level after the first.
DEEP_LEVEL_FPP = 1 / 64

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    salt: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys_df: DataFrame, n_keys: int, error_rate: float, salt: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. Executors set the bits; only the aggregated words are collected."""
        n_hashes = max(1, round(-math.log2(error_rate)))
        words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / _WORD_BITS)
        bits_df = keys_df.select(
            explode(_bit_positions(col("key"), salt, n_hashes, len(words))).alias("bit")
        )
        masks = call_function("shiftleft", lit(1).cast("long"), _bit_offset(col("bit")))
        for word_index, mask in (
            bits_df.groupBy(_word_index(col("bit"))).agg(bit_or(masks)).collect()
        ):
            words[word_index] = mask
        return cls(salt, n_hashes, words)

    def passes(self, key: Column) -> Column:
        words = array_literal(self.words, "long")
        bits = _bit_positions(key, self.salt, self.hashes, len(self.words))
        return forall(
            bits,
            lambda bit: bit_get(get(words, _word_index(bit)), _bit_offset(bit)) == 1,
        )


@dataclass(frozen=True)
class Cascade:
    levels: list[BloomFilter]

    @classmethod
    def of(
        cls,
        members: DataFrame,
        universe: DataFrame,
        first_error_rate: float | None = None,
    ) -> "Cascade":
        """Build a cascade that separates ``members`` from the rest of ``universe``. Both have one column, ``key``.

        ``members`` must be distinct; ``universe`` may contain duplicates and is never shuffled. By default the
        first level produces about as many false positives as there are members, so the whole cascade takes about
        ``1.44 * log2(universe / members) + 10`` bits per member.
        """
        n_keys = members.count()
        if not n_keys:
            return cls([])
        if first_error_rate is None:
            n_universe = universe.agg(approx_count_distinct("key")).first()[0]
            first_error_rate = min(DEEP_LEVEL_FPP, n_keys / max(n_universe, 1))

        levels = [BloomFilter.of(members, n_keys, first_error_rate, salt=0)]
        positives = universe.where(levels[0].passes(col("key"))).distinct()
        included = write_and_reread(positives.join(members, "key", "anti"), "cascade")
        excluded = members
        while n_keys := included.count():
            levels.append(
                BloomFilter.of(included, n_keys, DEEP_LEVEL_FPP, salt=len(levels))
            )
            included, excluded = (
                write_and_reread(
                    excluded.where(levels[-1].passes(col("key"))), "cascade"
                ),
                included,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for keys in the universe; other keys may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _bit_positions(key: Column, salt: int, n_hashes: int, n_words: int) -> Column:
    def hash_to_bit(index: Column) -> Column:
        return pmod(xxhash64(lit(salt), index, key), lit(n_words * _WORD_BITS))

    return transform(sequence(lit(1), lit(n_hashes)), hash_to_bit)


def _word_index(bit: Column) -> Column:
    return shiftright(bit, 6).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % _WORD_BITS).cast("int")
