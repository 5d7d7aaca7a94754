"""Bloom filter for pre-filtering a large table by a set of keys without shuffling the table.

A key set too large to broadcast is encoded as a split-block Bloom filter, which is broadcast
instead. Each key sets one bit in every word of one block, and a row passes if all the bits for its
key are set.
"""

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from txnlake.functions.names import columns

# Two bytes per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the bitset at 32 MB. The false positive rate rises beyond 16 million keys.
MAX_BLOCKS = 500_000

_WORDS = [f"_word_{number}" for number in range(8)]


class KeyBloomFilter:
    """Bloom filter over the ``on`` columns of ``keys``, with no false negatives.

    ``key_count`` is only used to size the filter. Rows that pass still need an exact join to remove
    false positives.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str], key_count: int):
        self._block_count = min(
            max(math.ceil(key_count / KEYS_PER_BLOCK), 1), MAX_BLOCKS
        )
        # Cast to the key types, because equal numbers of different widths hash differently.
        cols_and_fields = zip(columns(on), keys.select(columns(on)).schema)
        self._hash = xxhash64(
            *(col.try_cast(field.dataType) for col, field in cols_and_fields)
        )
        key_hash = F.col("_hash")
        # Each task sees few keys per block, so hashes are cheaper to shuffle than partial blocks.
        self._blocks = (
            keys.select(self._hash.alias("_hash"))
            .withColumn("_block", self._block_of(key_hash))
            .repartition("_block")
            .groupBy("_block")
            .agg(
                *(
                    bit_or(mask).alias(word)
                    for word, mask in _bit_masks(key_hash).items()
                )
            )
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that might match a key."""
        return self._join(rows, "left_semi")

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return the rows that fail the filter and so cannot match any key."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        in_block = self._block_of(self._hash) == F.col("_block")
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(self._hash).items()
        )
        join_condition = functools.reduce(operator.and_, bit_checks, in_block)
        return rows.join(broadcast(self._blocks), join_condition, how)

    def _block_of(self, key_hash: Column) -> Column:
        return pmod(xxhash64(key_hash), lit(self._block_count))


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word, positioned by six bits of the key's hash."""
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORDS))
    )
    one = lit(1).cast("long")
    return {
        word: call_function("shiftleft", one, offset)
        for word, offset in zip(_WORDS, offsets)
    }
