"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on a row's partition and its position within it, so results change with the
file layout and on task retries. These functions hash a row key instead. Samples with different
``salt`` values are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def _hash(row_key: Column | str, seed: int, salt: str) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), row_key)


def uniform(row_key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    top_bits = shiftrightunsigned(_hash(row_key, seed, salt), 64 - _MANTISSA_BITS)
    return top_bits / float(2**_MANTISSA_BITS)


def uniform_int(bound: int, row_key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit integer from 0 to ``bound - 1``."""
    if bound < 1:
        raise ValueError(
            f"The {salt} draw needs at least one value to choose from, not {bound}"
        )
    return pmod(_hash(row_key, seed, salt), lit(bound))


def bernoulli(
    probability: float, row_key: Column | str, seed: int, salt: str
) -> Column:
    """Return a boolean column that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability must lie between 0 and 1, not {probability}")
    return uniform(row_key, seed, salt) < probability
