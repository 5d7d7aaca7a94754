"""Approximate quantile bucketing using a column-pruned scan instead of a global sort."""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, get, lit, when

_SAMPLES_PER_LEVEL = 30


def with_quantile_ranks(
    df: DataFrame,
    exprs: Mapping[str, Column],
    num_buckets: int,
    row_count: int | None = None,
) -> DataFrame:
    """Add an approximate quantile rank from 0 to ``num_buckets - 1`` for each expression.

    Supports numeric, timestamp and string values. Ranks are monotonic in the value, with null
    lowest and NaN highest. Pass ``row_count``, or an upper bound on it, to avoid counting the rows.

    As in Spark's range partitioning, boundaries are estimated from a small sample per bucket.
    Sampling affects only how evenly rows are distributed across buckets.
    """
    if num_buckets == 1:
        return df.withColumns({name: lit(0) for name in exprs})
    values_df = df.select(*(expr.alias(name) for name, expr in exprs.items()))
    dtypes = {
        name: "string" if dtype == "string" else "double"
        for name, dtype in values_df.dtypes
    }
    sample_size = num_buckets * _SAMPLES_PER_LEVEL
    samples = (
        values_df.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))
        .sample(sample_size / max(sample_size, row_count or df.count()), seed=0)
        .toArrow()
    )
    ranks = {
        name: _bucket_index(
            exprs[name], _quantile_boundaries(samples[name], num_buckets), dtype
        )
        for name, dtype in dtypes.items()
    }
    return df.withColumns(ranks)


def _quantile_boundaries(samples: pa.ChunkedArray, num_buckets: int) -> list:
    """Return the lower bound of each bucket after the first, in ascending order."""
    sorted_values = samples.drop_null().sort().to_pylist()
    if not sorted_values:
        return []
    return [
        sorted_values[len(sorted_values) * i // num_buckets]
        for i in range(1, num_buckets)
    ]


def _bucket_index(value: Column, boundaries: Sequence, dtype: str) -> Column:
    """Count the ``boundaries`` less than or equal to ``value`` using binary search."""
    # Send the boundaries to the JVM as JSON in a single call; the optimizer constant-folds them.
    boundary_array = from_json(lit(json.dumps(boundaries)), f"array<{dtype}>")
    strides = [2**bit for bit in reversed(range(len(boundaries).bit_length() or 1))]

    def advance(rank: Column, stride: Column) -> Column:
        can_advance = get(boundary_array, rank + stride - 1) <= value.cast(dtype)
        return when(can_advance, rank + stride).otherwise(rank)

    return aggregate(lit(strides), lit(0), advance)
