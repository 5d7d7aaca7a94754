"""Skew-resistant joins and window functions.

Adaptive query execution cannot split a window partition, or a join whose other side comes directly
from an aggregate on the same key. This module salts hot keys instead: their rows are distributed
across salt buckets (slices), and the few matching rows on the other side are replicated to every
bucket. Other keys are not salted, and the result always equals that of the plain join or window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from txnlake.functions.names import find_missing_names, columns
from txnlake.schema import TRANSACTION_ID
from txnlake.session import shuffle_partitions

# Broadcast tables that are known to have at most this many rows.
BROADCAST_ROWS = 100_000

# A key with more rows than this is hot, and is salted into buckets of about this size or smaller.
ROWS_PER_SLICE = 100_000

# A few buckets can easily hash to the same task, so split them further, up to about this many.
_SLICES_FOR_BALANCE = 64

# Caps both the number of hot keys and the buckets per key at this many per shuffle partition. An
# unlisted key or a single bucket then holds at most 1 / PARTS_PER_TASK of an average task's rows.
PARTS_PER_TASK = 16

# Salt column: 0 for a regular key, 1 or higher for a hot key.
SLICE = "_slice"

# Timeline marker column: true for the rows being enriched, false for the interleaved entries.
IS_ROW = "_is_row"

_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of the ``on`` columns, as a mapping from key hash to salt bucket count."""

    on: Sequence[str]
    slices: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls, rows: DataFrame, on: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys, shuffling only a 0.1% sample of the key columns.

        The estimate affects data distribution only, never results. Pass ``row_count`` if it is
        known, to skip the scan for small tables.
        """
        if row_count is not None and row_count <= ROWS_PER_SLICE:
            return cls(on)
        limit = PARTS_PER_TASK * shuffle_partitions(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_SLICE / ROWS_PER_SLICE)
        hot_keys_df = (
            rows.select(*on)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*on))
            .agg(ceil(F.count("*") / (fraction * ROWS_PER_SLICE)).alias("slices"))
            .where(col("slices") > 1)
            .orderBy(desc("slices"))
            .limit(limit)
        )
        bucket_counts = dict(hot_keys_df.collect())
        split_factor = max(
            1, _SLICES_FOR_BALANCE // max(1, sum(bucket_counts.values()))
        )
        return cls(
            on,
            {
                key: min(count * split_factor, limit)
                for key, count in bucket_counts.items()
            },
        )

    def spread(self, rows: DataFrame, salt_cols: Sequence[Column | str]) -> DataFrame:
        """Assign each row a salt by hashing ``salt_cols``, which should vary within a key."""
        bucket_count = col(SLICE)
        salt = when(
            bucket_count > 0, pmod(xxhash64(*salt_cols), bucket_count) + 1
        ).otherwise(0)
        return self._with_slice_count(rows).withColumn(SLICE, salt.cast("int"))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        salts = sequence(least(SLICE, lit(1)), SLICE)
        return self._with_slice_count(table).withColumn(SLICE, explode(salts))

    def filter(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._with_slice_count(rows).where(col(SLICE) > 0).drop(SLICE)

    def _with_slice_count(self, rows: DataFrame) -> DataFrame:
        if not self.slices:
            return rows.withColumn(SLICE, lit(0))
        bucket_counts = pa.table(
            {
                "_key_hash": pa.array(self.slices.keys(), pa.int64()),
                SLICE: pa.array(self.slices.values(), pa.int32()),
            }
        )
        hot_keys_df = broadcast(rows.sparkSession.createDataFrame(bucket_counts))
        return (
            rows.join(hot_keys_df, xxhash64(*self.on) == col("_key_hash"), "left")
            .withColumn(SLICE, coalesce(SLICE, lit(0)))
            .drop("_key_hash")
        )


def fits_broadcast(max_rows: int | None) -> bool:
    """Return whether a table of at most ``max_rows`` rows can be broadcast. None means unbounded."""
    return max_rows is not None and max_rows <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, max_rows: int | None) -> DataFrame:
    return broadcast(table) if fits_broadcast(max_rows) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    table_rows: int | None = None,
    hot: HotKeys | None = None,
    spread_by: Sequence[Column | str] = (TRANSACTION_ID,),
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique join keys. Either side can be any size.

    ``table_rows`` is a guaranteed upper bound on the table's row count. If it is small enough, the
    table is broadcast; otherwise the join is salted. Pass ``hot`` to reuse known hot keys.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or inner join, not {how}")
    if fits_broadcast(table_rows):
        return rows.join(broadcast(table), list(on), how)
    hot = hot or HotKeys.find(rows, on)
    if not hot.slices:
        return rows.join(table, list(on), how)
    _require_same_key_types(rows, table, on)
    return (
        hot.spread(rows, spread_by).join(hot.copy(table), [*on, SLICE], how).drop(SLICE)
    )


def apply_timeline_window(
    rows: DataFrame,
    entries_df: DataFrame,
    hot: HotKeys,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    spread_by: Sequence[Column | str] = (TRANSACTION_ID,),
) -> DataFrame:
    """Add window columns computed per key over ``rows`` and ``entries_df``, in a single shuffle.

    This replaces a range or as-of join, which would pair every row of a key with every entry.
    ``entries_df`` must be pre-aggregated to at most one row per key and hour. ``build_columns``
    receives a window partitioned by key, without ordering or a frame, and returns the new columns.
    """
    _require_same_key_types(rows, entries_df, hot.on)
    timeline_df = (
        hot.spread(rows, spread_by)
        .withColumn(IS_ROW, lit(True))
        .unionByName(
            hot.copy(entries_df).withColumn(IS_ROW, lit(False)),
            allowMissingColumns=True,
        )
    )
    # Put the hash first so the window's sort compares numbers instead of strings.
    window_cols = dict(
        build_columns(Window.partitionBy(xxhash64(*hot.on, SLICE), *hot.on, SLICE))
    )
    passthrough_cols = columns(find_missing_names(rows.columns, window_cols))
    return (
        timeline_df.withColumns(window_cols)
        .where(IS_ROW)
        .select(*passthrough_cols, *window_cols)
    )


def _require_same_key_types(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> None:
    # Equal numbers of different widths hash differently, so a hot key would fail to match.
    left_types, right_types = (
        [dtype for _, dtype in df.select(*on).dtypes] for df in (rows, table)
    )
    if left_types != right_types:
        raise TypeError(
            f"The keys {list(on)} are {left_types} in the rows but {right_types} in the table"
        )
