"""Distributed running aggregates over an entire table.

An unpartitioned window sorts all rows in a single task. To avoid this, rows are range-partitioned
by the sort key. Each range is accumulated independently and combined with the aggregate of all
preceding ranges.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, zeroifnull

from txnlake.operators.ranks import with_quantile_ranks
from txnlake.session import shuffle_partitions

RANGE = "_range"
ROWS_PER_RANGE = 100_000

# More ranges per shuffle partition would not balance the load any better. This also limits the size
# of the range totals table, which is accumulated in a single task and then broadcast.
RANGES_PER_TASK = 4

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Fold:
    """A running aggregate: its input column, aggregate function and partial result combiner."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(column: str) -> Fold:
    """Return a fold that sums all preceding rows, yielding 0 for the first row."""
    return Fold(
        column, F.sum, lambda prefix, partial: zeroifnull(prefix) + zeroifnull(partial)
    )


def max_before(column: str) -> Fold:
    """Return a fold that takes the maximum of preceding rows, yielding null for the first row."""
    return Fold(column, F.max, greatest)


def range_count(spark: SparkSession, row_count: int) -> int:
    target_ranges = max(math.ceil(row_count / ROWS_PER_RANGE), 1)
    return min(target_ranges, RANGES_PER_TASK * shuffle_partitions(spark))


def accumulate(
    rows: DataFrame, row_count: int, order: Column, **folds: Fold
) -> DataFrame:
    """Add one column per fold, aggregated over all preceding rows in ``order``.

    ``order`` must be a unique numeric or timestamp column, typically the key that ``rows`` was just
    grouped by, so no range is skewed. ``rows`` is read three times: materialize and count it first.
    """
    num_ranges = range_count(rows.sparkSession, row_count)
    bucketed_df = with_quantile_ranks(rows, {RANGE: order}, num_ranges, row_count)
    return accumulate_ranges(bucketed_df, num_ranges, [order], **folds)


def accumulate_ranges(
    rows: DataFrame, num_ranges: int, order: Sequence[Column], **folds: Fold
) -> DataFrame:
    """Compute running aggregates over rows that already have a range ID.

    ``num_ranges`` should be close to the value returned by :func:`range_count`.
    """
    if num_ranges == 1:
        with_prefixes = rows.withColumns(dict.fromkeys(folds, lit(None)))
    else:
        with_prefixes = rows.join(
            broadcast(_range_prefix_aggregates(rows, folds)), RANGE
        )
    preceding_rows = (
        Window.partitionBy(RANGE).orderBy(*order).rowsBetween(*_PRECEDING_FRAME)
    )
    running_aggregates = {
        name: fold.combine(col(name), fold.aggregate(fold.column).over(preceding_rows))
        for name, fold in folds.items()
    }
    return with_prefixes.withColumns(running_aggregates).drop(RANGE)


def _range_prefix_aggregates(rows: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    """Return one row per range with each fold's aggregate over all preceding ranges."""
    preceding_ranges = Window.orderBy(RANGE).rowsBetween(*_PRECEDING_FRAME)
    totals = rows.groupBy(RANGE).agg(
        *(fold.aggregate(fold.column).alias(name) for name, fold in folds.items())
    )
    return totals.withColumns(
        {
            name: fold.aggregate(name).over(preceding_ranges)
            for name, fold in folds.items()
        }
    )
