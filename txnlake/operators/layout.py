"""Partitioning and clustering of rows before a write, to enable data skipping on read."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, getbit, lit, shiftleft, xxhash64

from txnlake.functions.clock import day_bucket
from txnlake.functions.names import column, columns
from txnlake.functions.predicates import is_one_of
from txnlake.operators.ids import restore_ids, strip_derivable_ids
from txnlake.operators.ranks import with_quantile_ranks
from txnlake.schema import DAY_BUCKET, Day

_MAX_RANK_BITS = 10


def has_day(rows: DataFrame) -> bool:
    """Return whether the rows can be partitioned by day."""
    return "step" in rows.columns or DAY_BUCKET in rows.columns


def with_day(rows: DataFrame) -> DataFrame:
    """Derive ``day_bucket`` from ``step``. Daily aggregates have no step and are left unchanged."""
    return rows.withColumn(DAY_BUCKET, day_bucket()) if "step" in rows.columns else rows


def distinct_days(rows: DataFrame) -> set[Day]:
    """Collect the distinct days. The result size is bounded by the number of day partitions."""
    return {
        day
        for [day] in _ensure_day_column(rows).select(DAY_BUCKET).distinct().collect()
    }


def filter_by_days(rows: DataFrame, days: Iterable[Day]) -> DataFrame:
    """Filter to the given days, with partition pruning if the table is partitioned by day."""
    return (
        _ensure_day_column(rows)
        .where(is_one_of(DAY_BUCKET, days))
        .select(columns(rows.columns))
    )


def cluster_by_day(rows: DataFrame) -> DataFrame:
    """Cluster rows by day and sort them by type for a day-partitioned write.

    Transactions are rebalanced, so a small day produces one file and a large day is split across
    tasks. Daily aggregates are tiny but produce many files, so they are repartitioned by day across
    all tasks.
    """
    if "step" in rows.columns:
        return restore_ids(
            sort_by_day_and_type(rebalance_by_day(strip_derivable_ids(rows)))
        )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return sort_by_day_and_type(rows.repartition(num_partitions, DAY_BUCKET))


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance transactions by day without sorting them."""
    return with_day(rows).hint("rebalance", DAY_BUCKET)


def sort_by_day_and_type(rows: DataFrame) -> DataFrame:
    """Sort within partitions by day and type to set the in-file row order. Does not shuffle."""
    return rows.sortWithinPartitions(
        DAY_BUCKET, *(["type"] if "type" in rows.columns else [])
    )


def z_order(
    rows: DataFrame,
    cluster_cols: Sequence[str],
    num_partitions: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Z-order rows into balanced partitions that each span a narrow range of all ``cluster_cols``.

    Z-values interleave the bits of each column's quantile rank, so long-tailed columns are still
    spread evenly along the curve. Rows with the same Z-value are split by row hash. Each
    combination of ``partition_cols`` values is Z-ordered separately.
    """
    if not cluster_cols:
        raise ValueError("Name at least one column to cluster on")
    num_bits = min(_MAX_RANK_BITS, 62 // len(cluster_cols))
    rank_inputs = {
        f"_rank_{axis}": column(name) for axis, name in enumerate(cluster_cols)
    }
    return (
        with_quantile_ranks(rows, rank_inputs, 2**num_bits)
        .withColumn(
            "_cell", _interleave_bits([col(rank) for rank in rank_inputs], num_bits)
        )
        .drop(*rank_inputs)
        .repartitionByRange(
            num_partitions, *partition_cols, "_cell", xxhash64(*columns(rows.columns))
        )
        .sortWithinPartitions(*partition_cols, "_cell", *columns(cluster_cols))
        .drop("_cell")
    )


def _ensure_day_column(rows: DataFrame) -> DataFrame:
    return rows if DAY_BUCKET in rows.columns else with_day(rows)


def _interleave_bits(ranks: Sequence[Column], num_bits: int) -> Column:
    shifted_bits = (
        shiftleft(getbit(rank, lit(bit)).cast("bigint"), bit * len(ranks) + axis)
        for axis, rank in enumerate(reversed(ranks))
        for bit in range(num_bits)
    )
    return functools.reduce(Column.bitwiseOR, shifted_bits)
