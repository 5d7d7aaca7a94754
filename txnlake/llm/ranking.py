"""Skew-tolerant row numbering within groups, for when one group may hold most of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from txnlake.sources.scratch import Scratch


def rank_within_group(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column | str],
    rank_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add ``rank_col``, a zero-based row number per ``group_key``, by a unique ``order_by``.

    A window function would sort an entire group in one task. Instead, range partitioning spreads a
    large group over many partitions, and each offsets its row numbers by the group's row count in
    the preceding partitions. ``df`` is read twice, so materialize it first. Null keys form a group
    like any other.
    """
    sorted_df = scratch.store(
        df.withColumn("_group", group_key)
        .repartitionByRange("_group", *order_by)
        .sortWithinPartitions("_group", *order_by)
        .withColumns(
            {"_part": spark_partition_id(), rank_col: monotonically_increasing_id()}
        )
    ).withColumn("_share", struct("_group", "_part"))
    partition_stats = sorted_df.groupBy("_group", "_part").agg(
        count("*").alias("rows"), F.min(rank_col).alias("first")
    )
    running_count = F.sum("rows").over(Window.partitionBy("_group").orderBy("_part"))
    offsets = partition_stats.select(
        struct("_group", "_part").alias("_share"),
        (running_count - col("rows") - col("first")).alias("_shift"),
    )
    ranked = sorted_df.join(offsets, "_share").withColumn(
        rank_col, col(rank_col) + col("_shift")
    )
    return ranked.select(*df.columns, rank_col)
