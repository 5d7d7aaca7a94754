"""Assign deterministic, contiguous, zero-based row indices in parallel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from txnlake.functions.measures import zero_if_null
from txnlake.functions.names import columns
from txnlake.operators.running import RANGE, accumulate_ranges, range_count, sum_before
from txnlake.session import shuffle_partitions
from txnlake.sources.scratch import Scratch

POSITION = "position"
COPIES = "_copies"

COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class IndexedRows:
    """A DataFrame of ``count`` rows whose ``position`` column runs from 0 to ``count - 1``."""

    rows: DataFrame
    count: int


def index_by_key(rows: DataFrame, key: str) -> IndexedRows:
    """Index rows by a unique key, independently of input order and file layout."""
    count = rows.count()
    indexed_df = with_start_positions(rows.withColumn(COPIES, lit(1)), [key], count)
    return IndexedRows(indexed_df.drop(COPIES), count)


def index_by_content(rows: DataFrame, scratch: Scratch) -> IndexedRows:
    """Index rows that may contain duplicates, independently of input order and file layout.

    Duplicates are counted and assigned one contiguous index range, which is then exploded in
    chunks, so even a row with billions of duplicates is distributed across the cluster.
    """
    distinct_df, metrics = scratch.store_measured(
        rows.groupBy(columns(rows.columns)).agg(F.count("*").alias(COPIES)),
        F.count("*").alias("distinct"),
        zero_if_null(F.sum(COPIES)).alias("rows"),
        zero_if_null(F.max(COPIES)).alias("most_copies"),
    )
    indexed_df = with_start_positions(distinct_df, rows.columns, metrics["distinct"])
    needs_repartition = metrics["most_copies"] > COPIES_PER_CHUNK
    return IndexedRows(explode_copies(indexed_df, needs_repartition), metrics["rows"])


def explode_copies(df: DataFrame, repartition: bool = True) -> DataFrame:
    """Repeat each row ``_copies`` times, incrementing ``position`` from its starting value."""
    last_position = col(POSITION) + col(COPIES) - 1
    chunk_start = col("_chunk")
    chunk_starts = explode(sequence(POSITION, last_position, lit(COPIES_PER_CHUNK)))
    chunks = df.withColumn("_chunk", chunk_starts)
    if repartition:
        chunks = chunks.repartition(shuffle_partitions(df.sparkSession))
    positions = explode(
        sequence(chunk_start, least(chunk_start + COPIES_PER_CHUNK - 1, last_position))
    )
    data_cols = columns(df.drop(COPIES, POSITION).columns)
    return chunks.select(*data_cols, positions.alias(POSITION))


def rows_missing_from(existing_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compute ``expected_df.exceptAll(existing_df)``, expanding duplicates across tasks."""
    cols = columns(expected_df.columns)
    signed_counts = expected_df.withColumn(COPIES, lit(1)).union(
        existing_df.select(*cols, lit(-1))
    )
    missing_df = (
        signed_counts.groupBy(cols)
        .agg(F.sum(COPIES).alias(COPIES))
        .where(col(COPIES) > 0)
    )
    return explode_copies(missing_df.withColumn(POSITION, lit(0))).drop(POSITION)


def with_start_positions(
    rows: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Add a starting ``position`` to each distinct row, reserving ``_copies`` indices for it."""
    # Order rows by hash and use its leading bits as the range ID. The order is then independent of
    # the number of ranges, and no extra scan is needed to find their boundaries.
    row_hash = shiftrightunsigned(xxhash64(*columns(key_cols)), 1)
    range_bits = (range_count(rows.sparkSession, row_count) - 1).bit_length()
    bucketed_df = rows.withColumn(RANGE, shiftright(row_hash, 63 - range_bits))
    order = [row_hash, *columns(key_cols)]
    return accumulate_ranges(
        bucketed_df, 2**range_bits, order, **{POSITION: sum_before(COPIES)}
    )
