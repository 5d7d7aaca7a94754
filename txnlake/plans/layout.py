"""Maintenance jobs that change a table's physical layout without changing its data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from txnlake.operators.layout import cluster_by_day, z_order
from txnlake.schema import DAY_BUCKET
from txnlake.sources import staging
from txnlake.sources.files import require_path
from txnlake.sources.tables import Table, list_data_files, read_table

# About 256 MB of Parquet for a transaction table.
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class LayoutReport:
    rows: int
    files_before: int
    files_after: int


@dataclass(frozen=True)
class LeftoverReport:
    folders: list[str]


def list_leftovers(spark: SparkSession, table_path: str) -> LeftoverReport:
    """List hidden directories of replaced or uncommitted files, for cleanup between jobs."""
    require_path(spark, table_path, "Table")
    return LeftoverReport(staging.list_stale_dirs(Table(spark, table_path).folder))


def partition_by_day(
    spark: SparkSession, input_path: str, output_path: str
) -> LayoutReport:
    """Write transactions partitioned by day and sorted by type, overwriting all existing partitions.

    The two paths may be the same, which also compacts the small files that merges leave behind.
    """
    input_df = read_table(spark, input_path, "Input table")
    table = Table(spark, output_path)
    in_place = table.path == input_path.rstrip("/")
    table.replace(
        cluster_by_day(input_df), by_day=True, notes=table.notes if in_place else {}
    )
    output_df = table.read()
    return LayoutReport(
        output_df.count(),
        len(list_data_files(input_df)),
        len(list_data_files(output_df)),
    )


def compact(
    spark: SparkSession,
    table_path: str,
    cluster_on: Sequence[str] = ("step", "amount"),
    rows_per_file: int = ROWS_PER_FILE,
    min_files: int = 1,
) -> LayoutReport:
    """Compact a table into evenly sized files, Z-ordered for data skipping on any ``cluster_on`` column.

    Readers see the old files until the new ones are complete. Day partitioning is preserved.
    """
    table = Table(spark, table_path)
    df = table.read()
    row_count = df.count()
    file_count = max(min_files, math.ceil(row_count / rows_per_file), 1)
    partition_cols = [DAY_BUCKET] if table.by_day else []
    table.replace(
        z_order(df, cluster_on, file_count, partition_cols), by_day=table.by_day
    )
    return LayoutReport(
        row_count, len(list_data_files(df)), len(list_data_files(table.read()))
    )
