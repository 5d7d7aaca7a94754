"""Bronze layer: append-only storage of unmodified raw rows with load lineage columns."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnlake.functions.names import find_missing_names
from txnlake.operators import quality
from txnlake.operators.cleaning import add_lineage_columns
from txnlake.operators.numbering import rows_missing_from
from txnlake.parallel import parallel_map
from txnlake.schema import LINEAGE_COLUMNS, SOURCE_FILE, INGEST_TIMESTAMP
from txnlake.sources.batches import read_raw_table
from txnlake.sources.tables import Table, read_table, write_table


@dataclass(frozen=True)
class IngestReport:
    rows_read: int
    bronze_rows: int


@dataclass(frozen=True)
class QuarantineReport:
    offending_rows: int


@dataclass(frozen=True)
class QualityGateReport:
    loads: int
    accepted_rows: int
    held_rows: int


def ingest(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    load_time: datetime | None = None,
    source_name: str | None = None,
    table_format: str | None = None,
) -> IngestReport:
    """Append a raw batch to Bronze with its load time (default: now) and source (default: its path).

    Rows are not cleaned or deduplicated, so re-ingesting a batch appends its rows again.
    """
    raw_df = read_raw_table(spark, raw_path)
    bronze = Table(spark, bronze_path, "Bronze", table_format)
    bronze.append(add_lineage_columns(raw_df, source_name or raw_path, load_time))
    return IngestReport(*parallel_map(spark, DataFrame.count, (raw_df, bronze.read())))


def ingest_idempotent(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    load_time: datetime,
    source_name: str | None = None,
) -> IngestReport:
    """Like :func:`ingest`, but append only this load's missing rows, so retries are safe."""
    source_name = source_name or raw_path
    bronze = Table(spark, bronze_path)
    is_current_load = (col(INGEST_TIMESTAMP) == lit(load_time)) & (
        col(SOURCE_FILE) == source_name
    )
    existing_df = bronze.read().where(is_current_load) if bronze.exists() else None
    existing_count = 0 if existing_df is None else existing_df.count()
    if not existing_count:
        return ingest(spark, raw_path, bronze_path, load_time, source_name)
    incoming_df = add_lineage_columns(
        read_raw_table(spark, raw_path), source_name, load_time
    )
    rows_read = incoming_df.count()
    if existing_count < rows_read:
        bronze.append(rows_missing_from(existing_df, incoming_df))
    return IngestReport(rows_read, bronze.read().count())


def append_loads(
    spark: SparkSession, loads_path: str, bronze_path: str
) -> IngestReport:
    """Append loads that already have lineage columns. They may add columns but not change types."""
    loads_df = read_table(spark, loads_path, "Stamped loads")
    if missing_cols := find_missing_names(LINEAGE_COLUMNS, loads_df.columns):
        raise ValueError(
            f"The loads at {loads_path} lack {missing_cols}; ingest them as a raw delivery"
        )
    bronze = Table(spark, bronze_path, "Bronze")
    bronze.append(loads_df)
    return IngestReport(loads_df.count(), bronze.read().count())


def quarantine_violations(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> QuarantineReport:
    """Write Bronze rows that violate a quality rule to quarantine, with the failure reasons."""
    violations_df = quality.rule_violations(read_table(spark, bronze_path, "Bronze"))
    return QuarantineReport(write_table(violations_df, quarantine_path).count())


def gate_loads(
    spark: SparkSession,
    bronze_path: str,
    accepted_path: str,
    held_path: str,
    verdicts_path: str,
) -> QualityGateReport:
    """Validate each load and write the rows of accepted and rejected loads to separate tables."""
    bronze_df = read_table(spark, bronze_path, "Bronze")
    results_df = write_table(quality.validate_loads(bronze_df), verdicts_path)
    load_count = results_df.count()

    def write_loads(accepted: bool, path: str) -> int:
        loads_df = results_df.where(col("accepted") == accepted)
        return write_table(
            quality.filter_by_loads(bronze_df, loads_df, load_count), path
        ).count()

    return QualityGateReport(
        load_count,
        *parallel_map(spark, write_loads, (True, False), (accepted_path, held_path)),
    )
