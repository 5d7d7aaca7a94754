"""Jobs that produce raw tables: CSV ingestion, type casting, sample expansion and batch copy."""

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, when, xxhash64

from txnlake.functions.measures import zero_if_null
from txnlake.functions.names import columns
from txnlake.operators import expansion, skew
from txnlake.operators.cleaning import cast_and_count_failures
from txnlake.operators.numbering import (
    COPIES,
    POSITION,
    IndexedRows,
    with_start_positions,
    index_by_content,
)
from txnlake.parallel import parallel_map
from txnlake.schema import RAW_COLUMNS
from txnlake.sources.batches import (
    BATCH_ID,
    Batch,
    compute_batch_id,
    plan_batches,
    write_in_batches,
)
from txnlake.sources.csv import read_csv_with_header, read_transactions_csv
from txnlake.sources.scratch import Scratch
from txnlake.sources.tables import Table, read_table, write_table

# Default row counts for an expanded table and for a single batch.
ROW_COUNT = 5_000_000
BATCH_SIZE = 500_000


@dataclass(frozen=True)
class CsvReport:
    valid_rows: int
    malformed_lines: int


@dataclass(frozen=True)
class ConversionReport:
    rows: int
    column_types: dict[str, str]


@dataclass(frozen=True)
class CastReport:
    rows: int
    damaged_rows: int
    unreadable_fields: int


@dataclass(frozen=True)
class BatchReport:
    rows: int
    batches_written: int
    batches_skipped: int


@dataclass(frozen=True)
class ExpansionReport(BatchReport):
    rows_per_label: dict[str, int]


def load_csv(
    spark: SparkSession, csv_path: str, output_path: str, quarantine_path: str
) -> CsvReport:
    """Write valid CSV records as typed rows and quarantine the malformed ones."""
    parsed = read_transactions_csv(spark, csv_path)
    written_dfs = parallel_map(
        spark,
        write_table,
        (parsed.rows, parsed.malformed),
        (output_path, quarantine_path),
    )
    return CsvReport(*(df.count() for df in written_dfs))


def convert_csv(
    spark: SparkSession, csv_path: str, output_path: str
) -> ConversionReport:
    """Convert CSV files to a raw table, using the header for column names and inferring types.

    Use this for input whose schema differs from the standard eleven columns.
    """
    written_df = write_table(read_csv_with_header(spark, csv_path), output_path)
    return ConversionReport(written_df.count(), dict(written_df.dtypes))


def cast_delivery(spark: SparkSession, input_path: str, output_path: str) -> CastReport:
    """Cast an untyped delivery to the declared schema so it can be ingested into Bronze.

    No rows are dropped. Values that fail to cast are set to null and counted.
    """
    typed_df = cast_and_count_failures(read_table(spark, input_path, "Delivery"))
    cast_metrics = Observation()
    observed_df = typed_df.observe(
        cast_metrics,
        count("*").alias("rows"),
        count_if(col("unreadable_fields") > 0).alias("damaged_rows"),
        zero_if_null(F.sum("unreadable_fields")).alias("unreadable_fields"),
    )
    write_table(observed_df.drop("unreadable_fields"), output_path)
    return CastReport(**cast_metrics.get)


def expand_sample(
    spark: SparkSession,
    sample_path: str,
    output_path: str,
    row_count: int = ROW_COUNT,
    batch_size: int = BATCH_SIZE,
    fraud_ratio: float | None = expansion.FRAUD_RATIO,
    seed: int = expansion.SEED,
    account_pool: int = expansion.ACCOUNT_POOL,
    hot_share: float = 0.0,
    hot_accounts: int = 1,
    cutoff_step: int | None = None,
    provenance: bool = False,
    after_write: Callable[[Batch], None] | None = None,
) -> ExpansionReport:
    """Generate exactly ``row_count`` raw transactions from a CSV sample, in batches.

    Each row depends only on the sample, the seed and its row index, so a resumed run produces the
    same table as an uninterrupted one. Changing a parameter or the sample forces a full rerun.

    If ``fraud_ratio`` is None, the sample's labels are preserved. To test jobs under skew,
    ``hot_share`` of the rows are assigned to just ``hot_accounts`` senders. If ``cutoff_step`` is
    set, generated rows stay on the same side of it as their source row. ``provenance`` adds the
    ``sample_step`` and ``sample_amount`` columns.
    """
    batches = plan_batches(row_count, batch_size)
    config = expansion.SynthesisConfig(
        seed, fraud_ratio, account_pool, hot_share, hot_accounts, cutoff_step
    )
    provenance_columns = {"sample_step": col("step"), "sample_amount": col("amount")}
    output_columns = columns(
        [*RAW_COLUMNS, *provenance_columns] if provenance else RAW_COLUMNS
    )
    perturb = config.perturbation()
    table = Table(spark, output_path)

    with _indexed_sample(spark, sample_path) as (population, sample_hash):

        def generate_rows(draw_ids: range) -> DataFrame:
            df = perturb(
                expansion.resample(population, draw_ids, seed).withColumns(
                    provenance_columns
                )
            )
            return df.select(
                *output_columns, compute_batch_id(col(expansion.DRAW_ID), batch_size)
            )

        sizes = {"row_count": row_count, "batch_size": batch_size}
        settings = {
            **sizes,
            **vars(config),
            "provenance": provenance,
            "sample_hash": sample_hash,
        }
        progress = write_in_batches(
            table, batches, generate_rows, settings, after_write
        )

    label = when(col("isfraud").isin(0, 1), col("isfraud").cast("string")).otherwise(
        "other"
    )
    label_counts = dict(sorted(table.read().groupBy(label).count().collect()))
    return ExpansionReport(
        sum(label_counts.values()), progress.written, progress.skipped, label_counts
    )


@contextlib.contextmanager
def _indexed_sample(
    spark: SparkSession, path: str
) -> Iterator[tuple[IndexedRows, int | None]]:
    """Yield the sample's valid rows, indexed and materialized for resampling, and their hash."""
    sample_df = read_transactions_csv(spark, path).rows
    with Scratch(spark) as scratch:
        indexed = index_by_content(sample_df, scratch)
        indexed_df, stats = scratch.store_measured(
            indexed.rows, bit_xor(xxhash64(POSITION, *RAW_COLUMNS)).alias("hash")
        )
        if not skew.fits_broadcast(indexed.count):
            # Repartition and sort once to avoid shuffling the sample in every job.
            indexed_df = (
                indexed_df.repartition(POSITION)
                .sortWithinPartitions(POSITION)
                .persist()
            )
        try:
            yield IndexedRows(indexed_df, indexed.count), stats["hash"]
        finally:
            indexed_df.unpersist()


def copy_in_batches(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    batch_size: int = BATCH_SIZE,
    after_write: Callable[[Batch], None] | None = None,
) -> BatchReport:
    """Copy a Parquet table in batches of exactly ``batch_size`` rows, adding ``batch_id``.

    Rows are numbered file by file in storage order. This is deterministic across retries, avoids
    shuffling the rows and lets each job read only the files that overlap its batches.
    """
    source_df = read_table(spark, input_path, "Input table").drop(BATCH_ID)
    file_path = col("_metadata.file_path")
    indexed_df = source_df.withColumns(
        {"_file": file_path, "_row": col("_metadata.row_index")}
    )
    with Scratch(spark) as scratch:
        file_counts_df, totals = scratch.store_measured(
            indexed_df.groupBy("_file").agg(count("*").alias(COPIES)),
            count("*").alias("files"),
            zero_if_null(F.sum(COPIES)).alias("rows"),
            bit_xor(xxhash64("_file", COPIES)).alias("hash"),
        )
        offsets_df = with_start_positions(file_counts_df, ["_file"], totals["files"])
        files_df = scratch.store(offsets_df.withColumnRenamed(POSITION, "_first_row"))

        def read_rows(row_range: range) -> DataFrame:
            file_start = col("_first_row")
            file_end = file_start + col(COPIES)
            overlapping_df = files_df.where(
                (file_start < row_range.stop) & (file_end > row_range.start)
            )
            # The collect is bounded: it covers only this job's files, each with at least one row.
            paths = [path for [path] in overlapping_df.select("_file").collect()]
            row_index = file_start + col("_row")
            return (
                indexed_df.where(col("_file").isin(paths))
                .join(skew.broadcast_if_small(overlapping_df, len(paths)), "_file")
                .where(row_index.between(row_range.start, row_range.stop - 1))
                .select(
                    *columns(source_df.columns), compute_batch_id(row_index, batch_size)
                )
            )

        settings = {"batch_size": batch_size, "input_hash": totals["hash"]}
        batches = plan_batches(totals["rows"], batch_size)
        table = Table(spark, output_path)
        progress = write_in_batches(table, batches, read_rows, settings, after_write)
    return BatchReport(totals["rows"], progress.written, progress.skipped)
