"""Resumable batch writes for large Parquet tables.

Each batch is a ``batch_id=N`` partition directory. A fully written batch is committed by renaming
it into the table, so the directory also serves as its commit marker.
"""

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit

from txnlake.sources.staging import generate_staging_name
from txnlake.sources.tables import Table

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"

# A job writes one batch per core, with this minimum. A failure loses at most one job's work.
MIN_BATCHES_PER_JOB = 16

_BATCH_SETTINGS_KEY = "batch_settings"


@dataclass(frozen=True)
class Batch:
    """A range of row numbers from ``start`` (inclusive) to ``stop`` (exclusive)."""

    number: int
    start: int
    stop: int

    @property
    def folder_name(self) -> str:
        return f"{BATCH_ID}={self.number}"


@dataclass(frozen=True)
class BatchProgress:
    written: int
    skipped: int


def plan_batches(row_count: int, batch_size: int) -> list[Batch]:
    """Split ``row_count`` rows into batches of ``batch_size``; only the last may be smaller."""
    if row_count < 0 or batch_size < 1:
        raise ValueError(f"Cannot cut {row_count} rows into batches of {batch_size}")
    offsets = range(0, row_count, batch_size)
    return [
        Batch(n, start, min(start + batch_size, row_count))
        for n, start in enumerate(offsets)
    ]


def compute_batch_id(row_number: Column, batch_size: int) -> Column:
    return call_function("div", row_number, lit(batch_size)).cast("int").alias(BATCH_ID)


def write_in_batches(
    table: Table,
    batches: list[Batch],
    get_rows: Callable[[range], DataFrame],
    settings: dict,
    after_write: Callable[[Batch], None] | None = None,
) -> BatchProgress:
    """Write batches, skipping those committed by a previous run with the same ``settings``.

    ``get_rows`` returns the rows for a range of row numbers, including their ``batch_id``. If the
    settings differ, the run starts over and overwrites the previous output. ``after_write`` is
    called between a batch's write and its commit; if it raises, the batch is not committed.
    """
    existing_partitions = set(table.folder.names())
    is_contiguous = existing_partitions == {
        batch.folder_name for batch in batches[: len(existing_partitions)]
    }
    if table.notes.get(_BATCH_SETTINGS_KEY) != settings or not is_contiguous:
        table.clear(get_rows(range(0)).schema, {_BATCH_SETTINGS_KEY: settings})
    committed_count = len(table.folder.names())
    batches_per_job = max(
        MIN_BATCHES_PER_JOB, table.spark.sparkContext.defaultParallelism
    )
    for job_batches in itertools.batched(batches[committed_count:], batches_per_job):
        staging_dir = generate_staging_name()
        df = get_rows(range(job_batches[0].start, job_batches[-1].stop))
        df.write.parquet(f"{table.path}/{staging_dir}", partitionBy=BATCH_ID)
        for batch in job_batches:
            if after_write:
                after_write(batch)
            table.folder.move(f"{staging_dir}/{batch.folder_name}", batch.folder_name)
        log.info(
            "Finished batch %d of %d in %s",
            job_batches[-1].number + 1,
            len(batches),
            table.path,
        )
    return BatchProgress(
        written=len(batches) - committed_count, skipped=committed_count
    )


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table, dropping the ``batch_id`` column if the table was written in batches."""
    table = Table(spark, path, "Raw delivery")
    return (
        table.read().drop(BATCH_ID)
        if _BATCH_SETTINGS_KEY in table.notes
        else table.read()
    )
