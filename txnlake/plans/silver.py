"""Silver: one clean, typed row per transaction, partitioned by day and maintained by upserts.

Table metadata, committed together with the data, keeps merge cost proportional to the incoming
data rather than the table size. It records which loads of each Bronze table have been merged or
withdrawn, and whether all stored IDs are known to be derived from row content.
"""

import functools
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, count_if, unix_micros

from txnlake.functions.loads import get_distinct_load_ids, in_loads, load_of
from txnlake.functions.predicates import is_incomplete
from txnlake.operators import expansion
from txnlake.operators.accounting import reconcile_row_counts_by_load
from txnlake.operators.cleaning import (
    cast_types,
    clean,
    keep_latest,
    latest_versions,
    rows_with_mismatched_ids,
)
from txnlake.operators.layout import cluster_by_day
from txnlake.operators.skew import broadcast_if_small
from txnlake.operators.upsert import (
    BY_CONTENT,
    BY_ID,
    MergeKey,
    candidate_rows,
    matched_rows,
    require_unique,
)
from txnlake.plans.merging import merge_into, replace_rows
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID, INGEST_TIMESTAMP
from txnlake.sources.scratch import Scratch
from txnlake.sources.tables import Table, read_table, write_table

_IDS_FROM_CONTENT = "ids_from_content"


@dataclass(frozen=True)
class MergeReport:
    rows_read: int
    dropped_missing: int
    removed_duplicates: int
    rows_merged: int
    silver_rows: int


@dataclass(frozen=True)
class IncrementalReport:
    loads_merged: int


@dataclass(frozen=True)
class RollbackReport:
    rows_restored: int
    rows_removed: int


@dataclass(frozen=True)
class IdReport:
    foreign_ids: int


@dataclass(frozen=True)
class SampleReport:
    sample_rows: int


class LoadState:
    """Tracks which loads of a Bronze table have been merged into or withdrawn from Silver.

    Loads are identified by ingest timestamp and tracked as a set rather than a high watermark, so
    backdated loads are not missed.
    """

    def __init__(self, bronze: Table, silver: Table):
        self._bronze = bronze
        self._note = f"loads:{bronze.path}"
        saved_state = silver.notes.get(self._note, {})
        self.merged = set(saved_state.get("merged", ()))
        self.withdrawn = set(saved_state.get("withdrawn", ()))

    @functools.cached_property
    def _rows(self) -> DataFrame:
        return self._bronze.read()

    def valid_rows(self) -> DataFrame:
        """Return the Bronze rows, excluding withdrawn loads."""
        return self._rows.where(~in_loads(self.withdrawn).eqNullSafe(True))

    def pending(self) -> set[int]:
        return get_distinct_load_ids(self.valid_rows()) - self.merged

    def rows_of(self, loads: Collection[int]) -> DataFrame:
        return self._rows.where(in_loads(loads))

    def latest_versions_in(self, loads: set[int]) -> DataFrame:
        """Return the latest versions in ``loads`` that no later merged load has superseded."""
        later_loads = {
            load_id for load_id in self.merged if loads and load_id > min(loads)
        }
        return latest_versions(self.rows_of(loads | later_loads)).where(in_loads(loads))

    def notes(self) -> dict:
        return {
            self._note: {
                "merged": sorted(self.merged),
                "withdrawn": sorted(self.withdrawn),
            }
        }


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read Silver without its partition column."""
    return read_table(spark, silver_path, "Silver").drop(DAY_BUCKET)


def merge_bronze(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    since: datetime | None = None,
    table_format: str | None = None,
) -> MergeReport:
    """Clean, key and deduplicate Bronze, then upsert it into Silver, creating Silver if needed.

    New Bronze columns are added to the Silver schema. Changes are committed only at the end, so an
    interrupted run leaves Silver unchanged and is safe to retry. If ``since`` is set, earlier loads
    that are already merged are skipped. Withdrawn loads are always skipped.
    """
    bronze = Table(spark, bronze_path, "Bronze", table_format)
    silver = Table(spark, silver_path, "Silver", table_format)
    state = LoadState(bronze, silver)
    bronze_df = state.valid_rows()
    changes, load_counts = latest_versions(bronze_df), _measure_loads(bronze_df)
    if since is not None:
        skipped_loads = {
            load_id for load_id in state.merged if load_id < load_of(since)
        }
        load_counts = {
            load_id: load_counts[load_id]
            for load_id in load_counts.keys() - skipped_loads - {None}
        }
        changes = state.latest_versions_in(set(load_counts))
    state.merged |= load_counts.keys() - {None}
    return _build_report(
        load_counts, merge_transactions(silver, changes, state.notes()), silver
    )


def merge_new_loads(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    log_path: str,
    before: datetime | None = None,
) -> IncrementalReport:
    """Incrementally merge pending loads into Silver, including backdated ones, and log each load.

    The log is written first. If the merge then fails, the next run replaces the uncommitted loads'
    entries.
    """
    silver = Table(spark, silver_path)
    audit_log = Table(spark, log_path)
    state = LoadState(Table(spark, bronze_path, "Bronze"), silver)
    pending = {
        load_id
        for load_id in state.pending()
        if before is None or load_id < load_of(before)
    }
    if not pending and audit_log.exists():
        return IncrementalReport(0)

    changes = state.latest_versions_in(pending)
    with Scratch(spark) as scratch:
        existing_df = silver.read() if silver.exists() else changes.limit(0)
        entries_df = reconcile_row_counts_by_load(
            existing_df, state.rows_of(pending), scratch, merge_key(silver)
        )
        if audit_log.exists():
            entries_df = (
                audit_log.read().where(in_loads(state.merged)).unionByName(entries_df)
            )
        audit_log.replace(entries_df)
    if pending:
        state.merged |= pending
        merge_transactions(silver, changes, state.notes())
    return IncrementalReport(len(pending))


def withdraw_loads(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    load_times: Sequence[datetime],
) -> RollbackReport:
    """Roll back bad loads in Silver, restoring each transaction's latest remaining Bronze version.

    Transactions that appear in no other load are deleted. Bronze is not modified, and later merges
    skip the withdrawn loads. Only day partitions containing withdrawn rows are rewritten.
    """
    silver = Table(spark, silver_path, "Silver")
    state = LoadState(Table(spark, bronze_path, "Bronze"), silver)
    load_ids = set(map(load_of, load_times))
    state.withdrawn |= load_ids & get_distinct_load_ids(state.valid_rows())
    with Scratch(spark) as scratch:
        ids_df, id_count = scratch.store_counted(
            silver.read().where(in_loads(load_ids)).select(TRANSACTION_ID)
        )
        if not id_count:
            silver.annotate(state.notes())
            return RollbackReport(0, 0)
        if not silver.by_day:
            silver.replace(cluster_by_day(silver.read()), by_day=True)
        withdrawn_df = silver.read().where(in_loads(load_ids))
        candidates_df = candidate_rows(
            clean(state.valid_rows()), withdrawn_df, merge_key(silver)
        )
        versions_df = matched_rows(candidates_df, broadcast_if_small(ids_df, id_count))
        restored = silver.stage(cluster_by_day(keep_latest(versions_df)), by_day=True)
    replace_rows(silver, withdrawn_df, restored, notes=silver.notes | state.notes())
    return RollbackReport(restored.row_count, id_count - restored.row_count)


def apply_verdicts(
    spark: SparkSession, verdicts_path: str, silver_path: str
) -> MergeReport:
    """Upsert the latest review verdict per transaction, preserving columns the verdicts lack."""
    verdicts_df = read_table(spark, verdicts_path, "Verdicts")
    silver = Table(spark, silver_path)
    rows_merged = upsert_rows(silver, latest_versions(verdicts_df))
    return _build_report(_measure_loads(verdicts_df), rows_merged, silver)


def verify_ids(spark: SparkSession, silver_path: str) -> IdReport:
    """Validate the IDs of an externally partitioned Silver table so merges can prune partitions.

    If all IDs are derived from row content, a transaction's own fields determine its day partition.
    The merge that first partitions a table runs this check automatically.
    """
    silver = Table(spark, silver_path, "Silver")
    silver_df = silver.read()
    if not silver.by_day and not silver_df.isEmpty():
        raise ValueError(f"Partition {silver_path} by day first")
    mismatch_count = rows_with_mismatched_ids(silver_df).count()
    silver.annotate({_IDS_FROM_CONTENT: mismatch_count == 0})
    return IdReport(mismatch_count)


def cut_dev_sample(
    spark: SparkSession,
    silver_path: str,
    sample_path: str,
    share: float = 0.1,
    seed: int = expansion.SEED,
) -> SampleReport:
    """Write a development sample of Silver: the full history of a random fraction of senders."""
    sample_df = expansion.sample_accounts(read_silver(spark, silver_path), share, seed)
    return SampleReport(write_table(sample_df, sample_path).count())


def merge_key(silver: Table) -> MergeKey:
    """Return the merge key used to match cleaned transactions against this table."""
    return (
        BY_CONTENT
        if silver.notes.get(_IDS_FROM_CONTENT) or not silver.exists()
        else BY_ID
    )


def merge_transactions(
    table: Table, changes: DataFrame, notes: dict | None = None, own_ids: bool = True
) -> int:
    """Upsert one row per transaction and return the number of rows merged.

    ``notes`` is added to the table metadata. ``own_ids`` indicates that every ID in ``changes`` is
    derived from row content, as is the case after cleaning.
    """

    def check_ids(df: DataFrame) -> dict:
        return {
            _IDS_FROM_CONTENT: own_ids and rows_with_mismatched_ids(df).count() == 0
        }

    key = merge_key(table) if own_ids else BY_ID
    metadata = {**table.notes, **(notes or {}), _IDS_FROM_CONTENT: key is BY_CONTENT}
    return merge_into(table, changes, key, metadata, check_ids)


def upsert_rows(silver: Table, changes: DataFrame) -> int:
    """Upsert rows with arbitrary IDs and columns. Raise ``DuplicateKeyError`` on duplicate IDs."""
    with Scratch(silver.spark) as scratch:
        changes = scratch.store(changes)
        require_unique(changes)
        return merge_transactions(
            silver, changes, own_ids=rows_with_mismatched_ids(changes).isEmpty()
        )


def _measure_loads(df: DataFrame) -> dict[int | None, Row]:
    """Return the total (``rows``) and ``incomplete`` row counts, keyed by load ID."""
    counts_df = (
        cast_types(df)
        .groupBy(unix_micros(INGEST_TIMESTAMP).alias("load"))
        .agg(count("*").alias("rows"), count_if(is_incomplete()).alias("incomplete"))
    )
    return {row["load"]: row for row in counts_df.collect()}


def _build_report(
    load_counts: dict[int | None, Row], rows_merged: int, silver: Table
) -> MergeReport:
    rows_read = sum(counts["rows"] for counts in load_counts.values())
    incomplete_count = sum(counts["incomplete"] for counts in load_counts.values())
    return MergeReport(
        rows_read=rows_read,
        dropped_missing=incomplete_count,
        removed_duplicates=rows_read - incomplete_count - rows_merged,
        rows_merged=rows_merged,
        silver_rows=silver.read().count(),
    )
