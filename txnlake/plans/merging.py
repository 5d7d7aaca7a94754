"""Upsert into a stored table, writing each new row once and minimizing rewrites of existing rows."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.names import find_missing_names
from txnlake.operators.layout import (
    cluster_by_day,
    distinct_days,
    has_day,
    filter_by_days,
    sort_by_day_and_type,
)
from txnlake.operators.upsert import (
    BY_ID,
    MergeKey,
    candidate_rows,
    with_target_only_columns,
    drop_matches,
    find_matches,
    upsert,
)
from txnlake.schema import DAY_BUCKET, widen
from txnlake.sources.scratch import CountedDataFrame, Scratch
from txnlake.sources.tables import StagedWrite, Table

log = logging.getLogger(__name__)


def merge_into(
    table: Table,
    changes_df: DataFrame,
    key: MergeKey = BY_ID,
    notes: dict | None = None,
    metadata_fn: Callable[[DataFrame], dict] | None = None,
) -> int:
    """Upsert ``changes_df`` (one row per key) into ``table`` and return the upserted row count.

    The changes are staged first, followed by the unmatched target rows. Both are committed
    together, so a failure before the commit leaves the table unchanged.

    Only day partitions that contain a matched row are rewritten. A table not yet partitioned by day
    is fully rewritten once and becomes partitioned; ``metadata_fn`` then receives all unmatched
    target rows and may return additions to ``notes``. If ``changes_df`` is missing some of the
    table's columns, it is computed twice unless it is materialized.
    """
    target_df = table.read() if table.exists() else None
    if target_df is not None:
        widen(target_df.schema, changes_df.schema)
        changes_df = _with_stored_columns(target_df, changes_df, key)
    by_day = has_day(changes_df if target_df is None else target_df)
    staged_changes = _stage(table, changes_df, by_day)
    if target_df is None:
        table.publish(staged_changes, notes=notes)
    elif table.by_day:
        staged_df = staged_changes.read()
        candidates_df = candidate_rows(target_df, staged_df, key)
        matched_df = find_matches(
            candidates_df, CountedDataFrame(staged_df, staged_changes.row_count), key
        )
        replace_rows(table, matched_df, staged_changes, key, notes)
    else:
        log.info("Rewriting all of %s", table.path)
        unmatched_df = drop_matches(
            target_df,
            CountedDataFrame(staged_changes.read(), staged_changes.row_count),
            key,
        )
        staged_unmatched = _stage(table, unmatched_df, by_day)
        if metadata_fn:
            notes = (table.notes if notes is None else notes) | metadata_fn(
                staged_unmatched.read()
            )
        table.publish(staged_unmatched, staged_changes, notes=notes)
    return staged_changes.row_count


def replace_rows(
    table: Table,
    matched_df: DataFrame,
    staged_changes: StagedWrite,
    key: MergeKey = BY_ID,
    notes: dict | None = None,
) -> None:
    """Replace the ``matched_df`` rows of a day-partitioned table with ``staged_changes``.

    Only the keys of the matched rows are read. They are broadcast, directly or as a Bloom filter,
    so the other rows in the affected partitions are copied without a shuffle.
    """
    with Scratch(table.spark) as scratch:
        keys_df, key_count = scratch.store_counted(
            matched_df.select(sorted({DAY_BUCKET, *key.names}))
        )
        if not key_count:
            table.amend(staged_changes, notes=notes)
            return
        days = distinct_days(keys_df)
        affected_df = filter_by_days(table.read(), days)
        unmatched_df = sort_by_day_and_type(
            drop_matches(affected_df, CountedDataFrame(keys_df, key_count), key)
        )
        table.amend(
            table.stage(unmatched_df, by_day=True),
            staged_changes,
            dropping_days=days,
            notes=notes,
        )


def merge_into_days(table: Table, changes_df: DataFrame, key: MergeKey) -> None:
    """Upsert materialized changes whose key includes the step, overwriting each affected partition.

    This suits frequently updated tables with small day partitions, as small files never accumulate.
    """
    days = distinct_days(changes_df)
    merged_df = changes_df
    if table.exists():
        merged_df = upsert(
            filter_by_days(table.read(), days).drop(DAY_BUCKET), changes_df, key
        )
    table.amend(_stage(table, merged_df, by_day=True), dropping_days=days)


def _with_stored_columns(
    target_df: DataFrame, changes_df: DataFrame, key: MergeKey
) -> DataFrame:
    """Add target-only columns to the changes, except the day, which is derived from the step."""
    if not find_missing_names(target_df.columns, [*changes_df.columns, DAY_BUCKET]):
        return changes_df
    return with_target_only_columns(
        candidate_rows(target_df, changes_df, key).drop(DAY_BUCKET), changes_df, key
    )


def _stage(table: Table, df: DataFrame, by_day: bool) -> StagedWrite:
    return table.stage(cluster_by_day(df) if by_day else df, by_day)
