"""Merge into Silver and publish a change data feed for downstream streams and jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnlake.functions.loads import get_distinct_load_ids
from txnlake.operators.changes import (
    CHANGE_TIME,
    build_change_feed,
    latest_changed_rows,
    versions_per_load,
)
from txnlake.operators.upsert import (
    candidate_rows,
    with_target_only_columns,
    find_matches,
)
from txnlake.plans.silver import LoadState, merge_key, merge_transactions
from txnlake.schema import DAY_BUCKET, INGEST_TIMESTAMP
from txnlake.sources.files import Folder
from txnlake.sources.scratch import CountedDataFrame, Scratch, write_if_absent
from txnlake.sources.tables import Table, read_table

_RUN = "merge_run"


@dataclass(frozen=True)
class FeedReport:
    loads_merged: int
    changes: int


def merge_with_feed(
    spark: SparkSession, bronze_path: str, silver_path: str, feed_path: str
) -> FeedReport:
    """Merge pending loads into Silver and append their changes to the change feed.

    Each run atomically writes one feed partition, then applies that same partition to Silver. A
    rerun first applies any partition that has not been merged yet, so no change is lost or
    duplicated.
    """
    silver = Table(spark, silver_path, "Silver")
    feed_dir = Folder(spark, feed_path)
    load_state = LoadState(Table(spark, bronze_path, "Bronze"), silver)
    checkpoint_key = f"feed_runs:{feed_dir.path}"
    initial_merged_count = len(load_state.merged)
    change_count = 0
    pending_loads = load_state.pending()
    while pending_loads or checkpoint_key not in silver.notes:
        run_id = silver.notes.get(checkpoint_key, 0) + 1
        partition = f"{_RUN}={run_id}"
        if not feed_dir.exists(partition):
            with Scratch(spark) as scratch:
                write_if_absent(
                    _compute_changes(
                        silver, load_state.rows_of(pending_loads), scratch
                    ),
                    feed_dir,
                    partition,
                )
            load_state.merged |= pending_loads
        changes_df = spark.read.parquet(f"{feed_dir.path}/{partition}")
        load_state.merged |= get_distinct_load_ids(
            changes_df.select(col(CHANGE_TIME).alias(INGEST_TIMESTAMP))
        )
        merge_transactions(
            silver,
            latest_changed_rows(changes_df),
            load_state.notes() | {checkpoint_key: run_id},
        )
        change_count += changes_df.count()
        pending_loads -= load_state.merged
    return FeedReport(len(load_state.merged) - initial_merged_count, change_count)


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    return read_table(spark, feed_path, "Change feed").drop(_RUN)


def _compute_changes(
    silver: Table, incoming_df: DataFrame, scratch: Scratch
) -> DataFrame:
    versions_df, version_count = scratch.store_counted(versions_per_load(incoming_df))
    if not silver.exists():
        return build_change_feed(versions_df.limit(0), versions_df)
    candidates_df = candidate_rows(silver.read(), versions_df, merge_key(silver)).drop(
        DAY_BUCKET
    )
    existing_df = scratch.store(
        find_matches(candidates_df, CountedDataFrame(versions_df, version_count))
    )
    return build_change_feed(
        existing_df, with_target_only_columns(existing_df, versions_df)
    )
