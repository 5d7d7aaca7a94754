"""Streaming jobs that incrementally update the Bronze, Silver and Gold layers."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.changes import daily_aggregates_from_changes
from txnlake.operators.cleaning import clean, latest_versions, add_lineage_columns
from txnlake.operators.skew import broadcast_if_small
from txnlake.operators.upsert import (
    candidate_rows,
    matched_rows,
    newer_rows,
    unmatched_target_rows,
)
from txnlake.plans.silver import merge_key, merge_transactions
from txnlake.schema import (
    BRONZE_SCHEMA,
    TRANSACTION_ID,
    RAW_SCHEMA,
    select_silver_schema,
)
from txnlake.sources.tables import Table
from txnlake.streaming.feeds import Feed, MicroBatch, StreamRun

DAILY_GOLD_INPUT_SCHEMA = select_silver_schema("step", "type", "amount", "isfraud")


def ingest_bronze(
    spark: SparkSession,
    raw: Feed,
    bronze_path: str,
    run: StreamRun,
    source_name: str | None = None,
) -> StreamingQuery:
    """Append each raw file to Bronze exactly once, with its micro-batch time as the ingest time.

    Use a dedicated Bronze directory, because readers only see files in the stream's sink log.
    """
    bronze_df = add_lineage_columns(
        raw.read(spark, RAW_SCHEMA), source_name or raw.path
    )
    return run.append_to(bronze_df, bronze_path)


def upsert_silver(
    spark: SparkSession, bronze: Feed, silver_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert Bronze rows into Silver, keeping the latest version of each transaction.

    Unlike the batch merge, this never overwrites a row with an older version. The upsert is
    therefore idempotent and independent of micro-batch order.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        silver = batch.table(silver_path)
        changes_df, row_count = batch.scratch.store_counted(latest_versions(batch.rows))
        if silver.exists():
            candidates_df = candidate_rows(silver.read(), changes_df, merge_key(silver))
            changes_df = newer_rows(candidates_df, changes_df, row_count)
        merge_transactions(silver, changes_df)

    return run.for_each_batch(bronze.read(spark, BRONZE_SCHEMA), upsert_batch)


def emit_new_transactions(
    spark: SparkSession,
    bronze: Feed,
    silver_path: str,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Deduplicate transactions by ID and append those that are not already in Silver.

    Previously seen IDs are tracked in Spark's state store. If Silver is maintained by merges, each
    micro-batch scans only the day partitions that its rows belong to.
    """

    def append_new_transactions(batch: MicroBatch) -> None:
        incoming_df, row_count = batch.scratch.store_counted(batch.rows)
        silver = Table(spark, silver_path, "Silver")
        candidates_df = candidate_rows(silver.read(), incoming_df, merge_key(silver))
        # Find matches first so a small micro-batch can be broadcast, avoiding a shuffle of Silver.
        matched_df = matched_rows(
            candidates_df, broadcast_if_small(incoming_df, row_count)
        )
        batch.append_once(unmatched_target_rows(incoming_df, matched_df), output_path)

    return run.for_each_batch(
        clean(bronze.read(spark, BRONZE_SCHEMA)).dropDuplicates([TRANSACTION_ID]),
        append_new_transactions,
    )


def maintain_daily_gold(
    spark: SparkSession, silver: Feed, gold_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain volume and fraud aggregates by day and type, with one state entry per group.

    When the source is a change feed, replaced rows are retracted from the aggregates. With any
    other source every row is counted, so the input must not contain duplicate transactions.
    """
    changes_df = silver.read_changes(spark, DAILY_GOLD_INPUT_SCHEMA)
    return run.keep_current(daily_aggregates_from_changes(changes_df), gold_path)
