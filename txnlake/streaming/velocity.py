"""Streaming velocity alerts for senders with bursts of transactions."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.changes import is_insert
from txnlake.operators.patterns import BURST_COUNT, BURST_HOURS, detect_bursts
from txnlake.operators.upsert import MergeKey
from txnlake.plans.merging import merge_into_days
from txnlake.schema import select_silver_schema
from txnlake.streaming.feeds import Feed, MicroBatch, StreamRun

VELOCITY_INPUT_SCHEMA = select_silver_schema("nameorig", "step", "amount")


def raise_velocity_alerts(
    spark: SparkSession,
    silver: Feed,
    alerts_path: str,
    run: StreamRun,
    window_hours: int = BURST_HOURS,
    min_count: int = BURST_COUNT,
) -> StreamingQuery:
    """Upsert an alert for each sender and hour with at least ``min_count`` rows in the window.

    Window aggregates are kept in Spark's state store. Each micro-batch updates only the windows
    its rows fall in, however late they arrive. Only day partitions with new or updated alerts are
    rewritten. Counts never decrease, so alerts are never retracted.
    """

    def upsert_alerts(batch: MicroBatch) -> None:
        alerts_df = batch.scratch.store(batch.rows)
        merge_into_days(
            batch.table(alerts_path), alerts_df, MergeKey(("nameorig", "step"))
        )

    inserts_df = silver.read_changes(spark, VELOCITY_INPUT_SCHEMA).where(is_insert())
    return run.for_each_batch(
        detect_bursts(inserts_df, window_hours, min_count), upsert_alerts, "update"
    )
