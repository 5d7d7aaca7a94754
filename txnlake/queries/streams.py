"""Streaming queries that replay full tables in micro-batches, with a stop and a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlake.plans import gold, silver, training
from txnlake.queries import sql
from txnlake.queries.workspace import (
    BRONZE,
    RAW_TRANSACTIONS_PATH,
    RAW,
    SILVER,
    VERDICTS,
    Workspace,
)
from txnlake.schema import DAY_BUCKET
from txnlake.streaming import layers, monitors, reviews, velocity
from txnlake.streaming.feeds import MICRO_BATCH_ID, StreamRun
from txnlake.streaming.replay import TableReplay, drain_with_restart


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files into Bronze as they arrive, with exactly-once semantics."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.input(RAW)
    _replay(
        workspace,
        layers.ingest_bronze,
        [raw_df],
        workspace.path("bronze"),
        source_name=RAW_TRANSACTIONS_PATH,
    )
    return workspace.read("bronze")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed Bronze rows into Silver. An older version never replaces a newer one."""
    workspace = Workspace(spark, data_dir)
    silver_path = workspace.stored_silver()
    _replay(workspace, layers.upsert_silver, [workspace.input(BRONZE)], silver_path)
    return silver.read_silver(spark, silver_path)


STREAM_SILVER_UPSERT_SQL = sql.deduplicate_sql(
    f"SELECT * FROM silver_transactions UNION ALL {sql.keyed_sql('bronze_transactions')}"
)


def stream_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the first occurrence of each streamed transaction that is not already in Silver."""
    workspace = Workspace(spark, data_dir)
    bronze_df = workspace.input(BRONZE)
    silver_path = workspace.silver_by_day()
    _replay(
        workspace,
        layers.emit_new_transactions,
        [bronze_df],
        silver_path,
        workspace.path("new"),
    )
    return workspace.read("new").drop(MICRO_BATCH_ID)


def stream_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update volume and fraud per day and type from streamed Silver rows, including late data."""
    workspace = Workspace(spark, data_dir)
    silver_df = workspace.input(SILVER).select(layers.DAILY_GOLD_INPUT_SCHEMA.names)
    _replay(workspace, layers.maintain_daily_gold, [silver_df], workspace.path("daily"))
    return workspace.read("daily")


STREAM_DAILY_GOLD_SQL = sql.SILVER_DAILY_SQL


def stream_fraud_share_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw fraud rate against its expected range in 24-hour windows sliding by 6 hours."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.input(RAW).select(monitors.FRAUD_RATE_INPUT_SCHEMA.names)
    _replay(
        workspace, monitors.monitor_fraud_share, [raw_df], workspace.path("windows")
    )
    return workspace.read("windows")


STREAM_FRAUD_SHARE_MONITOR_SQL = """
SELECT window_start, count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count,
       fraud_count / row_count AS fraud_share, fraud_share BETWEEN 0.003 AND 0.007 AS within_band
FROM (
    SELECT isfraud, CAST(floor(step / 6) AS BIGINT) * 6 - unnest([0, 6, 12, 18]) AS window_start
    FROM raw_transactions WHERE step IS NOT NULL
)
GROUP BY window_start
"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final alerts for senders with five or more transactions within three hours."""
    workspace = Workspace(spark, data_dir)
    silver_df = workspace.input(SILVER).select(velocity.VELOCITY_INPUT_SCHEMA.names)
    _replay(
        workspace, velocity.raise_velocity_alerts, [silver_df], workspace.path("alerts")
    )
    return workspace.read("alerts").drop(DAY_BUCKET)


STREAM_VELOCITY_ALERTS_SQL = sql.BURSTS_SQL


def stream_top_account_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed raw transactions sent by Silver's top accounts, with the sender's rank."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.input(RAW)
    top_accounts_path = workspace.gold_paths.top_accounts
    gold.publish_top_accounts(spark, workspace.input_path(SILVER), top_accounts_path)
    _replay(
        workspace,
        monitors.watch_top_accounts,
        [raw_df],
        top_accounts_path,
        workspace.path("matches"),
    )
    return workspace.read("matches")


STREAM_TOP_ACCOUNT_WATCH_SQL = f"""
SELECT r.*, volume_rank
FROM raw_transactions r JOIN (
    SELECT nameorig,
           CAST(row_number() OVER (ORDER BY total_volume DESC, nameorig) AS INTEGER) AS volume_rank
    FROM ({sql.TOP_SENDERS_SQL})
) USING (nameorig)
"""


def stream_verdict_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed transactions to streamed label corrections ingested up to 30 days later."""
    workspace = Workspace(spark, data_dir)
    silver_df = workspace.input(SILVER).select(reviews.LABEL_MATCH_INPUT_SCHEMA.names)
    _replay(
        workspace,
        reviews.match_verdicts,
        [silver_df, workspace.input(VERDICTS)],
        workspace.path("matches"),
    )
    return workspace.read("matches")


STREAM_VERDICT_MATCH_SQL = f"""
SELECT transaction_id, s.ingest_timestamp AS loaded_at, s.isfraud AS stored_label,
       v.ingest_timestamp AS reviewed_at, v.isfraud AS reviewed_label
FROM silver_transactions s JOIN ({sql.keyed_sql("label_corrections")}) v USING (transaction_id)
WHERE epoch_us(v.ingest_timestamp) - epoch_us(s.ingest_timestamp) BETWEEN 0 AND 720 * 3600000000
"""


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on Silver, then score streamed raw rows that have all required fields."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.input(RAW)
    model_path = workspace.path("model")
    training.train_on_all(
        spark, workspace.input_path(SILVER), model_path, use_history=False
    )
    _replay(
        workspace,
        monitors.score_transactions,
        [raw_df],
        model_path,
        workspace.path("predictions"),
    )
    return workspace.read("predictions")


def _replay(
    workspace: Workspace,
    start_query: Callable[..., StreamingQuery],
    input_dfs: list[DataFrame],
    *paths: str,
    **options,
) -> None:
    """Replay each input as a streaming source and run the query to completion, with a restart.

    The query is started with ``start_query(spark, *sources, *paths, config, **options)``.
    """
    replays = [
        TableReplay(df, workspace.path(f"feed-{i}")) for i, df in enumerate(input_dfs)
    ]
    sources = [replay.feed for replay in replays]
    config = StreamRun(workspace.path("checkpoint"))
    drain_with_restart(
        lambda: start_query(workspace.spark, *sources, *paths, config, **options),
        replays,
    )
