"""Streaming monitors for raw transactions: fraud rate, watch list matches and fraud scores."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if, explode
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.clock import window_starts
from txnlake.functions.names import columns
from txnlake.functions.predicates import has_step, is_fraud
from txnlake.ml import models
from txnlake.operators.accounts import TOP_ACCOUNTS, largest, with_volume_rank
from txnlake.operators.cleaning import drop_incomplete
from txnlake.operators.quality import FRAUD_SHARE_BAND
from txnlake.operators.skew import broadcast_if_small
from txnlake.schema import RAW_SCHEMA, select_silver_schema
from txnlake.sources.files import Folder
from txnlake.sources.scratch import write_if_absent
from txnlake.sources.tables import read_table
from txnlake.streaming.feeds import Feed, StreamRun

FRAUD_RATE_INPUT_SCHEMA = select_silver_schema("step", "isfraud")

_WATCH_LIST = "watch_list"


def monitor_fraud_share(
    spark: SparkSession,
    raw: Feed,
    windows_path: str,
    run: StreamRun,
    window_hours: int = 24,
    slide_hours: int = 6,
    min_fraud_share: float = FRAUD_SHARE_BAND[0],
    max_fraud_share: float = FRAUD_SHARE_BAND[1],
) -> StreamingQuery:
    """Track the fraud rate per sliding window and whether it is within the expected range."""
    window_stats_df = (
        raw.read(spark, FRAUD_RATE_INPUT_SCHEMA)
        .where(has_step())
        .withColumn("window_start", explode(window_starts(window_hours, slide_hours)))
        .groupBy("window_start")
        .agg(count("*").alias("row_count"), count_if(is_fraud()).alias("fraud_count"))
        .withColumn("fraud_share", col("fraud_count") / col("row_count"))
        .withColumn(
            "within_band", col("fraud_share").between(min_fraud_share, max_fraud_share)
        )
    )
    return run.keep_current(window_stats_df, windows_path)


def watch_top_accounts(
    spark: SparkSession,
    raw: Feed,
    top_accounts_path: str,
    output_path: str,
    run: StreamRun,
    top_n: int = TOP_ACCOUNTS,
) -> StreamingQuery:
    """Append transactions sent by the ``top_n`` accounts in Gold as of the stream's first start.

    The watch list is snapshotted in the checkpoint directory and reused on restart, even if Gold
    has changed.
    """
    checkpoint_dir = Folder(spark, run.checkpoint_path)
    if not checkpoint_dir.exists(_WATCH_LIST):
        top_accounts_df = largest(
            read_table(spark, top_accounts_path, "Gold top_accounts"), top_n
        )
        write_if_absent(
            with_volume_rank(top_accounts_df, "nameorig"), checkpoint_dir, _WATCH_LIST
        )
    snapshot_df = spark.read.parquet(f"{checkpoint_dir.path}/{_WATCH_LIST}")
    watch_list_df = broadcast_if_small(snapshot_df, snapshot_df.count())
    raw_df = raw.read(spark, RAW_SCHEMA)
    matched_df = raw_df.join(watch_list_df, "nameorig").select(
        *columns(raw_df.columns), "volume_rank"
    )
    return run.append_to(matched_df, output_path)


def score_transactions(
    spark: SparkSession,
    raw: Feed,
    model_path: str,
    predictions_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append each complete row with its fraud score. The model must not use history features."""
    model = models.load(spark, model_path)
    if models.needs_history(model):
        raise ValueError(
            f"The model at {model_path} needs a sender's history; train one without"
        )
    complete_df = drop_incomplete(raw.read(spark, RAW_SCHEMA))
    return run.append_to(models.score(model, complete_df), predictions_path)
