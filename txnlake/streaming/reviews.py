"""Join streaming transactions with the labels from subsequent fraud reviews."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.clock import MICROS_PER_HOUR
from txnlake.operators.changes import is_insert
from txnlake.operators.cleaning import clean
from txnlake.schema import (
    TRANSACTION_ID,
    INGEST_TIMESTAMP,
    FRAUD_LABEL_SCHEMA,
    select_silver_schema,
)
from txnlake.streaming.feeds import Feed, StreamRun

LABEL_MATCH_INPUT_SCHEMA = select_silver_schema(
    TRANSACTION_ID, "isfraud", INGEST_TIMESTAMP
)


def match_verdicts(
    spark: SparkSession,
    silver: Feed,
    verdicts: Feed,
    output_path: str,
    run: StreamRun,
    review_hours: int = 720,
) -> StreamingQuery:
    """Append stored and reviewed labels for reviews within ``review_hours`` of first ingestion.

    This is a stream-stream join, so either side may arrive first. Each new row looks up its matches
    in the state store by transaction ID, so the cost of a micro-batch is proportional to its size.
    """
    inserts_df = silver.read_changes(spark, LABEL_MATCH_INPUT_SCHEMA).where(is_insert())
    reviews_df = clean(verdicts.read(spark, FRAUD_LABEL_SCHEMA))
    joined_df = inserts_df.selectExpr(
        TRANSACTION_ID, f"{INGEST_TIMESTAMP} AS loaded_at", "isfraud AS stored_label"
    ).join(
        reviews_df.selectExpr(
            TRANSACTION_ID,
            f"{INGEST_TIMESTAMP} AS reviewed_at",
            "isfraud AS reviewed_label",
        ),
        TRANSACTION_ID,
    )
    review_delay_micros = unix_micros("reviewed_at") - unix_micros("loaded_at")
    within_review_window = review_delay_micros.between(
        0, review_hours * MICROS_PER_HOUR
    )
    return run.append_to(joined_df.where(within_review_window), output_path)
