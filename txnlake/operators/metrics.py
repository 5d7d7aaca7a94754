"""Volume and fraud metrics over time, using map-side partial aggregation before any shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from txnlake.functions import measures
from txnlake.functions.clock import day_bucket, hour_of_day
from txnlake.functions.predicates import has_step, is_fraud
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID

DAILY_KEYS = (DAY_BUCKET, "type")
DAILY_METRICS_COLUMNS = (*DAILY_KEYS, "transaction_count", "total_amount", "avg_amount")
FRAUD_SUMMARY_COLUMNS = (*DAILY_KEYS, "transaction_count", "fraud_count", "fraud_rate")


def daily_aggregates(rows: DataFrame) -> DataFrame:
    """Compute volume and fraud metrics per day and type in one pass. Supports streaming input."""
    return rows.groupBy(day_bucket().alias(DAY_BUCKET), "type").agg(
        measures.transaction_count(),
        measures.total_amount(),
        measures.avg_amount(),
        measures.fraud_count(),
        measures.fraud_rate(),
    )


def daily_metrics(rows: DataFrame) -> DataFrame:
    """Return the transaction count, total amount and average amount per day and type."""
    return daily_aggregates(rows).select(*DAILY_METRICS_COLUMNS)


def fraud_summary(rows: DataFrame) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate per day and type."""
    return daily_aggregates(rows).select(*FRAUD_SUMMARY_COLUMNS)


def fraud_by(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate grouped by ``group_cols``."""
    return rows.groupBy(*group_cols).agg(
        measures.transaction_count(), measures.fraud_count(), measures.fraud_rate()
    )


def fraud_by_hour(rows: DataFrame) -> DataFrame:
    return fraud_by(rows, hour_of_day().alias("hour_of_day"), "type")


def fraud_rate_trend(rows: DataFrame, days: int = 7) -> DataFrame:
    """Compute the daily fraud rate per type and its lift over the preceding ``days`` days."""
    daily_counts = (
        rows.where(has_step())
        .groupBy(day_bucket().alias(DAY_BUCKET), "type")
        .agg(measures.transaction_count(), count_if(is_fraud()).alias("frauds"))
    )
    trailing_window = (
        Window.partitionBy("type").orderBy(DAY_BUCKET).rangeBetween(-days, -1)
    )
    prior_count = F.sum("transaction_count").over(trailing_window)
    return daily_counts.select(
        *DAILY_KEYS,
        "transaction_count",
        (col("frauds") / col("transaction_count")).alias("fraud_rate"),
        measures.zero_if_null(prior_count).alias("prior_count"),
        try_divide(F.sum("frauds").over(trailing_window), prior_count).alias(
            "prior_rate"
        ),
    ).withColumn("lift", try_divide("fraud_rate", "prior_rate"))


def restated_fraud_metrics(silver: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the (day, type) groups whose row or fraud count changes after applying ``verdicts``.

    ``verdicts`` has one row per transaction. To avoid rebuilding Silver, the counts are adjusted
    incrementally by subtracting the replaced rows and adding the verdicts.
    """

    def with_weights(
        rows: DataFrame, before_weight: int, after_weight: int
    ) -> DataFrame:
        weights = {"before": lit(before_weight), "after": lit(after_weight)}
        return rows.select(
            day_bucket().alias(DAY_BUCKET), "type", "isfraud"
        ).withColumns(weights)

    replaced = silver.join(verdicts.select(TRANSACTION_ID), TRANSACTION_ID, "left_semi")
    counts = (
        with_weights(silver, 1, 1)
        .union(with_weights(replaced, 0, -1))
        .union(with_weights(verdicts, 0, 1))
        .groupBy(*DAILY_KEYS)
        .agg(
            F.sum("before").alias("count_before"),
            F.sum("after").alias("count_after"),
            measures.sum_if(is_fraud(), "before").alias("fraud_before"),
            measures.sum_if(is_fraud(), "after").alias("fraud_after"),
        )
    )
    return counts.where("count_before != count_after OR fraud_before != fraud_after")
