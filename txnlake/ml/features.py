"""Fraud model features. To avoid leakage, none uses a row's own label or any future data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txnlake.functions.clock import HOURS_PER_DAY, day_bucket
from txnlake.ml.splits import between_steps, usable_rows_between_steps
from txnlake.operators.activity import with_trailing_activity
from txnlake.operators.ids import restore_ids, strip_derivable_ids
from txnlake.operators.layout import rebalance_by_day
from txnlake.operators.metrics import DAILY_KEYS
from txnlake.operators.skew import lookup
from txnlake.schema import (
    DAY_BUCKET,
    TRANSACTION_ID,
    LINEAGE_COLUMNS,
    TRANSACTION_TYPES,
)

_TYPE_FEATURES = {
    f"is_{name.lower()}": f"CAST(type <=> '{name}' AS INT)"
    for name in TRANSACTION_TYPES
}

# Row-level features, defined as SQL expressions so that they can be saved with the model.
ROW_FEATURES = {
    "amount": "amount",
    **_TYPE_FEATURES,
    "orig_balance_delta": "newbalanceorig - oldbalanceorg",
    "dest_balance_delta": "newbalancedest - oldbalancedest",
    "hour_of_day": f"pmod(step, {HOURS_PER_DAY})",
}

# Row-level features plus the history-based feature added by :func:`with_rolling_count`.
ALL_FEATURES = {**ROW_FEATURES, "rolling_count": "rolling_count"}

# The feature table stores all of the above as columns, plus the previous day's aggregates.
PREVIOUS_DAY_FEATURES = ("prev_day_avg_amount", "prev_day_fraud_rate")
STORED_FEATURES = {name: name for name in (*ALL_FEATURES, *PREVIOUS_DAY_FEATURES)}


def with_rolling_count(df: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add the sender's row count over the previous 24 hours, across ``df`` and any ``history``."""
    activity_df = with_trailing_activity(df, {"rolling": "nameorig"}, history=history)
    return activity_df.drop("rolling_amount")


def prepare_scoring_rows(
    silver: DataFrame, after: int | None = None, through: int | None = None
) -> DataFrame:
    """Prepare a period's rows for scoring, reading only one extra day of lookback."""
    with_lookback = between_steps(
        silver, None if after is None else after - HOURS_PER_DAY, through
    )
    return between_steps(
        with_rolling_count(with_lookback.drop(DAY_BUCKET)), after, through
    )


def prepare_labelled_examples(
    silver: DataFrame, after: int | None = None, through: int | None = None
) -> DataFrame:
    """Prepare a period's labelled examples. Unlabelled rows only contribute to rolling counts."""
    return usable_rows_between_steps(prepare_scoring_rows(silver, after, through))


def with_previous_day_features(
    df: DataFrame, daily_metrics: DataFrame, fraud_summary: DataFrame
) -> DataFrame:
    """Add the previous day's mean amount and fraud rate from Gold for each row's transaction type.

    The row's own day is not used, because its fraud rate would leak the row's label.
    """
    previous_day_df = daily_metrics.join(
        fraud_summary, list(DAILY_KEYS), "left"
    ).select(
        (col(DAY_BUCKET) + 1).alias(DAY_BUCKET),
        "type",
        col("avg_amount").alias("prev_day_avg_amount"),
        col("fraud_rate").alias("prev_day_fraud_rate"),
    )
    df_with_day = df.withColumn(DAY_BUCKET, day_bucket())
    return lookup(
        df_with_day, previous_day_df, DAILY_KEYS, table_rows=daily_metrics.count()
    ).drop(DAY_BUCKET)


def build_feature_table(
    silver: DataFrame,
    daily_metrics: DataFrame,
    fraud_summary: DataFrame,
    by_day: bool = False,
) -> DataFrame:
    """Build one row of features per transaction, with its label and lineage columns.

    ``by_day`` rebalances rows for a day-partitioned write. This happens before derivable ids are
    restored, to keep them out of the shuffle.
    """
    activity_df = with_rolling_count(strip_derivable_ids(silver))
    df = restore_ids(rebalance_by_day(activity_df) if by_day else activity_df)
    return with_previous_day_features(df, daily_metrics, fraud_summary).select(
        TRANSACTION_ID,
        "step",
        *(expr(sql).alias(name) for name, sql in ALL_FEATURES.items()),
        *PREVIOUS_DAY_FEATURES,
        "isfraud",
        *LINEAGE_COLUMNS,
    )
