"""Exact classification metrics for fraud scores.

Scores are neither binned nor sampled. Rows are counted per distinct score, which removes any skew,
and cumulative counts are computed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from txnlake.functions.measures import (
    fraud_count,
    fraud_rate,
    sum_if,
    transaction_count,
)
from txnlake.functions.predicates import is_cash_out, is_fraud, is_labelled, is_transfer
from txnlake.ml.models import DECISION_THRESHOLD
from txnlake.operators.running import accumulate, sum_before
from txnlake.sources.scratch import Scratch


def amount_baseline() -> Column:
    """Return the baseline score: the amount for a transfer or cash-out, otherwise 0."""
    return when(is_transfer() | is_cash_out(), col("amount")).otherwise(0.0)


def classification_metrics(
    df: DataFrame, score: Column, threshold: float, scratch: Scratch | None = None
) -> DataFrame:
    """Return one row of confusion counts, precision, recall, F1 and AUC-ROC for the labelled rows.

    A score above ``threshold`` predicts fraud. Ratios with a zero denominator are null.
    """
    scratch = scratch or Scratch(df.sparkSession)
    counts_df, num_scores = scratch.store_counted(_count_labels_by_score(df, score))
    cumulative_df = accumulate(
        counts_df, num_scores, col("score"), others_below=sum_before("others")
    )
    predicted_fraud = col("score") > threshold
    tp = sum_if(predicted_fraud, "frauds")
    fp = sum_if(predicted_fraud, "others")
    fn = sum_if(~predicted_fraud, "frauds")
    tn = sum_if(~predicted_fraud, "others")
    # AUC is the fraction of (fraud, non-fraud) pairs where fraud scores higher; ties count as half.
    concordant_pairs = F.sum(col("frauds") * (col("others_below") + col("others") / 2))
    return cumulative_df.agg(
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tn.alias("true_negatives"),
        try_divide(tp, tp + fp).alias("fraud_precision"),
        try_divide(tp, tp + fn).alias("fraud_recall"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        try_divide(concordant_pairs, (tp + fn).cast("double") * (fp + tn)).alias(
            "auc_roc"
        ),
    )


def model_metrics(scored_df: DataFrame) -> dict:
    """Return :func:`classification_metrics` for a model's ``fraud_probability`` as a dict."""
    probability = col("fraud_probability")
    with Scratch(scored_df.sparkSession) as scratch:
        metrics = classification_metrics(
            scored_df, probability, DECISION_THRESHOLD, scratch
        )
        return metrics.first().asDict()


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the observed fraud rate of labelled rows per ``fraud_probability`` bin.

    Training upweights the minority class, so scores overestimate the probability of fraud. This
    table shows by how much, and how much fraud a review of each bin would find.
    """
    bin_index = least(floor(col("fraud_probability") * num_bins), lit(num_bins - 1))
    return (
        scored_df.where(is_labelled())
        .groupBy((bin_index / num_bins).alias("min_probability"))
        .agg(
            transaction_count(),
            fraud_count(),
            avg("fraud_probability").alias("avg_probability"),
            fraud_rate(),
        )
    )


def transfer_threshold_curve(df: DataFrame) -> DataFrame:
    """Return precision and recall for alerting on transfers at or above each fraud amount."""
    counts_df, num_amounts = Scratch(df.sparkSession).store_counted(
        _count_labels_by_score(df.where(is_transfer()), col("amount"))
    )
    running_sums = {
        "frauds_above": sum_before("frauds"),
        "others_above": sum_before("others"),
    }
    cumulative_df = accumulate(counts_df, num_amounts, -col("score"), **running_sums)
    total_frauds = df.where(is_fraud()).agg(count("*")).scalar()
    tp = col("frauds_above") + col("frauds")
    alerts = tp + col("others_above") + col("others")
    return cumulative_df.where(col("frauds") > 0).select(
        col("score").alias("min_amount"),
        alerts.alias("alerts"),
        tp.alias("caught"),
        (tp / alerts).alias("fraud_precision"),
        (tp / total_frauds).alias("fraud_recall"),
        (2 * tp / (alerts + total_frauds)).alias("f1"),
    )


def _count_labels_by_score(df: DataFrame, score: Column) -> DataFrame:
    return (
        df.where(is_labelled())
        .groupBy(coalesce(score.cast("double"), lit(float("-inf"))).alias("score"))
        .agg(
            count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("others")
        )
    )
