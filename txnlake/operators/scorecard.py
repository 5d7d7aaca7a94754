"""Evaluate how well each alert list identifies accounts that sent fraudulent transactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    getbit,
    inline,
    lit,
    struct,
    try_divide,
)

from txnlake.functions.predicates import LARGE_TRANSFER_AMOUNT, is_fraud, is_transfer
from txnlake.operators import patterns
from txnlake.operators.unions import union_by_name
from txnlake.schema import ACCOUNT_ID


def alert_lists(df: DataFrame) -> dict[str, DataFrame]:
    """Return a single-column DataFrame of flagged accounts per rule, possibly with duplicates."""
    large_transfers = df.where(is_transfer() & (col("amount") > LARGE_TRANSFER_AMOUNT))
    return {
        "large_transfer": large_transfers.select("nameorig"),
        "velocity": patterns.detect_bursts(df).select("nameorig"),
        "split_transfer": patterns.detect_structuring(df).select("nameorig"),
        "pass_through": patterns.pass_through_days(df).select(ACCOUNT_ID),
    }


def evaluate_alert_lists(
    df: DataFrame, alerts_by_rule: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each alert list's precision and recall against the senders of labelled fraud.

    List membership is encoded as a bitmask per account, so one aggregation replaces a join with
    each list.
    """
    account_dfs = [df.where(is_fraud()).select("nameorig"), *alerts_by_rule.values()]
    memberships = (
        union_by_name(
            ids.toDF(ACCOUNT_ID).withColumn("bit", lit(1 << i))
            for i, ids in enumerate(account_dfs)
        )
        .groupBy(ACCOUNT_ID)
        .agg(bit_or("bit").alias("bits"))
    )
    is_fraud_sender, *alert_flags = (
        getbit("bits", lit(i)) == 1 for i in range(len(account_dfs))
    )
    counts = (
        struct(
            lit(name).alias("rule_name"),
            count_if(is_flagged).alias("listed_accounts"),
            count_if(is_fraud_sender).alias("fraud_accounts"),
            count_if(is_flagged & is_fraud_sender).alias("caught_accounts"),
        )
        for name, is_flagged in zip(alerts_by_rule, alert_flags)
    )
    return (
        memberships.agg(array(*counts).alias("rules"))
        .select(inline("rules"))
        .withColumn(
            "account_precision", try_divide("caught_accounts", "listed_accounts")
        )
        .withColumn("account_recall", try_divide("caught_accounts", "fraud_accounts"))
    )
