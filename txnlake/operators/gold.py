"""The three tables that make up the Gold layer."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from txnlake.operators.accounts import TOP_ACCOUNTS, top_accounts
from txnlake.operators.metrics import daily_metrics, fraud_summary


class Gold(NamedTuple):
    daily_metrics: DataFrame
    fraud_summary: DataFrame
    top_accounts: DataFrame


def build_gold(silver: DataFrame, top_n: int = TOP_ACCOUNTS) -> Gold:
    """Build the Gold DataFrames from Silver without writing them."""
    return Gold(
        daily_metrics(silver), fraud_summary(silver), top_accounts(silver, top_n)
    )
