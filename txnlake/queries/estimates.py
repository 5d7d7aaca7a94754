"""Approximate aggregations that scan the input without shuffling its rows."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import sketches
from txnlake.queries.workspace import BRONZE, SILVER, read_input


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per day and trailing week by merging daily sketches."""
    daily_sketches = sketches.daily_sender_sketches(read_input(spark, data_dir, SILVER))
    return sketches.active_senders(daily_sketches)


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct transaction count for each Bronze source before a merge."""
    return sketches.duplicate_rates(read_input(spark, data_dir, BRONZE))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amounts by day and type, since skew makes the mean misleading."""
    return sketches.amount_quantiles(read_input(spark, data_dir, SILVER))


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that can skew a join: origin or destination accounts with over 0.5% of rows."""
    return sketches.hot_accounts(read_input(spark, data_dir, SILVER))


HOT_ACCOUNTS_SQL = """
SELECT side, account_id, count(*) AS estimated_rows,
       (SELECT count(*) FROM silver_transactions) AS total_rows
FROM (
    SELECT 'origin' AS side, nameorig AS account_id FROM silver_transactions
    UNION ALL SELECT 'dest', namedest FROM silver_transactions WHERE namedest IS NOT NULL
)
GROUP BY 1, 2 HAVING count(*) > 0.005 * (SELECT count(*) FROM silver_transactions)
"""
