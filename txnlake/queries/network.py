"""Graph queries over transfers between accounts."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import network
from txnlake.queries.workspace import SILVER, read_input


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's connected component, with its size and fraudulent transfer count."""
    return network.transfer_components(read_input(spark, data_dir, SILVER))


def money_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by how much of the transferred money tends to flow to it."""
    return network.money_flow_rank(read_input(spark, data_dir, SILVER))


def fraud_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable from fraudulent transfers and the earliest step each is reached."""
    return network.trace_fraud_funds(read_input(spark, data_dir, SILVER))


FRAUD_FUNDS_TRACE_SQL = """
WITH RECURSIVE transfers AS (
    SELECT * FROM silver_transactions
    WHERE type = 'TRANSFER' AND amount > 0 AND namedest IS NOT NULL AND step IS NOT NULL
), tainted AS (
    SELECT transaction_id, namedest, step, amount, isfraud FROM transfers WHERE isfraud = 1
    UNION
    SELECT t.transaction_id, t.namedest, t.step, t.amount, t.isfraud
    FROM transfers t JOIN tainted ON t.nameorig = tainted.namedest AND t.step >= tainted.step
)
SELECT namedest AS account_id, min(step) AS first_step, count(*) AS tainted_count,
       sum(amount) AS tainted_amount, count(*) FILTER (isfraud = 1) > 0 AS received_fraud
FROM tainted GROUP BY namedest
"""
