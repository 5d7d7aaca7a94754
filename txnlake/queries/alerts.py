"""Alert queries for investigators: transactions and accounts that match common fraud patterns."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import patterns, scorecard
from txnlake.queries import sql
from txnlake.queries.workspace import SILVER, read_input


def transfer_then_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose receiver cashes out within a day, a common sign of stolen funds."""
    return patterns.transfers_followed_by_cash_out(read_input(spark, data_dir, SILVER))


TRANSFER_THEN_CASH_OUT_SQL = """
SELECT t.transaction_id, t.amount, t.isfraud, count(*) AS cash_out_count,
       sum(c.amount) AS cash_out_amount, min(c.step - t.step) AS steps_to_first
FROM silver_transactions t JOIN silver_transactions c
  ON c.nameorig = t.namedest AND c.step BETWEEN t.step AND t.step + 24
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
GROUP BY 1, 2, 3
"""


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose receiver transfers money back to the sender within three days."""
    return patterns.round_trips(read_input(spark, data_dir, SILVER))


ROUND_TRIP_TRANSFERS_SQL = """
SELECT t.transaction_id, t.nameorig, t.namedest, t.amount, t.isfraud, count(*) AS return_count,
       sum(r.amount) AS return_amount, min(r.step - t.step) AS steps_to_first
FROM silver_transactions t JOIN silver_transactions r
  ON r.nameorig = t.namedest AND r.namedest = t.nameorig AND r.step BETWEEN t.step AND t.step + 72
WHERE t.type = 'TRANSFER' AND r.type = 'TRANSFER' AND t.nameorig != t.namedest
GROUP BY 1, 2, 3, 4, 5
"""


def split_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: a sender's smaller transfers totalling over the threshold in 24 hours."""
    return patterns.detect_structuring(read_input(spark, data_dir, SILVER))


SPLIT_TRANSFER_ALERTS_SQL = """
WITH pieces AS (
    SELECT * FROM silver_transactions WHERE type = 'TRANSFER' AND amount > 0 AND amount <= 200000
)
SELECT h.nameorig, h.step, count(*) AS window_count, sum(p.amount) AS window_amount
FROM (SELECT DISTINCT nameorig, step FROM pieces) h JOIN pieces p
  ON p.nameorig = h.nameorig AND p.step BETWEEN h.step - 23 AND h.step
GROUP BY 1, 2 HAVING window_amount > 200000
"""


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days where most funds received by transfer were forwarded within 24 hours."""
    return patterns.pass_through_days(read_input(spark, data_dir, SILVER))


PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH RECURSIVE moving AS (
    SELECT * FROM silver_transactions
    WHERE amount > 0 AND step IS NOT NULL AND type IN ('TRANSFER', 'CASH_OUT')
      AND nameorig IS DISTINCT FROM namedest
), receipts AS MATERIALIZED (
    SELECT namedest AS account_id, {sql.DAY_SQL} AS day_bucket, amount, isfraud,
           row_number() OVER (PARTITION BY namedest, {sql.DAY_SQL} ORDER BY step) AS place,
           (SELECT coalesce(sum(amount), 0) FROM moving
            WHERE nameorig = r.namedest AND step < r.step) AS sent_before,
           (SELECT coalesce(sum(amount), 0) FROM moving
            WHERE nameorig = r.namedest AND step <= r.step + 24) AS sent_in_time
    FROM moving r WHERE type = 'TRANSFER' AND namedest IS NOT NULL
), matching AS (
    SELECT account_id, day_bucket, 0::BIGINT AS done, 0::DOUBLE AS spent, 0::DOUBLE AS taken
    FROM receipts WHERE place = 1
    UNION ALL
    SELECT account_id, day_bucket, place, greatest(spent + taken, sent_before),
           least(amount, sent_in_time - greatest(spent + taken, sent_before))
    FROM matching JOIN receipts USING (account_id, day_bucket) WHERE place = done + 1
)
SELECT account_id, day_bucket, count(*) AS received_count, sum(amount) AS received_amount,
       sum(taken) AS moved_on_amount, count(*) FILTER (isfraud = 1) AS received_frauds
FROM matching JOIN receipts USING (account_id, day_bucket) WHERE place = done
GROUP BY 1, 2 HAVING moved_on_amount >= 0.8 * received_amount
"""


def alert_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alert rule's precision and recall against the senders of labelled fraud."""
    silver_df = read_input(spark, data_dir, SILVER)
    return scorecard.evaluate_alert_lists(silver_df, scorecard.alert_lists(silver_df))


ALERT_RULE_SCORECARD_SQL = f"""
WITH listed(rule_name, account) AS (
    SELECT 'large_transfer', nameorig FROM silver_transactions
    WHERE type = 'TRANSFER' AND amount > 200000
    UNION SELECT 'velocity', nameorig FROM ({sql.BURSTS_SQL})
    UNION SELECT 'split_transfer', nameorig FROM ({SPLIT_TRANSFER_ALERTS_SQL})
    UNION SELECT 'pass_through', account_id FROM ({PASS_THROUGH_ACCOUNTS_SQL})
), senders AS (SELECT DISTINCT nameorig FROM silver_transactions WHERE isfraud = 1),
counted AS (
    SELECT rule_name, count(account) AS listed_accounts,
           (SELECT count(*) FROM senders) AS fraud_accounts, count(nameorig) AS caught_accounts
    FROM unnest(['large_transfer', 'velocity', 'split_transfer', 'pass_through']) rules(rule_name)
    LEFT JOIN listed USING (rule_name) LEFT JOIN senders ON account = nameorig
    GROUP BY rule_name
)
SELECT *, caught_accounts / nullif(listed_accounts, 0) AS account_precision,
       caught_accounts / nullif(fraud_accounts, 0) AS account_recall
FROM counted
"""


def fraud_by_payee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud rates for first-time and repeat payees, by transaction type."""
    return patterns.fraud_by_payee_history(read_input(spark, data_dir, SILVER))


FRAUD_BY_PAYEE_HISTORY_SQL = f"""
SELECT type, new_payee, count(*) AS transaction_count, {sql.FRAUD_MEASURES_SQL}
FROM (
    SELECT *, step = min(step) OVER (PARTITION BY nameorig, namedest) AS new_payee
    FROM silver_transactions WHERE namedest IS NOT NULL AND step IS NOT NULL
)
GROUP BY 1, 2
"""
