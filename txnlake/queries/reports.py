"""Business reports on volume, fraud and accounts, computed on demand."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import accounts, activity, geography, metrics, rules
from txnlake.operators.cleaning import latest_versions
from txnlake.queries import sql
from txnlake.queries.workspace import (
    BRONZE,
    CHANNEL_LOADS,
    DIRECTORY,
    PLACES,
    SILVER,
    VERDICTS,
    read_input,
)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total amount and mean amount, grouped and sorted by day and type."""
    return metrics.daily_metrics(read_input(spark, data_dir, SILVER)).orderBy(
        *metrics.DAILY_KEYS
    )


DAILY_METRICS_SQL = f"""
{sql.daily_sql("silver_transactions", sql.AMOUNT_MEASURES_SQL)} ORDER BY 1 NULLS FIRST, 2
"""


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's row count, fraud count and fraud rate, grouped and sorted by day and type."""
    return metrics.fraud_summary(read_input(spark, data_dir, SILVER)).orderBy(
        *metrics.DAILY_KEYS
    )


FRAUD_SUMMARY_SQL = f"""
{sql.daily_sql("silver_transactions", sql.FRAUD_MEASURES_SQL)} ORDER BY 1 NULLS FIRST, 2
"""


def fraud_summary_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate Bronze on read, then compute the fraud rate per day and type."""
    transactions_df = latest_versions(read_input(spark, data_dir, BRONZE))
    return metrics.fraud_summary(transactions_df).orderBy(*metrics.DAILY_KEYS)


FRAUD_SUMMARY_FROM_BRONZE_SQL = f"""
{sql.daily_sql(f"({sql.LATEST_BRONZE_SQL})", sql.FRAUD_MEASURES_SQL)} ORDER BY 1 NULLS FIRST, 2
"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per hour of day and type."""
    return metrics.fraud_by_hour(read_input(spark, data_dir, SILVER))


FRAUD_BY_HOUR_SQL = f"""
SELECT {sql.HOUR_SQL} AS hour_of_day, type, count(*) AS transaction_count, {sql.FRAUD_MEASURES_SQL}
FROM silver_transactions GROUP BY 1, 2
"""


def fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per channel and type for loads that have a ``channel`` column."""
    transactions_df = latest_versions(read_input(spark, data_dir, CHANNEL_LOADS))
    return metrics.fraud_by(transactions_df, "channel", "type")


FRAUD_BY_CHANNEL_SQL = f"""
SELECT channel, type, count(*) AS transaction_count, {sql.FRAUD_MEASURES_SQL}
FROM ({sql.LATEST_CHANNEL_LOADS_SQL}) GROUP BY 1, 2
"""


def fraud_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's fraud rate with the preceding seven days, per type, to detect spikes."""
    return metrics.fraud_rate_trend(read_input(spark, data_dir, SILVER))


FRAUD_RATE_TREND_SQL = f"""
WITH daily AS (
    SELECT {sql.DAY_SQL} AS day_bucket, type, count(*) AS n,
           count(*) FILTER (isfraud = 1) AS frauds
    FROM silver_transactions WHERE step IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT d.day_bucket, d.type, d.n AS transaction_count, d.frauds / d.n AS fraud_rate,
           CAST(coalesce(sum(p.n), 0) AS BIGINT) AS prior_count,
           sum(p.frauds) / sum(p.n) AS prior_rate
    FROM daily d LEFT JOIN daily p
      ON p.type = d.type AND p.day_bucket BETWEEN d.day_bucket - 7 AND d.day_bucket - 1
    GROUP BY 1, 2, 3, 4
)
SELECT *, fraud_rate / nullif(prior_rate, 0) AS lift FROM compared
"""


def fraud_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for the daily metrics changed by label corrections."""
    corrections_df = latest_versions(read_input(spark, data_dir, VERDICTS))
    return metrics.restated_fraud_metrics(
        read_input(spark, data_dir, SILVER), corrections_df
    )


FRAUD_SUMMARY_RESTATEMENT_SQL = f"""
WITH sides AS (
    SELECT step, type, isfraud, false AS restated FROM silver_transactions
    UNION ALL SELECT step, type, isfraud, true FROM ({sql.merged_sql(sql.LATEST_VERDICTS_SQL)})
)
SELECT {sql.DAY_SQL} AS day_bucket, type,
       count(*) FILTER (NOT restated) AS count_before, count(*) FILTER (restated) AS count_after,
       count(*) FILTER (NOT restated AND isfraud = 1) AS fraud_before,
       count(*) FILTER (restated AND isfraud = 1) AS fraud_after
FROM sides GROUP BY 1, 2 HAVING count_before != count_after OR fraud_before != fraud_after
"""


def fraud_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by the sender's current location."""
    input_dfs = (
        read_input(spark, data_dir, name) for name in (SILVER, DIRECTORY, PLACES)
    )
    return geography.fraud_by_place(*input_dfs)


FRAUD_BY_PLACE_SQL = f"""
WITH current_entries AS (
    SELECT * FROM account_places QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY from_step DESC NULLS LAST, place_id DESC NULLS LAST) = 1
)
SELECT p.place_id, p.place_name, p.region_name, count(*) AS transaction_count,
       {sql.FRAUD_MEASURES_SQL}
FROM silver_transactions s
LEFT JOIN current_entries e ON e.account_id = s.nameorig
LEFT JOIN places p ON p.place_id = e.place_id
GROUP BY 1, 2, 3
"""


def fraud_by_region_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud per region pair, using both accounts' point-in-time locations."""
    input_dfs = (
        read_input(spark, data_dir, name) for name in (SILVER, DIRECTORY, PLACES)
    )
    return geography.fraud_by_region_pair(*input_dfs)


FRAUD_BY_REGION_PAIR_SQL = f"""
WITH entries AS (
    SELECT account_id, from_step, max(place_id) AS place_id
    FROM account_places WHERE from_step IS NOT NULL GROUP BY 1, 2
), stays AS (
    SELECT account_id, from_step, region_name,
           lead(from_step) OVER (PARTITION BY account_id ORDER BY from_step) AS until_step
    FROM entries LEFT JOIN places USING (place_id)
)
SELECT o.region_name AS origin_region, d.region_name AS dest_region, sum(amount) AS total_amount,
       count(*) AS transaction_count, {sql.FRAUD_MEASURES_SQL}
FROM silver_transactions s
LEFT JOIN stays o
  ON o.account_id = nameorig AND step >= o.from_step AND step < coalesce(o.until_step, 1e18)
LEFT JOIN stays d
  ON d.account_id = namedest AND step >= d.from_step AND step < coalesce(d.until_step, 1e18)
GROUP BY 1, 2
"""


def top_origin_and_dest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 senders and the top 100 receivers, ranked by volume."""
    return accounts.top_accounts_by_side(read_input(spark, data_dir, SILVER))


TOP_ORIGIN_AND_DEST_ACCOUNTS_SQL = """
SELECT side, account_id,
       CAST(row_number() OVER (PARTITION BY side ORDER BY sum(amount) DESC, account_id) AS INTEGER)
           AS volume_rank,
       sum(amount) AS total_volume, count(*) AS transaction_count
FROM (
    SELECT 'origin' AS side, nameorig AS account_id, amount FROM silver_transactions
    UNION ALL SELECT 'dest', namedest, amount FROM silver_transactions WHERE namedest IS NOT NULL
)
GROUP BY side, account_id QUALIFY volume_rank <= 100
"""


def daily_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by volume for each day and type."""
    return accounts.daily_top_senders(read_input(spark, data_dir, SILVER))


DAILY_TOP_ACCOUNTS_SQL = f"""
SELECT day_bucket, type, nameorig,
       CAST(row_number() OVER (PARTITION BY day_bucket, type ORDER BY sum(amount) DESC, nameorig)
            AS INTEGER) AS volume_rank,
       sum(amount) AS total_volume, count(*) AS transaction_count
FROM (SELECT *, {sql.DAY_SQL} AS day_bucket FROM silver_transactions)
GROUP BY day_bucket, type, nameorig QUALIFY volume_rank <= 10
"""


def account_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sent and received totals, distinct destination count and step range."""
    return accounts.account_volume(read_input(spark, data_dir, SILVER))


ACCOUNT_VOLUME_SQL = """
WITH sent AS (
    SELECT nameorig AS account_id, count(*) AS n, sum(amount) AS volume,
           count(DISTINCT namedest) AS destinations, min(step) AS earliest, max(step) AS latest
    FROM silver_transactions GROUP BY 1
), received AS (
    SELECT namedest AS account_id, count(*) AS n, sum(amount) AS volume,
           min(step) AS earliest, max(step) AS latest
    FROM silver_transactions WHERE namedest IS NOT NULL GROUP BY 1
)
SELECT account_id, coalesce(s.n, 0) AS sent_count, coalesce(s.volume, 0) AS sent_volume,
       coalesce(r.n, 0) AS received_count, coalesce(r.volume, 0) AS received_volume,
       coalesce(destinations, 0) AS distinct_destinations,
       least(s.earliest, r.earliest) AS first_step, greatest(s.latest, r.latest) AS last_step
FROM sent s FULL JOIN received r USING (account_id)
"""


def flag_top_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add top-account flags for the sender and receiver, and sender totals, to each transaction."""
    return accounts.flag_top_account_activity(read_input(spark, data_dir, SILVER))


FLAG_TOP_ACCOUNT_ACTIVITY_SQL = f"""
WITH top AS ({sql.TOP_SENDERS_SQL})
SELECT transaction_id, nameorig IN (SELECT nameorig FROM top) AS origin_is_top,
       coalesce(namedest IN (SELECT nameorig FROM top), false) AS dest_is_top,
       sum(amount) OVER (PARTITION BY nameorig) AS origin_volume,
       count(*) OVER (PARTITION BY nameorig) AS origin_count
FROM silver_transactions
"""


def rolling_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sender and receiver activity over the 24 hours preceding each transaction."""
    return activity.rolling_account_activity(read_input(spark, data_dir, SILVER))


ROLLING_ACCOUNT_ACTIVITY_SQL = """
SELECT transaction_id,
       CASE WHEN step IS NOT NULL THEN count(*) OVER sender END AS orig_count,
       CASE WHEN step IS NOT NULL THEN coalesce(sum(amount) OVER sender, 0) END AS orig_amount,
       CASE WHEN step IS NOT NULL AND namedest IS NOT NULL
            THEN count(*) OVER receiver END AS dest_count,
       CASE WHEN step IS NOT NULL AND namedest IS NOT NULL
            THEN coalesce(sum(amount) OVER receiver, 0) END AS dest_amount
FROM silver_transactions
WINDOW sender AS (PARTITION BY nameorig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
     receiver AS (PARTITION BY namedest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""


def recompute_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected closing balances and flag mismatches with the stored balances."""
    return rules.check_balances(read_input(spark, data_dir, SILVER))


RECOMPUTE_BALANCES_SQL = """
SELECT transaction_id, greatest(oldbalanceorg - amount, 0) AS expected_orig,
       oldbalancedest + amount AS expected_dest,
       abs(newbalanceorig - expected_orig) > 0.01 AS orig_mismatch,
       abs(newbalancedest - expected_dest) > 0.01 AS dest_mismatch
FROM silver_transactions
"""


def large_transfer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the large-transfer rule to each transaction and compare it with the source flag."""
    return rules.flag_large_transfers(read_input(spark, data_dir, SILVER))


LARGE_TRANSFER_FLAG_SQL = """
SELECT transaction_id, CAST(type = 'TRANSFER' AND amount > 200000 AS INTEGER) AS rule_flag,
       isflaggedfraud, isflaggedfraud IS DISTINCT FROM rule_flag AS flag_differs
FROM silver_transactions
"""
