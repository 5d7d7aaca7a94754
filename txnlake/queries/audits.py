"""Audit queries for data lineage and merge reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import accounting, lineage
from txnlake.operators.cleaning import clean, keep_latest, latest_versions
from txnlake.queries import sql
from txnlake.queries.workspace import (
    BRONZE,
    CHANNEL_LOADS,
    SILVER,
    VERDICTS,
    read_input,
)
from txnlake.schema import RAW_COLUMNS


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of dropped, duplicate, updated and inserted Bronze rows."""
    return accounting.reconcile_row_counts(
        read_input(spark, data_dir, SILVER), read_input(spark, data_dir, BRONZE)
    )


SILVER_ROW_ACCOUNTING_SQL = f"""
WITH keyed AS (
    SELECT transaction_id AS id, id IN (SELECT transaction_id FROM silver_transactions) AS known
    FROM ({sql.keyed_sql("bronze_transactions")})
)
SELECT (SELECT count(*) FROM bronze_transactions) AS rows_read,
       (SELECT count(*) FROM bronze_transactions WHERE NOT {sql.COMPLETE_SQL}) AS dropped_missing,
       count(*) - count(DISTINCT id) AS removed_duplicates,
       count(DISTINCT id) FILTER (known) AS rows_updated,
       count(DISTINCT id) FILTER (NOT known) AS rows_inserted,
       (SELECT count(*) FROM silver_transactions) + rows_inserted AS silver_rows
FROM keyed
"""


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the Bronze-to-Silver merge and return the action for each transaction."""
    changes = keep_latest(clean(read_input(spark, data_dir, BRONZE)))
    return accounting.preview_changes(read_input(spark, data_dir, SILVER), changes)


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN b.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in RAW_COLUMNS
)
MERGE_CHANGE_PREVIEW_SQL = f"""
SELECT transaction_id,
       CASE WHEN changed_columns = '' THEN 'unchanged' WHEN changed_columns != '' THEN 'update'
            ELSE 'insert' END AS merge_action,
       changed_columns, source_is_older
FROM (
    SELECT b.transaction_id,
           CASE WHEN s.transaction_id IS NOT NULL
                THEN concat_ws(',', {_DIFFERING_COLUMNS_SQL}) END AS changed_columns,
           coalesce(b.ingest_timestamp < s.ingest_timestamp, false) AS source_is_older
    FROM ({sql.LATEST_BRONZE_SQL}) b LEFT JOIN silver_transactions s USING (transaction_id)
)
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each Bronze load's late rows, dated on or before the latest day in earlier loads."""
    return lineage.late_arrivals(read_input(spark, data_dir, BRONZE))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH dated AS (SELECT ingest_timestamp, {sql.DAY_SQL} AS day FROM bronze_transactions), loads AS (
    SELECT ingest_timestamp, max(max(day)) OVER (
        ORDER BY ingest_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_day
    FROM dated GROUP BY ingest_timestamp
)
SELECT ingest_timestamp, count(*) AS row_count, count(*) - count(day) AS undated_rows, prior_day,
       count(*) FILTER (day <= prior_day) AS late_rows,
       count(DISTINCT day) FILTER (day <= prior_day) AS reopened_days,
       min(day) FILTER (day <= prior_day) AS oldest_late_day
FROM dated JOIN loads USING (ingest_timestamp) GROUP BY ingest_timestamp, prior_day
"""


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered transactions and any conflicting versions hidden by deduplication."""
    return lineage.redeliveries(read_input(spark, data_dir, BRONZE))


REDELIVERY_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT ingest_timestamp) AS load_count,
       count(DISTINCT row({sql.RAW_COLUMNS_SQL})) AS versions,
       count(DISTINCT type) AS type_versions, count(DISTINCT [isfraud]) AS label_versions,
       min(ingest_timestamp) AS first_seen, max(ingest_timestamp) AS last_seen
FROM ({sql.keyed_sql("bronze_transactions")}) GROUP BY transaction_id HAVING count(*) > 1
"""


def superseded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows likely double-counted because an amount correction produced a new ID."""
    return lineage.superseded_amounts(read_input(spark, data_dir, SILVER))


SUPERSEDED_AMOUNTS_SQL = """
SELECT transaction_id, amount, first_value(transaction_id) OVER newest_first AS newer_id,
       first_value(amount) OVER newest_first AS newer_amount
FROM silver_transactions WHERE namedest IS NOT NULL AND step IS NOT NULL
WINDOW newest_first AS (
    PARTITION BY nameorig, namedest, step ORDER BY ingest_timestamp DESC, transaction_id DESC)
QUALIFY ingest_timestamp < first_value(ingest_timestamp) OVER newest_first
    AND amount != newer_amount
"""


def fraud_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transaction ever labelled as fraud across all loads and review verdicts."""
    source_dfs = {
        name: clean(read_input(spark, data_dir, name))
        for name in (BRONZE, CHANNEL_LOADS, VERDICTS)
    }
    return lineage.trace_fraud_lineage(
        {SILVER: read_input(spark, data_dir, SILVER), **source_dfs}
    )


FRAUD_LINEAGE_TRACE_SQL = f"""
WITH delivered AS (
    SELECT 'bronze_transactions' AS source_table, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'channel_transactions' AS source_table, * FROM channel_transactions
    UNION ALL BY NAME SELECT 'label_corrections' AS source_table, * FROM label_corrections
), mentions AS (
    SELECT 'silver_transactions' AS source_table, * FROM silver_transactions
    UNION ALL BY NAME {sql.keyed_sql("delivered")}
)
SELECT transaction_id, source_table, ingest_timestamp, source_file, isfraud, count(*) AS copies
FROM mentions WHERE transaction_id IN (SELECT transaction_id FROM mentions WHERE isfraud = 1)
GROUP BY 1, 2, 3, 4, 5
"""


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmed, discovered and cleared fraud and mean review time by transaction type.

    A high discovered count means the Silver labels used for training contain false negatives.
    """
    verdicts = latest_versions(read_input(spark, data_dir, VERDICTS))
    return lineage.review_outcomes(read_input(spark, data_dir, SILVER), verdicts)


REVIEW_OUTCOMES_SQL = f"""
SELECT coalesce(s.type, v.type) AS type, count(s.transaction_id) AS transaction_count,
       count(*) FILTER (s.transaction_id = v.transaction_id) AS reviewed,
       count(*) FILTER (s.isfraud = 1 AND v.isfraud = 1) AS fraud_confirmed,
       count(s.transaction_id) FILTER (s.isfraud IS DISTINCT FROM 1 AND v.isfraud = 1)
           AS fraud_discovered,
       count(*) FILTER (s.isfraud = 1 AND v.isfraud = 0) AS fraud_cleared,
       count(*) FILTER (s.transaction_id = v.transaction_id AND v.isfraud IS NULL)
           AS verdicts_withdrawn,
       avg(epoch(v.ingest_timestamp) - epoch(s.ingest_timestamp)) / 3600 AS avg_hours_to_review,
       count(*) - count(s.transaction_id) AS unmatched_verdicts
FROM silver_transactions s FULL JOIN ({sql.LATEST_VERDICTS_SQL}) v
  ON s.transaction_id = v.transaction_id
GROUP BY 1
"""
