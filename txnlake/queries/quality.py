"""Data quality checks and profiling reports for each layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txnlake.operators import profiles, quality
from txnlake.operators.unions import union_by_name
from txnlake.parallel import parallel_map
from txnlake.plans import bronze, gold
from txnlake.queries import sql
from txnlake.queries.layers import bronze_ingest_job
from txnlake.queries.workspace import BRONZE, RAW, SILVER, Workspace, read_input
from txnlake.schema import BRONZE_SCHEMA, INGEST_TIMESTAMP


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw delivery against the acceptance rules and return one row per rule."""
    return quality.check_raw(read_input(spark, data_dir, RAW))


RAW_QUALITY_REPORT_SQL = f"""
WITH figures AS (
    SELECT count(*) AS has_rows, 0 AS missing_columns,
           count(*) - count(nameorig) AS null_nameorig, count(*) - count(namedest) AS null_namedest,
           count(*) - count(amount) AS null_amount, count(*) - count(type) AS null_type,
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) FILTER (isfraud = 1) / nullif(count(*), 0) AS fraud_share,
           count(*) FILTER (NOT {sql.VALID_TYPE_SQL}) AS invalid_type
    FROM (SELECT {sql.RAW_COLUMNS_SQL} FROM raw_transactions)
)
SELECT rule_name, observed,
       CASE rule_name WHEN 'has_rows' THEN observed > 0
                      WHEN 'fraud_share' THEN coalesce(observed BETWEEN 0.003 AND 0.007, false)
                      ELSE observed = 0 END AS passed
FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM figures)
UNPIVOT INCLUDE NULLS (observed FOR rule_name IN (COLUMNS(*)))
"""


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw delivery, then validate Bronze's row count and lineage columns."""
    bronze_df = bronze_ingest_job(spark, data_dir)
    return quality.check_bronze(bronze_df, read_input(spark, data_dir, RAW))


BRONZE_QUALITY_REPORT_SQL = f"""
WITH bronze AS (SELECT * FROM bronze_transactions UNION ALL {sql.STAMPED_DELIVERY_SQL})
SELECT 'rows_beyond_raw' AS rule_name,
       (SELECT count(*) FROM bronze) - count(*) AS observed,
       (SELECT count(*) FROM bronze) >= count(*) AS passed
FROM raw_transactions
UNION ALL SELECT 'missing_lineage_columns', 0, true
UNION ALL SELECT 'null_ingest_timestamp', count(*), count(*) = 0
FROM bronze WHERE ingest_timestamp IS NULL
"""


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold tables, then validate row counts, non-negative totals, averages and rates."""
    workspace = Workspace(spark, data_dir)
    return quality.check_gold(
        gold.write_gold(workspace.input(SILVER), workspace.gold_paths)
    )


GOLD_QUALITY_REPORT_SQL = f"""
WITH daily AS ({sql.SILVER_DAILY_SQL}), top AS ({sql.TOP_SENDERS_SQL})
SELECT 'daily_metrics_rows' AS rule_name, count(*) AS observed, count(*) > 0 AS passed FROM daily
UNION ALL SELECT 'fraud_summary_rows', count(*), count(*) > 0 FROM daily
UNION ALL SELECT 'top_accounts_rows', count(*), count(*) <= 100 FROM top
UNION ALL SELECT 'negative_total_amount', count(*), count(*) = 0 FROM daily WHERE total_amount < 0
UNION ALL SELECT 'negative_total_volume', count(*), count(*) = 0 FROM top WHERE total_volume < 0
UNION ALL SELECT 'inconsistent_avg', count(*), count(*) = 0 FROM daily
WHERE abs(avg_amount - total_amount / transaction_count) > 0.01
UNION ALL SELECT 'fraud_rate_out_of_range', count(*), count(*) = 0 FROM daily
WHERE fraud_rate NOT BETWEEN 0 AND 1
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Gold against Silver, with (``fresh``) and without (``stale``) the latest load."""
    workspace = Workspace(spark, data_dir)
    silver_df = workspace.input(SILVER)
    stale_df = silver_df.where(
        col(INGEST_TIMESTAMP) < silver_df.agg(F.max(INGEST_TIMESTAMP)).scalar()
    )

    def reconcile_version(version: str, source_df: DataFrame) -> DataFrame:
        gold_tables = gold.write_gold(
            source_df, gold.GoldPaths.under(workspace.path(version))
        )
        return quality.reconcile(gold_tables, silver_df).select(
            lit(version).alias("gold_version"), "*"
        )

    return union_by_name(
        parallel_map(
            spark, reconcile_version, ("fresh", "stale"), (silver_df, stale_df)
        )
    )


LAYER_RECONCILIATION_SQL = f"""
WITH versions(gold_version) AS (VALUES ('fresh'), ('stale')), published AS (
    SELECT 'fresh' AS version, * FROM silver_transactions
    UNION ALL SELECT 'stale', * FROM silver_transactions
    WHERE ingest_timestamp < (SELECT max(ingest_timestamp) FROM silver_transactions)
), listed AS (
    SELECT version, nameorig FROM published GROUP BY version, nameorig
    QUALIFY row_number() OVER (PARTITION BY version ORDER BY sum(amount) DESC, nameorig) <= 100
), top AS ({sql.TOP_SENDERS_SQL}), compared AS (
    SELECT gold_version, 'transaction_count' AS rule_name,
           (SELECT count(*) FROM published WHERE version = gold_version) AS gold_value,
           (SELECT count(*) FROM silver_transactions) AS expected_value
    FROM versions
    UNION ALL
    SELECT gold_version, 'fraud_count',
           (SELECT CAST(coalesce(sum(isfraud), 0) AS BIGINT) FROM published
            WHERE version = gold_version),
           (SELECT count(*) FROM silver_transactions WHERE isfraud = 1)
    FROM versions
    UNION ALL
    SELECT gold_version, 'top_accounts',
           (SELECT count(*) FROM listed JOIN top USING (nameorig) WHERE version = gold_version),
           (SELECT count(*) FROM top)
    FROM versions
)
SELECT *, gold_value = expected_value AS passed FROM compared
"""


def bronze_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze rows, recording failed rules and whether cleaning drops them."""
    workspace = Workspace(spark, data_dir)
    bronze.quarantine_violations(
        spark, workspace.input_path(BRONZE), workspace.path("quarantine")
    )
    return workspace.read("quarantine")


BRONZE_RULE_VIOLATIONS_SQL = f"""
SELECT *, concat_ws(',',
           CASE WHEN nameorig IS NULL THEN 'missing_nameorig' END,
           CASE WHEN namedest IS NULL THEN 'missing_namedest' END,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount' END,
           CASE WHEN type IS NULL THEN 'missing_type' END,
           CASE WHEN amount < 0 THEN 'negative_amount' END,
           CASE WHEN type IS NOT NULL AND NOT {sql.VALID_TYPE_SQL} THEN 'unknown_type' END
       ) AS reasons,
       NOT {sql.COMPLETE_SQL} AS dropped
FROM bronze_transactions WHERE reasons != ''
"""


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each Bronze load to the accepted or held table and return its validation result."""
    workspace = Workspace(spark, data_dir)
    output_paths = (workspace.path(name) for name in ("accepted", "held", "verdicts"))
    bronze.gate_loads(spark, workspace.input_path(BRONZE), *output_paths)
    return workspace.read("verdicts")


LOAD_QUALITY_GATE_SQL = f"""
SELECT ingest_timestamp, source_file, count(*) AS row_count,
       count(*) FILTER (namedest IS NULL OR NOT {sql.COMPLETE_SQL}) AS missing_key_rows,
       count(*) FILTER (amount < 0) AS negative_amount_rows,
       count(*) FILTER (NOT {sql.VALID_TYPE_SQL}) AS invalid_type_rows,
       count(*) FILTER (isfraud = 1) / count(*) AS fraud_share,
       missing_key_rows + negative_amount_rows + invalid_type_rows = 0 AS accepted
FROM bronze_transactions GROUP BY 1, 2
"""


def type_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by layer and transaction type, flagging values outside the five valid types."""
    layers = {"raw": RAW, "bronze": BRONZE, "silver": SILVER}
    return profiles.type_domain(
        {layer: read_input(spark, data_dir, name) for layer, name in layers.items()}
    )


TYPE_DOMAIN_AUDIT_SQL = f"""
SELECT layer, type, count(*) AS row_count, {sql.VALID_TYPE_SQL} AS is_valid
FROM (
    SELECT 'raw' AS layer, type FROM raw_transactions
    UNION ALL SELECT 'bronze', type FROM bronze_transactions
    UNION ALL SELECT 'silver', type FROM silver_transactions
)
GROUP BY layer, type
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of fraud labels in the raw delivery."""
    return profiles.label_distribution(read_input(spark, data_dir, RAW))


LABEL_DISTRIBUTION_SQL = """
SELECT isfraud, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM raw_transactions GROUP BY isfraud
"""


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure type, hour and amount drift between the raw delivery and the Silver training data."""
    return profiles.drift(
        read_input(spark, data_dir, SILVER), read_input(spark, data_dir, RAW)
    )


DELIVERY_DRIFT_REPORT_SQL = f"""
WITH both_tables AS (
    SELECT false AS delivered, type, step, amount FROM silver_transactions
    UNION ALL SELECT true, type, step, amount FROM raw_transactions
), buckets AS (
    SELECT delivered, 'type' AS dimension, type AS bucket FROM both_tables
    UNION ALL SELECT delivered, 'hour', CAST({sql.HOUR_SQL} AS VARCHAR) FROM both_tables
    UNION ALL SELECT delivered, 'amount', CASE
        WHEN isnan(amount) THEN NULL WHEN amount < 0 THEN 'negative'
        ELSE CAST(list_max(list_filter([0, 100, 1000, 10000, 100000, 1000000],
                                       lambda bound: bound <= amount)) AS VARCHAR) END
    FROM both_tables
), shares AS (
    SELECT dimension, bucket, count(*) FILTER (NOT delivered) AS silver_rows,
           count(*) FILTER (delivered) AS raw_rows,
           silver_rows / (SELECT nullif(count(*), 0) FROM silver_transactions) AS silver_share,
           raw_rows / (SELECT nullif(count(*), 0) FROM raw_transactions) AS raw_share
    FROM buckets GROUP BY 1, 2
)
SELECT *, (raw_share - silver_share) * ln(nullif(raw_share, 0) / nullif(silver_share, 0)) AS drift
FROM shares
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, blank and padded values per Bronze column to inform validation rules."""
    return profiles.column_profile(read_input(spark, data_dir, BRONZE))


_WHITESPACE_PATTERN = r"[\pZ\x09-\x0D\x85]"
BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(*) FILTER (typeof(value) = 'DOUBLE' AND CAST(value AS VARCHAR) LIKE '%nan')
               AS nan_count,
           count(*) FILTER (regexp_full_match(text, '{_WHITESPACE_PATTERN}*')) AS blank_count,
           count(*) FILTER (regexp_matches(text, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$')) AS padded_count,
           CAST(max(length(text)) AS INTEGER) AS max_length
    FROM (
        SELECT {name} AS value,
               CASE WHEN typeof({name}) = 'VARCHAR' THEN CAST({name} AS VARCHAR) END AS text
        FROM bronze_transactions
    )""" for name in BRONZE_SCHEMA.names)
