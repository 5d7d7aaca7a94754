"""DuckDB SQL fragments shared across queries."""

from txnlake.schema import (
    BRONZE_SCHEMA,
    TRANSACTION_ID,
    RAW_COLUMNS,
    TRANSACTION_TYPES,
    FRAUD_LABEL_SCHEMA,
)

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)

DAY_SQL = "step // 24"
HOUR_SQL = "(step % 24 + 24) % 24"
VALID_TYPE_SQL = f"coalesce(type IN {TRANSACTION_TYPES}, false)"
COMPLETE_SQL = (
    "(nameorig IS NOT NULL AND type IS NOT NULL AND coalesce(NOT isnan(amount), false))"
)

AMOUNT_MEASURES_SQL = "sum(amount) AS total_amount, avg(amount) AS avg_amount"
FRAUD_MEASURES_SQL = (
    "CAST(sum(isfraud) AS BIGINT) AS fraud_count, sum(isfraud) / count(*) AS fraud_rate"
)

_DIGITS_SQL = (
    "trim(replace(split_part(CAST(abs(amount) AS VARCHAR), 'e', 1), '.', ''), '0')"
)
_AMOUNT_TEXT_SQL = f"""CASE
    WHEN amount = 0 OR (abs(amount) >= 0.001 AND abs(amount) < 1e7) THEN CAST(amount AS VARCHAR)
    WHEN NOT isfinite(amount) THEN replace(CAST(amount AS VARCHAR), 'inf', 'Infinity')
    ELSE CASE WHEN amount < 0 THEN '-' ELSE '' END
        || left({_DIGITS_SQL}, 1) || '.' || coalesce(nullif(substr({_DIGITS_SQL}, 2), ''), '0')
        || 'E' || CAST(split_part(printf('%.16e', amount), 'e', 2) AS INTEGER)
END"""
TRANSACTION_ID_SQL = (
    f"sha256(concat_ws('||', nameorig, namedest, step, {_AMOUNT_TEXT_SQL}))"
)

STAMPED_DELIVERY_SQL = """
SELECT *, TIMESTAMPTZ '2024-05-01 00:00:00+00' AS ingest_timestamp,
       'data/raw/transactions' AS source_file
FROM raw_transactions"""

TOP_SENDERS_SQL = """
SELECT nameorig, sum(amount) AS total_volume, count(*) AS transaction_count
FROM silver_transactions GROUP BY nameorig ORDER BY total_volume DESC, nameorig LIMIT 100"""

BURSTS_SQL = """
SELECT nameorig, step, CAST(sum(count(*)) OVER recent AS BIGINT) AS window_count,
       sum(sum(amount)) OVER recent AS window_amount
FROM silver_transactions WHERE step IS NOT NULL GROUP BY nameorig, step
WINDOW recent AS (PARTITION BY nameorig ORDER BY step RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
QUALIFY window_count >= 5"""


def keyed_sql(table: str) -> str:
    """Build SQL that adds ``transaction_id`` and drops rows with missing required fields."""
    return f"SELECT {TRANSACTION_ID_SQL} AS transaction_id, * FROM {table} WHERE {COMPLETE_SQL}"


def deduplicate_sql(
    source_sql: str, columns: list[str] = BRONZE_SCHEMA.names, per: str = TRANSACTION_ID
) -> str:
    """Build SQL that keeps the most recently ingested row for each ``per`` key.

    Ties are broken by ``columns`` in descending order.
    """
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ["ingest_timestamp", *columns]
    )
    return f"""SELECT * FROM ({source_sql})
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1"""


def merged_sql(changes_sql: str) -> str:
    """Build SQL that returns Silver after a full-row upsert of ``changes_sql``."""
    return f"""WITH changes AS ({changes_sql})
        SELECT * FROM silver_transactions ANTI JOIN changes USING (transaction_id)
        UNION ALL BY NAME SELECT * FROM changes"""


def daily_sql(relation: str, *measures: str) -> str:
    """Build SQL that aggregates the row count and the given measures per day and type."""
    return f"""SELECT {DAY_SQL} AS day_bucket, type, count(*) AS transaction_count,
        {", ".join(measures)} FROM {relation} GROUP BY 1, 2"""


LATEST_BRONZE_SQL = deduplicate_sql(keyed_sql("bronze_transactions"))
LATEST_CHANNEL_LOADS_SQL = deduplicate_sql(
    keyed_sql("channel_transactions"), [*BRONZE_SCHEMA.names, "channel"]
)
LATEST_VERDICTS_SQL = deduplicate_sql(
    keyed_sql("label_corrections"), FRAUD_LABEL_SCHEMA.names
)
SILVER_DAILY_SQL = daily_sql(
    "silver_transactions", AMOUNT_MEASURES_SQL, FRAUD_MEASURES_SQL
)
