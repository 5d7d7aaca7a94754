"""Bronze ingestion, Silver merge and Gold publishing jobs. Each returns the table it wrote."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnlake.functions.loads import (
    get_distinct_load_ids,
    in_loads,
    load_id_to_timestamp,
)
from txnlake.functions.predicates import is_one_of
from txnlake.operators.metrics import DAILY_KEYS, DAILY_METRICS_COLUMNS
from txnlake.operators.unions import union_by_name
from txnlake.plans import bronze, change_feed, gold, layout, migration, silver, workflow
from txnlake.queries import sql
from txnlake.queries.workspace import (
    BRONZE,
    CHANNEL_LOADS,
    RAW_TRANSACTIONS_PATH,
    DELIVERY_TIME,
    RAW,
    SILVER,
    VERDICTS,
    Workspace,
)
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID, SILVER_SCHEMA
from txnlake.sources.scratch import materialize

FIRST_RUN_TIME = datetime(2024, 4, 9, tzinfo=UTC)
WITHDRAWN_DAY = date(2024, 4, 9)
CLUSTERED_FILES = 16
NEW_FORMAT = "orc"


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lineage columns to the raw delivery and append it to Bronze."""
    workspace = Workspace(spark, data_dir)
    bronze.ingest(
        spark,
        workspace.input_path(RAW),
        workspace.stored_bronze(),
        DELIVERY_TIME,
        RAW_TRANSACTIONS_PATH,
    )
    return workspace.read("bronze")


BRONZE_INGEST_SQL = (
    f"SELECT * FROM bronze_transactions UNION ALL {sql.STAMPED_DELIVERY_SQL}"
)


def bronze_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append loads with a new ``channel`` column to Bronze, leaving it null in existing rows."""
    workspace = Workspace(spark, data_dir)
    bronze.append_loads(
        spark, workspace.input_path(CHANNEL_LOADS), workspace.stored_bronze()
    )
    return workspace.read("bronze")


BRONZE_APPEND_NEW_COLUMN_SQL = """
SELECT * FROM bronze_transactions UNION ALL BY NAME SELECT * FROM channel_transactions
"""


def silver_first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create Silver from Bronze: drop incomplete rows, add transaction IDs and deduplicate."""
    workspace = Workspace(spark, data_dir)
    return _merge_and_read_silver(workspace, BRONZE, workspace.path("silver"))


SILVER_FIRST_LOAD_SQL = sql.LATEST_BRONZE_SQL


def silver_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze rows and upsert them into Silver."""
    workspace = Workspace(spark, data_dir)
    return _merge_and_read_silver(workspace, BRONZE, workspace.stored_silver())


SILVER_MERGE_SQL = sql.merged_sql(sql.LATEST_BRONZE_SQL)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loads with a new column into Silver, leaving it null in unaffected rows."""
    workspace = Workspace(spark, data_dir)
    return _merge_and_read_silver(workspace, CHANNEL_LOADS, workspace.stored_silver())


SILVER_SCHEMA_EVOLUTION_SQL = sql.merged_sql(sql.LATEST_CHANNEL_LOADS_SQL)


def label_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert review verdicts into Silver, preserving columns missing from the source."""
    workspace = Workspace(spark, data_dir)
    silver_path = workspace.stored_silver()
    silver.apply_verdicts(spark, workspace.input_path(VERDICTS), silver_path)
    return silver.read_silver(spark, silver_path)


LABEL_CORRECTION_MERGE_SQL = f"""
WITH verdicts AS ({sql.LATEST_VERDICTS_SQL})
SELECT * FROM silver_transactions ANTI JOIN verdicts USING (transaction_id)
UNION ALL BY NAME
SELECT v.*, s.oldbalanceorg, s.newbalanceorig, s.oldbalancedest, s.newbalancedest,
       s.isflaggedfraud, s.source_file
FROM verdicts v LEFT JOIN silver_transactions s USING (transaction_id)
"""


def silver_incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental merges and return the load log. The second skips processed loads."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.input_path(BRONZE),
        workspace.stored_silver(),
        workspace.path("load_log"),
    )
    silver.merge_new_loads(spark, *paths, before=FIRST_RUN_TIME)
    silver.merge_new_loads(spark, *paths)
    return workspace.read("load_log")


SILVER_INCREMENTAL_LOADS_SQL = f"""
WITH delivered AS (
    SELECT DISTINCT transaction_id, ingest_timestamp FROM ({sql.keyed_sql("bronze_transactions")})
), actions AS (
    SELECT ingest_timestamp,
           ingest_timestamp = min(ingest_timestamp) OVER (PARTITION BY transaction_id)
           AND transaction_id NOT IN (SELECT transaction_id FROM silver_transactions) AS inserts
    FROM delivered
), loads AS (
    SELECT ingest_timestamp, count(*) AS rows_read,
           count(*) FILTER (NOT {sql.COMPLETE_SQL}) AS dropped_missing
    FROM bronze_transactions GROUP BY 1
), counted AS (
    SELECT ingest_timestamp, rows_read, dropped_missing,
           count(*) FILTER (inserts) AS rows_inserted, count(*) FILTER (NOT inserts) AS rows_updated
    FROM loads LEFT JOIN actions USING (ingest_timestamp) GROUP BY 1, 2, 3
)
SELECT *, CAST((SELECT count(*) FROM silver_transactions)
               + sum(rows_inserted) OVER (ORDER BY ingest_timestamp) AS BIGINT) AS silver_rows
FROM counted
"""


def silver_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each Bronze load into Silver and return the change feed of inserts and updates."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.input_path(BRONZE),
        workspace.stored_silver(),
        workspace.path("feed"),
    )
    change_feed.merge_with_feed(spark, *paths)
    return change_feed.read_feed(spark, workspace.path("feed"))


_VERSIONS_SQL = sql.deduplicate_sql(
    sql.keyed_sql("bronze_transactions"), per="transaction_id, ingest_timestamp"
)
SILVER_CHANGE_FEED_SQL = f"""
WITH versions AS (
    SELECT row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp) AS place, *
    FROM ({_VERSIONS_SQL})
), history AS (SELECT 0 AS place, * FROM silver_transactions UNION ALL SELECT * FROM versions)
SELECT v.ingest_timestamp AS load_timestamp,
       CASE WHEN h.place IS NULL THEN 'insert' ELSE 'update_after' END AS change_type,
       v.* EXCLUDE (place)
FROM versions v LEFT JOIN history h ON h.transaction_id = v.transaction_id AND h.place = v.place - 1
UNION ALL
SELECT v.ingest_timestamp, 'update_before', h.* EXCLUDE (place)
FROM versions v JOIN history h ON h.transaction_id = v.transaction_id AND h.place = v.place - 1
"""


def silver_load_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one day's loads in Silver and flag the reverted rows as ``restored``."""
    workspace = Workspace(spark, data_dir)
    before_df = _merge_and_read_silver(workspace, BRONZE, workspace.path("silver"))
    load_ids = get_distinct_load_ids(workspace.input(BRONZE))
    rollback_ids = [
        load for load in load_ids if load_id_to_timestamp(load).date() == WITHDRAWN_DAY
    ]
    affected_df = materialize(
        before_df.where(in_loads(rollback_ids)).select(
            TRANSACTION_ID, lit(True).alias("restored")
        )
    )
    paths = (workspace.input_path(BRONZE), workspace.path("silver"))
    silver.withdraw_loads(
        spark, *paths, [load_id_to_timestamp(load) for load in rollback_ids]
    )
    after_df = silver.read_silver(spark, workspace.path("silver"))
    return after_df.join(affected_df, TRANSACTION_ID, "left").fillna(False, "restored")


_WITHDRAWN_SQL = (
    f"CAST(make_timestamp(epoch_us(ingest_timestamp)) AS DATE) = '{WITHDRAWN_DAY}'"
)
_REMAINING_LOADS_SQL = (
    f"(SELECT * FROM bronze_transactions WHERE NOT ({_WITHDRAWN_SQL}))"
)
SILVER_LOAD_ROLLBACK_SQL = f"""
SELECT *, transaction_id IN (
    SELECT transaction_id FROM ({sql.LATEST_BRONZE_SQL}) WHERE {_WITHDRAWN_SQL}
) AS restored
FROM ({sql.deduplicate_sql(sql.keyed_sql(_REMAINING_LOADS_SQL))})
"""


def layer_format_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate Bronze and Silver to ORC and read them back by path with Spark's built-in reader."""
    workspace = Workspace(spark, data_dir)
    source_paths = (workspace.input_path(BRONZE), workspace.input_path(SILVER))
    target_paths = map(workspace.path, ("bronze", "silver", "gold"))
    migration.migrate_layers(spark, *source_paths, *target_paths, NEW_FORMAT)
    migrated_dfs = (
        spark.read.load(workspace.path(layer), NEW_FORMAT).withColumn(
            "layer", lit(layer)
        )
        for layer in ("bronze", "silver")
    )
    return union_by_name(migrated_dfs).select("layer", *SILVER_SCHEMA.names)


BOTH_LAYERS_SQL = """
SELECT 'silver' AS layer, * FROM silver_transactions
UNION ALL BY NAME SELECT 'bronze' AS layer, * FROM bronze_transactions
"""


def silver_day_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by day to enable partition pruning."""
    workspace = Workspace(spark, data_dir)
    layout.partition_by_day(
        spark, workspace.input_path(SILVER), workspace.path("by_day")
    )
    return workspace.read("by_day")


SILVER_BY_DAY_SQL = f"SELECT *, {sql.DAY_SQL} AS day_bucket FROM silver_transactions"


def compact_and_zorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver's small files, Z-order by step and amount, and return rows with file names."""
    workspace = Workspace(spark, data_dir)
    df = workspace.input(SILVER)
    rows_per_file = min(math.ceil(df.count() / CLUSTERED_FILES), layout.ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", max(rows_per_file // 3, 1)).parquet(
        workspace.path("silver")
    )
    layout.compact(
        spark, workspace.path("silver"), ("step", "amount"), min_files=CLUSTERED_FILES
    )
    return workspace.read("silver").withColumn("data_file", col("_metadata.file_name"))


def gold_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three Gold tables and return their union, tagged by ``gold_table``."""
    workspace = Workspace(spark, data_dir)
    gold.publish_gold(spark, workspace.input_path(SILVER), *workspace.gold_paths)
    tables = gold.read_gold(spark, workspace.gold_paths)._asdict()
    tagged_dfs = (df.withColumn("gold_table", lit(name)) for name, df in tables.items())
    return union_by_name(tagged_dfs).select(
        "gold_table",
        *DAILY_KEYS,
        "nameorig",
        "transaction_count",
        "total_amount",
        "avg_amount",
        "fraud_count",
        "fraud_rate",
        "total_volume",
    )


GOLD_PUBLISH_SQL = f"""
WITH daily AS ({sql.SILVER_DAILY_SQL})
SELECT gold_table, day_bucket, type, nameorig, transaction_count, total_amount, avg_amount,
       fraud_count, fraud_rate, total_volume
FROM (
    SELECT 'daily_metrics' AS gold_table, * EXCLUDE (fraud_count, fraud_rate) FROM daily
    UNION ALL BY NAME
    SELECT 'fraud_summary' AS gold_table, * EXCLUDE (total_amount, avg_amount) FROM daily
    UNION ALL BY NAME
    SELECT 'top_accounts' AS gold_table, * FROM ({sql.TOP_SENDERS_SQL})
)
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily metrics after a merge and flag the rewritten days as ``refreshed``."""
    workspace = Workspace(spark, data_dir)
    silver_path = workspace.path("silver")
    gold_path = workspace.path("daily_metrics")
    layout.partition_by_day(spark, workspace.input_path(SILVER), silver_path)
    gold.refresh_daily_table(spark, silver_path, gold_path)
    silver.merge_bronze(spark, workspace.input_path(BRONZE), silver_path)
    report = gold.refresh_daily_table(spark, silver_path, gold_path)
    is_refreshed = (
        lit(True) if report.days is None else is_one_of(DAY_BUCKET, report.days)
    )
    return workspace.read("daily_metrics").select(
        *DAILY_METRICS_COLUMNS, is_refreshed.eqNullSafe(True).alias("refreshed")
    )


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH latest AS ({sql.LATEST_BRONZE_SQL}), merged AS ({sql.merged_sql("SELECT * FROM latest")}),
touched AS (
    SELECT {sql.DAY_SQL} AS day FROM latest
    UNION SELECT {sql.DAY_SQL} FROM silver_transactions SEMI JOIN latest USING (transaction_id)
)
SELECT *, EXISTS (SELECT 1 FROM touched WHERE day IS NOT DISTINCT FROM day_bucket) AS refreshed
FROM ({sql.daily_sql("merged", sql.AMOUNT_MEASURES_SQL)})
"""


def top_account_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions sent by the published top accounts, using a broadcast join."""
    return _top_account_transactions(Workspace(spark, data_dir), broadcast=True)


def top_account_join_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-account join as a sort-merge join, simulating a table too large to broadcast."""
    return _top_account_transactions(Workspace(spark, data_dir), broadcast=False)


TOP_ACCOUNT_JOIN_SQL = f"""
SELECT s.*, top.nameorig AS top_nameorig
FROM silver_transactions s JOIN ({sql.TOP_SENDERS_SQL}) top ON s.nameorig = top.nameorig
"""


def raw_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow, stop after Bronze, then resume and return the joined daily Gold tables."""
    workspace = Workspace(spark, data_dir)
    workspace.stored_bronze()
    workspace.stored_silver()
    run_args = (
        spark,
        workspace.input_path(RAW),
        workspace.root,
        DELIVERY_TIME,
        RAW_TRANSACTIONS_PATH,
    )
    workflow.raw_to_gold(*run_args, stop_after="bronze")
    workflow.raw_to_gold(*run_args)
    metrics_df, fraud_df, _ = gold.read_gold(
        spark, workflow.LakePaths(workspace.root).gold
    )
    join_condition = [metrics_df[key].eqNullSafe(fraud_df[key]) for key in DAILY_KEYS]
    metric_columns = (metrics_df[name] for name in DAILY_METRICS_COLUMNS)
    return metrics_df.join(fraud_df, join_condition).select(
        *metric_columns, "fraud_count", "fraud_rate"
    )


_LATEST_WITH_DELIVERY_SQL = sql.deduplicate_sql(sql.keyed_sql(f"({BRONZE_INGEST_SQL})"))
_MERGED_SILVER_SQL = f"({sql.merged_sql(_LATEST_WITH_DELIVERY_SQL)})"
RAW_TO_GOLD_SQL = sql.daily_sql(
    _MERGED_SILVER_SQL, sql.AMOUNT_MEASURES_SQL, sql.FRAUD_MEASURES_SQL
)


def _merge_and_read_silver(
    workspace: Workspace, source_table: str, silver_path: str
) -> DataFrame:
    silver.merge_bronze(
        workspace.spark, workspace.input_path(source_table), silver_path
    )
    return silver.read_silver(workspace.spark, silver_path)


def _top_account_transactions(workspace: Workspace, broadcast: bool) -> DataFrame:
    common_args = (
        workspace.spark,
        workspace.input_path(SILVER),
        workspace.path("top_accounts"),
    )
    gold.publish_top_accounts(*common_args)
    gold.join_top_accounts(*common_args, workspace.path("matches"), broadcast)
    return workspace.read("matches")
