"""Gold layer: the consumer-facing daily metrics, fraud summary and top accounts tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import metrics
from txnlake.operators.accounts import TOP_ACCOUNTS, sent_by_top_accounts, top_accounts
from txnlake.operators.gold import Gold
from txnlake.operators.layout import cluster_by_day
from txnlake.parallel import run_concurrently, parallel_map
from txnlake.plans.refreshing import RefreshReport, source_metadata, refresh_days
from txnlake.plans.silver import read_silver
from txnlake.sources.scratch import Scratch
from txnlake.sources.tables import Table, read_table, write_table

DAILY_TABLES = {
    "daily_metrics": metrics.daily_metrics,
    "fraud_summary": metrics.fraud_summary,
}


class GoldPaths(NamedTuple):
    daily_metrics: str
    fraud_summary: str
    top_accounts: str

    @classmethod
    def under(cls, base_path: str) -> "GoldPaths":
        return cls(*(f"{base_path}/{name}" for name in cls._fields))


@dataclass(frozen=True)
class PublishReport:
    daily_metrics_rows: int
    fraud_summary_rows: int
    top_accounts_rows: int


@dataclass(frozen=True)
class JoinReport:
    matching_rows: int


def read_gold(spark: SparkSession, paths: GoldPaths) -> Gold:
    named_paths = paths._asdict().items()
    return Gold(
        *(read_table(spark, path, f"Gold {name}") for name, path in named_paths)
    )


def publish_gold(
    spark: SparkSession,
    silver_path: str,
    daily_metrics_path: str,
    fraud_summary_path: str,
    top_accounts_path: str,
    top_n: int = TOP_ACCOUNTS,
    table_format: str | None = None,
) -> PublishReport:
    """Rebuild the three Gold tables from Silver, fully overwriting each one.

    The daily tables are partitioned by day, with each partition compacted and sorted by type.
    """
    silver = Table(spark, silver_path, "Silver")
    paths = GoldPaths(daily_metrics_path, fraud_summary_path, top_accounts_path)
    gold = write_gold(
        silver.read(), paths, top_n, source_metadata(silver), table_format
    )
    return PublishReport(*parallel_map(spark, DataFrame.count, gold))


def write_gold(
    silver_df: DataFrame,
    paths: GoldPaths,
    top_n: int = TOP_ACCOUNTS,
    metadata: dict | None = None,
    table_format: str | None = None,
) -> Gold:
    """Overwrite the Gold tables with aggregates of ``silver_df`` and return the written tables."""
    *daily_paths, top_accounts_path = paths
    daily_dfs, top_accounts_df = run_concurrently(
        silver_df.sparkSession,
        lambda: write_daily_tables(silver_df, *daily_paths, metadata, table_format),
        lambda: write_table(
            top_accounts(silver_df, top_n), top_accounts_path, table_format
        ),
    )
    return Gold(*daily_dfs, top_accounts_df)


def write_daily_tables(
    silver_df: DataFrame,
    daily_metrics_path: str,
    fraud_summary_path: str,
    metadata: dict | None = None,
    table_format: str | None = None,
) -> list[DataFrame]:
    """Overwrite both daily tables from a single scan of Silver and return the written tables."""
    spark = silver_df.sparkSession

    def overwrite_table(df: DataFrame, path: str) -> DataFrame:
        table = Table(spark, path, table_format=table_format)
        table.replace(cluster_by_day(df), by_day=True, notes=metadata or {})
        return table.read()

    with Scratch(spark) as scratch:
        aggregates_df = scratch.store(metrics.daily_aggregates(silver_df))
        daily_dfs = (
            aggregates_df.select(*metrics.DAILY_METRICS_COLUMNS),
            aggregates_df.select(*metrics.FRAUD_SUMMARY_COLUMNS),
        )
        return parallel_map(
            spark, overwrite_table, daily_dfs, (daily_metrics_path, fraud_summary_path)
        )


def refresh_daily_table(
    spark: SparkSession, silver_path: str, gold_path: str, kind: str = "daily_metrics"
) -> RefreshReport:
    """Incrementally refresh a daily Gold table, rewriting only the days that changed in Silver.

    ``kind`` selects the table: ``daily_metrics`` or ``fraud_summary``.
    """
    if kind not in DAILY_TABLES:
        raise ValueError(f"The daily tables are {list(DAILY_TABLES)}, not {kind}")
    silver = Table(spark, silver_path, "Silver")
    return refresh_days(Table(spark, gold_path), silver, DAILY_TABLES[kind])


def publish_top_accounts(
    spark: SparkSession,
    silver_path: str,
    top_accounts_path: str,
    top_n: int = TOP_ACCOUNTS,
) -> None:
    """Overwrite only the top accounts table. It depends on all days, so it needs a full refresh."""
    Table(spark, top_accounts_path).replace(
        top_accounts(read_silver(spark, silver_path), top_n)
    )


def join_top_accounts(
    spark: SparkSession,
    silver_path: str,
    top_accounts_path: str,
    output_path: str,
    broadcast: bool = True,
) -> JoinReport:
    """Write every transaction sent by a published top account.

    The top accounts are counted and broadcast if small enough. ``broadcast=False`` forces a
    sort-merge join.
    """
    silver_df = read_silver(spark, silver_path)
    top_accounts_df = read_table(spark, top_accounts_path, "Gold top_accounts")
    matched_df = sent_by_top_accounts(
        silver_df, top_accounts_df, top_accounts_df.count() if broadcast else None
    )
    return JoinReport(write_table(matched_df, output_path).count())
