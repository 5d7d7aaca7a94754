"""Feature table: one row of model features per transaction, with load lineage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlake.ml.features import build_feature_table
from txnlake.operators.layout import with_day
from txnlake.parallel import run_concurrently
from txnlake.plans.gold import refresh_daily_table
from txnlake.plans.refreshing import RefreshReport, refresh_days
from txnlake.plans.silver import read_silver
from txnlake.sources.tables import Table, read_table, write_table


@dataclass(frozen=True)
class FeatureReport:
    feature_rows: int


def build_features(
    spark: SparkSession,
    silver_path: str,
    daily_metrics_path: str,
    fraud_summary_path: str,
    features_path: str,
) -> FeatureReport:
    """Build and write the feature table from Silver and the published daily Gold tables."""
    features_df = _compute_features(
        read_silver(spark, silver_path), daily_metrics_path, fraud_summary_path
    )
    return FeatureReport(write_table(features_df, features_path).count())


def refresh_features(
    spark: SparkSession,
    silver_path: str,
    daily_metrics_path: str,
    fraud_summary_path: str,
    features_path: str,
) -> RefreshReport:
    """Refresh the daily Gold tables and then the features, rewriting only stale day partitions.

    Features have a one-day lookback, so a change also invalidates the following day.
    """
    run_concurrently(
        spark,
        lambda: refresh_daily_table(
            spark, silver_path, daily_metrics_path, "daily_metrics"
        ),
        lambda: refresh_daily_table(
            spark, silver_path, fraud_summary_path, "fraud_summary"
        ),
    )
    return refresh_days(
        Table(spark, features_path),
        Table(spark, silver_path, "Silver"),
        lambda df: _compute_features(
            df, daily_metrics_path, fraud_summary_path, by_day=True
        ),
        looks_back=1,
        arrange=with_day,
    )


def _compute_features(
    df: DataFrame,
    daily_metrics_path: str,
    fraud_summary_path: str,
    by_day: bool = False,
) -> DataFrame:
    return build_feature_table(
        df,
        read_table(df.sparkSession, daily_metrics_path, "Gold daily_metrics"),
        read_table(df.sparkSession, fraud_summary_path, "Gold fraud_summary"),
        by_day,
    )
