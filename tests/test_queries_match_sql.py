"""Compare each query's result with its reference SQL, run by DuckDB on the same files."""

import duckdb
import pytest

from tests.odd_data import TABLES
from tests.support import assert_same_rows, large_table_paths, run_queries
from txnlake.queries import (
    alerts,
    audits,
    estimates,
    fraud_model,
    layers,
    network,
    quality,
    raw,
    reports,
    streams,
)

SQL_BY_QUERY = {
    raw.sample_csv_load: raw.SAMPLE_CSV_LOAD_SQL,
    raw.cast_text_delivery: raw.CAST_TEXT_DELIVERY_SQL,
    layers.bronze_ingest_job: layers.BRONZE_INGEST_SQL,
    layers.bronze_append_new_column: layers.BRONZE_APPEND_NEW_COLUMN_SQL,
    layers.silver_first_load_job: layers.SILVER_FIRST_LOAD_SQL,
    layers.silver_merge_job: layers.SILVER_MERGE_SQL,
    layers.silver_schema_evolution: layers.SILVER_SCHEMA_EVOLUTION_SQL,
    layers.label_correction_merge: layers.LABEL_CORRECTION_MERGE_SQL,
    layers.silver_incremental_loads: layers.SILVER_INCREMENTAL_LOADS_SQL,
    layers.silver_change_feed_job: layers.SILVER_CHANGE_FEED_SQL,
    layers.silver_load_rollback_job: layers.SILVER_LOAD_ROLLBACK_SQL,
    layers.layer_format_migration_job: layers.BOTH_LAYERS_SQL,
    layers.silver_day_partitioned_write: layers.SILVER_BY_DAY_SQL,
    layers.gold_publish_job: layers.GOLD_PUBLISH_SQL,
    layers.gold_incremental_refresh: layers.GOLD_INCREMENTAL_REFRESH_SQL,
    layers.top_account_join_job: layers.TOP_ACCOUNT_JOIN_SQL,
    layers.top_account_join_shuffled: layers.TOP_ACCOUNT_JOIN_SQL,
    layers.raw_to_gold_run: layers.RAW_TO_GOLD_SQL,
    quality.raw_quality_report: quality.RAW_QUALITY_REPORT_SQL,
    quality.bronze_quality_report: quality.BRONZE_QUALITY_REPORT_SQL,
    quality.gold_quality_report: quality.GOLD_QUALITY_REPORT_SQL,
    quality.layer_reconciliation: quality.LAYER_RECONCILIATION_SQL,
    quality.bronze_rule_violations: quality.BRONZE_RULE_VIOLATIONS_SQL,
    quality.load_quality_gate: quality.LOAD_QUALITY_GATE_SQL,
    quality.type_domain_audit: quality.TYPE_DOMAIN_AUDIT_SQL,
    quality.label_distribution: quality.LABEL_DISTRIBUTION_SQL,
    quality.delivery_drift_report: quality.DELIVERY_DRIFT_REPORT_SQL,
    quality.bronze_column_profile: quality.BRONZE_COLUMN_PROFILE_SQL,
    audits.silver_row_accounting: audits.SILVER_ROW_ACCOUNTING_SQL,
    audits.merge_change_preview: audits.MERGE_CHANGE_PREVIEW_SQL,
    audits.late_arrival_report: audits.LATE_ARRIVAL_REPORT_SQL,
    audits.redelivery_conflicts: audits.REDELIVERY_CONFLICTS_SQL,
    audits.superseded_amounts: audits.SUPERSEDED_AMOUNTS_SQL,
    audits.fraud_lineage_trace: audits.FRAUD_LINEAGE_TRACE_SQL,
    audits.review_outcomes: audits.REVIEW_OUTCOMES_SQL,
    reports.daily_metrics: reports.DAILY_METRICS_SQL,
    reports.fraud_summary: reports.FRAUD_SUMMARY_SQL,
    reports.fraud_summary_from_bronze: reports.FRAUD_SUMMARY_FROM_BRONZE_SQL,
    reports.fraud_by_hour: reports.FRAUD_BY_HOUR_SQL,
    reports.fraud_by_channel: reports.FRAUD_BY_CHANNEL_SQL,
    reports.fraud_rate_trend: reports.FRAUD_RATE_TREND_SQL,
    reports.fraud_summary_restatement: reports.FRAUD_SUMMARY_RESTATEMENT_SQL,
    reports.fraud_by_place: reports.FRAUD_BY_PLACE_SQL,
    reports.fraud_by_region_pair: reports.FRAUD_BY_REGION_PAIR_SQL,
    reports.top_origin_and_dest_accounts: reports.TOP_ORIGIN_AND_DEST_ACCOUNTS_SQL,
    reports.daily_top_accounts: reports.DAILY_TOP_ACCOUNTS_SQL,
    reports.account_volume: reports.ACCOUNT_VOLUME_SQL,
    reports.flag_top_account_activity: reports.FLAG_TOP_ACCOUNT_ACTIVITY_SQL,
    reports.rolling_account_activity: reports.ROLLING_ACCOUNT_ACTIVITY_SQL,
    reports.recompute_balances: reports.RECOMPUTE_BALANCES_SQL,
    reports.large_transfer_flag: reports.LARGE_TRANSFER_FLAG_SQL,
    alerts.transfer_then_cash_out: alerts.TRANSFER_THEN_CASH_OUT_SQL,
    alerts.round_trip_transfers: alerts.ROUND_TRIP_TRANSFERS_SQL,
    alerts.split_transfer_alerts: alerts.SPLIT_TRANSFER_ALERTS_SQL,
    alerts.pass_through_accounts: alerts.PASS_THROUGH_ACCOUNTS_SQL,
    alerts.alert_rule_scorecard: alerts.ALERT_RULE_SCORECARD_SQL,
    alerts.fraud_by_payee_history: alerts.FRAUD_BY_PAYEE_HISTORY_SQL,
    estimates.approx_hot_accounts: estimates.HOT_ACCOUNTS_SQL,
    network.fraud_funds_trace: network.FRAUD_FUNDS_TRACE_SQL,
    fraud_model.fraud_feature_job: fraud_model.FRAUD_FEATURES_SQL,
    fraud_model.fraud_feature_refresh: fraud_model.FEATURES_AFTER_MERGE_SQL,
    fraud_model.time_split: fraud_model.TIME_SPLIT_SQL,
    fraud_model.score_metrics: fraud_model.SCORE_METRICS_SQL,
    fraud_model.flag_threshold_curve: fraud_model.FLAG_THRESHOLD_CURVE_SQL,
    streams.stream_silver_upsert: streams.STREAM_SILVER_UPSERT_SQL,
    streams.stream_daily_gold: streams.STREAM_DAILY_GOLD_SQL,
    streams.stream_fraud_share_monitor: streams.STREAM_FRAUD_SHARE_MONITOR_SQL,
    streams.stream_velocity_alerts: streams.STREAM_VELOCITY_ALERTS_SQL,
    streams.stream_top_account_watch: streams.STREAM_TOP_ACCOUNT_WATCH_SQL,
    streams.stream_verdict_match: streams.STREAM_VERDICT_MATCH_SQL,
}

QUERIES_WITH_LARGE_TABLE_PATH = [
    layers.silver_incremental_loads,
    layers.label_correction_merge,
    layers.gold_incremental_refresh,
    layers.top_account_join_job,
    quality.load_quality_gate,
    audits.late_arrival_report,
    audits.superseded_amounts,
    reports.fraud_by_region_pair,
    reports.flag_top_account_activity,
    reports.rolling_account_activity,
    alerts.transfer_then_cash_out,
    alerts.round_trip_transfers,
    network.fraud_funds_trace,
    fraud_model.fraud_feature_job,
    fraud_model.score_metrics,
    fraud_model.flag_threshold_curve,
    streams.stream_velocity_alerts,
    streams.stream_verdict_match,
]

SPLITTING_OR_ITERATIVE_QUERIES = [
    layers.silver_incremental_loads,
    layers.gold_incremental_refresh,
    layers.raw_to_gold_run,
    layers.silver_change_feed_job,
    layers.silver_load_rollback_job,
    layers.layer_format_migration_job,
    alerts.alert_rule_scorecard,
    quality.raw_quality_report,
    quality.gold_quality_report,
    quality.layer_reconciliation,
    quality.delivery_drift_report,
    audits.silver_row_accounting,
    audits.late_arrival_report,
    estimates.approx_hot_accounts,
    network.fraud_funds_trace,
    fraud_model.score_metrics,
    fraud_model.flag_threshold_curve,
    streams.stream_velocity_alerts,
    streams.stream_verdict_match,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def selected_queries(request):
    """Return the requesting class's queries that are selected for this test run."""
    tests = (item for item in request.session.items if item.cls is request.cls)
    return [test.callspec.params["query"] for test in tests]


def run_reference_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(SQL_BY_QUERY[query]).to_arrow_table()


@pytest.fixture(scope="class")
def on_odd_rows(request, spark, odd_dir):
    return run_queries(spark, odd_dir, selected_queries(request))


@pytest.fixture(scope="class")
def on_odd_rows_as_if_large(request, spark, odd_dir):
    with large_table_paths(spark):
        return run_queries(spark, odd_dir, selected_queries(request))


@pytest.fixture(scope="class")
def on_no_rows(request, spark, empty_dir):
    return run_queries(spark, empty_dir, selected_queries(request))


class TestOddRows:
    @parametrize_queries(SQL_BY_QUERY)
    def test_matches_sql(self, query, on_odd_rows, odd_dir):
        assert_same_rows(on_odd_rows[query].result(), run_reference_sql(query, odd_dir))


class TestLargeTablePaths:
    @parametrize_queries(QUERIES_WITH_LARGE_TABLE_PATH)
    def test_matches_sql(self, query, on_odd_rows_as_if_large, odd_dir):
        assert_same_rows(
            on_odd_rows_as_if_large[query].result(), run_reference_sql(query, odd_dir)
        )


class TestNoRows:
    @parametrize_queries(SPLITTING_OR_ITERATIVE_QUERIES)
    def test_matches_sql(self, query, on_no_rows, empty_dir):
        assert_same_rows(
            on_no_rows[query].result(), run_reference_sql(query, empty_dir)
        )
