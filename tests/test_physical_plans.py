"""Test the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from tests.support import get_physical_plan, silver_rows
from txnlake.ml.features import prepare_scoring_rows
from txnlake.operators import accounts
from txnlake.operators.layout import cluster_by_day
from txnlake.queries import alerts, audits, estimates, raw, reports
from txnlake.queries.workspace import SILVER, read_input
from txnlake.sources.tables import Table

EXPECTED_SHUFFLES = {
    reports.recompute_balances: 0,
    reports.large_transfer_flag: 0,
    raw.cast_text_delivery: 0,
    raw.inject_account_skew: 0,
    reports.fraud_by_hour: 1,
    estimates.approx_duplicate_rate: 2,
    estimates.approx_amount_quantiles: 2,
    reports.account_volume: 2,
    reports.rolling_account_activity: 2,
    alerts.transfer_then_cash_out: 2,
    audits.silver_row_accounting: 2,
}


@pytest.fixture(scope="module")
def silver(spark, tiny_dir):
    return read_input(spark, tiny_dir, SILVER)


def count_plan_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, tiny_dir, query
):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert count_plan_shuffles(plan) == EXPECTED_SHUFFLES[query]
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_daily_metrics_use_column_pruning_and_partial_aggregation(spark, tiny_dir):
    plan = get_physical_plan(reports.daily_metrics(spark, tiny_dir))
    assert "ReadSchema: struct<step:int,type:string,amount:double>" in plan
    assert "partial_sum" in plan


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    assert "EqualTo(type,TRANSFER)" in get_physical_plan(
        alerts.split_transfer_alerts(spark, tiny_dir)
    )


def test_top_n_queries_apply_limit_per_partition(silver):
    assert "TakeOrderedAndProject" in get_physical_plan(accounts.top_accounts(silver))
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(accounts.daily_top_senders(silver)),
    )


def test_top_accounts_are_broadcast_only_when_known_to_be_small(silver, as_if_large):
    def get_join_plan(row_count):
        accounts_df = silver.select("nameorig").distinct()
        return get_physical_plan(
            accounts.sent_by_top_accounts(silver.limit(3), accounts_df, row_count)
        )

    assert "BroadcastHashJoin" in get_join_plan(
        0
    ) and "SortMergeJoin" not in get_join_plan(0)
    assert "SortMergeJoin" in get_join_plan(1)
    assert "SortMergeJoin" in get_join_plan(None)


def test_day_filter_prunes_other_partitions(spark, at):
    table = Table(spark, at("by_day"))
    table.replace(
        cluster_by_day(silver_rows(spark, {"step": 1}, {"step": 30})), by_day=True
    )
    single_day_df = table.read().where("day_bucket = 1")
    assert re.search(
        r"PartitionFilters: \[[^\]]*day_bucket#\d+ = 1",
        get_physical_plan(single_day_df),
    )


def test_scoring_prunes_partitions_to_step_range_plus_one_day_lookback(spark, at):
    table = Table(spark, at("by_day"))
    table.replace(
        cluster_by_day(silver_rows(spark, {"step": 1}, {"step": 100})), by_day=True
    )
    plan = get_physical_plan(prepare_scoring_rows(table.read(), after=95, through=130))
    assert re.search(
        r"PartitionFilters: \[[^\]]*day_bucket#\d+ >= 3\)[^\]]*#\d+ <= 5\)", plan
    )
