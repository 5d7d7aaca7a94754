"""Test that each data quality rule passes on valid input and fails on invalid input."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import NAN, bronze_rows, raw_rows, silver_rows, stored, values
from txnlake.operators import quality
from txnlake.operators.gold import build_gold
from txnlake.plans import checks, gold

VALID_DELIVERY = [{"isfraud": 1}, *[{}] * 199]


def failed(report):
    return set(values(report.where("NOT passed"), "rule_name"))


@pytest.fixture(scope="module")
def silver(spark):
    return silver_rows(
        spark, {"isfraud": 1}, {"nameorig": "C2", "amount": 5.0, "step": 30}
    )


@pytest.fixture(scope="module")
def sound_gold(silver):
    return build_gold(silver)


@pytest.mark.parametrize(
    ("row", "broken"),
    [
        ({"amount": 0.0, "nameorig": ""}, set()),
        ({"amount": NAN}, set()),
        ({"nameorig": None, "namedest": None}, {"null_nameorig", "null_namedest"}),
        ({"amount": None}, {"null_amount"}),
        ({"type": None}, {"null_type", "invalid_type"}),
        ({"type": "payment", "amount": -0.01}, {"invalid_type", "negative_amount"}),
        ({"isfraud": 1}, {"fraud_share"}),
    ],
)
def test_raw_rules(spark, row, broken):
    assert failed(quality.check_raw(raw_rows(spark, *VALID_DELIVERY, row))) == broken


def test_raw_check_requires_rows_and_columns_but_accepts_any_types(spark):
    raw_df = raw_rows(spark, *VALID_DELIVERY)
    string_df = raw_df.select(
        *(col(c).cast("string").alias(c.upper()) for c in raw_df.columns)
    )
    assert failed(quality.check_raw(string_df.withColumn("extra", lit(1)))) == set()
    assert failed(quality.check_raw(raw_df.limit(0))) == {"has_rows", "fraud_share"}
    assert failed(quality.check_raw(raw_df.drop("amount"))) == {
        "missing_columns",
        "null_amount",
    }


def test_bronze_rules(spark):
    raw_df = raw_rows(spark, {}, {})
    bronze_df = bronze_rows(spark, {}, {})
    null_timestamp_df = bronze_rows(spark, {}, {"ingest_timestamp": None})
    assert failed(quality.check_bronze(bronze_df, raw_df)) == set()
    assert failed(quality.check_bronze(bronze_df.limit(1), raw_df)) == {
        "rows_beyond_raw"
    }
    assert failed(quality.check_bronze(null_timestamp_df, raw_df)) == {
        "null_ingest_timestamp"
    }
    assert "missing_lineage_columns" in failed(quality.check_bronze(raw_df, raw_df))


@pytest.mark.parametrize(
    ("table", "changes", "broken"),
    [
        ("fraud_summary", {"fraud_rate": None}, set()),
        ("fraud_summary", {"fraud_rate": 1.01}, {"fraud_rate_out_of_range"}),
        ("daily_metrics", {"avg_amount": 5.02}, {"inconsistent_avg"}),
        (
            "daily_metrics",
            {"total_amount": -1, "avg_amount": -1},
            {"negative_total_amount"},
        ),
        ("top_accounts", {"total_volume": -1}, {"negative_total_volume"}),
    ],
)
def test_gold_rules(sound_gold, table, changes, broken):
    overrides = {name: lit(value).cast("double") for name, value in changes.items()}
    modified = sound_gold._replace(
        **{table: getattr(sound_gold, table).withColumns(overrides)}
    )
    assert failed(quality.check_gold(modified)) == broken


def test_gold_check_fails_on_empty_tables_and_too_many_top_accounts(sound_gold):
    empty_tables = {
        name: getattr(sound_gold, name).limit(0) for name in gold.DAILY_TABLES
    }
    report = quality.check_gold(sound_gold._replace(**empty_tables), top_n=1)
    assert failed(report) == {
        "daily_metrics_rows",
        "fraud_summary_rows",
        "top_accounts_rows",
    }


def test_reconciliation_detects_each_stale_table(sound_gold, silver):
    stale_tables_by_rule = {
        "transaction_count": {
            "daily_metrics": sound_gold.daily_metrics.where("day_bucket = 0")
        },
        "fraud_count": {
            "fraud_summary": sound_gold.fraud_summary.where("day_bucket = 1")
        },
        "top_accounts": {
            "top_accounts": sound_gold.top_accounts.where("nameorig = 'C2'")
        },
    }
    assert failed(quality.reconcile(sound_gold, silver)) == set()
    for rule, tables in stale_tables_by_rule.items():
        assert failed(quality.reconcile(sound_gold._replace(**tables), silver)) == {
            rule
        }


def test_quality_gates_raise_on_stale_gold(spark, at, silver):
    paths = gold.GoldPaths.under(at("gold"))
    gold.publish_gold(spark, stored(silver.where("step = 1"), at("earlier")), *paths)
    checks.require_matching_totals(spark, at("earlier"), paths)

    current_silver_path = stored(silver, at("current"))
    with pytest.raises(checks.CheckFailed, match=r"\(2, 1\) but Gold has \(1, 1\)"):
        checks.require_matching_totals(spark, current_silver_path, paths)
    report = checks.check_gold(spark, current_silver_path, *paths)
    assert sorted(report.failed) == ["top_accounts", "transaction_count"]
    with pytest.raises(checks.CheckFailed):
        report.require_passed()
