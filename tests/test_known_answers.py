"""Test reports and alerts on small datasets against hand-calculated results."""

from tests.support import (
    april_timestamp,
    bronze_rows,
    make_df_from_columns,
    silver_rows,
    stored,
    values,
)
from txnlake.operators import geography, lineage, patterns, profiles, scorecard
from txnlake.operators.cleaning import clean
from txnlake.queries.reports import fraud_by_channel
from txnlake.queries.workspace import CHANNEL_LOADS, input_path
from txnlake.schema import TRANSACTION_ID


def make_transfer(sender, receiver, step, amount=100.0, **overrides):
    accounts = {"nameorig": sender, "namedest": receiver}
    return {"type": "TRANSFER", **accounts, "step": step, "amount": amount, **overrides}


def cash_out(sender, step, amount=100.0):
    return make_transfer(sender, "agent", step, amount, type="CASH_OUT")


def collect_all_values(df):
    return values(df, *df.columns)


def test_pass_through_requires_outflow_within_a_day_after_inflow(spark):
    df = silver_rows(
        spark,
        *(
            make_transfer("X", "overnight", 47, isfraud=1),
            cash_out("overnight", 48, 90.0),
        ),
        *(cash_out("left first", 25), make_transfer("X", "left first", 30)),
        *(make_transfer("X", "just in time", 30), cash_out("just in time", 54, 500.0)),
        *(make_transfer("X", "too late", 30), cash_out("too late", 55)),
        *(
            make_transfer("X", "reused", 24),
            make_transfer("X", "reused", 25),
            cash_out("reused", 26),
        ),
        *(
            make_transfer("X", "split", 24),
            make_transfer("X", "split", 40),
            cash_out("split", 24, 30.0),
        ),
        *(cash_out("split", 41, 100.0), cash_out("split", 60, 30.0)),
        *(
            make_transfer("X", "itself", 30),
            make_transfer("itself", "itself", 31, type="CASH_OUT"),
        ),
    )
    assert collect_all_values(patterns.pass_through_days(df)) == [
        ("just in time", 1, 1, 100.0, 100.0, 0),
        ("overnight", 1, 1, 100.0, 90.0, 1),
        ("split", 1, 2, 200.0, 160.0, 0),
    ]


def test_structuring_requires_total_above_threshold_within_24_steps(spark):
    df = silver_rows(
        spark,
        *(make_transfer("within", "Y", step, 150_000.0) for step in (1, 24)),
        *(make_transfer("apart", "Y", step, 150_000.0) for step in (1, 25)),
        *(make_transfer("exactly", "Y", step, 100_000.0) for step in (1, 2)),
        *(
            make_transfer("flagged", "Y", 1, 200_001.0),
            make_transfer("flagged", "Y", 2),
        ),
    )
    assert collect_all_values(patterns.detect_structuring(df)) == [
        ("within", 24, 2, 300_000.0)
    ]


def test_round_trip_requires_return_within_72_steps(spark):
    df = silver_rows(
        spark,
        make_transfer("A", "B", 10),
        *(make_transfer("B", "A", step, 40.0) for step in (15, 82, 83)),
        *(make_transfer("C", "C", 1), make_transfer("B", "C", 11)),
    )
    assert collect_all_values(patterns.round_trips(df)) == [
        ("t0", "A", "B", 100.0, 0, 2, 80.0, 5)
    ]


def test_scorecard_counts_distinct_accounts_and_includes_empty_alert_lists(spark):
    df = silver_rows(
        spark,
        *(
            make_transfer(sender, "Y", 1, 300_000.0, isfraud=int(sender == "A"))
            for sender in "AAB"
        ),
        *({"nameorig": "C", "step": step} for step in (1, 1, 2, 3, 3)),
        {"nameorig": "D", "isfraud": 1},
    )
    assert collect_all_values(
        scorecard.evaluate_alert_lists(df, scorecard.alert_lists(df))
    ) == [
        ("large_transfer", 2, 2, 1, 0.5, 0.5),
        ("pass_through", 0, 2, 0, None, 0.0),
        ("split_transfer", 0, 2, 0, None, 0.0),
        ("velocity", 1, 2, 0, 0.0, 0.0),
    ]


def test_payee_is_new_for_all_payments_in_first_hour_of_account_pair(spark):
    df = silver_rows(
        spark, {"isfraud": 1}, {}, {"step": 2}, {"step": 2, "namedest": "M2"}
    )
    assert collect_all_values(patterns.fraud_by_payee_history(df)) == [
        ("PAYMENT", False, 1, 0, 0.0),
        ("PAYMENT", True, 3, 1, 1 / 3),
    ]


def test_blank_and_padded_counts_recognize_unicode_whitespace(spark):
    strings = ["C1", "C 1", "\u00a0C1", "C1\t", "C1\n", "\u3000", "", None]
    profile_df = profiles.column_profile(make_df_from_columns(spark, name=strings))
    assert values(profile_df, "null_count", "blank_count", "padded_count") == [
        (1, 2, 4)
    ]


def test_review_outcomes_include_unmatched_verdicts(spark):
    def make_labelled_df(labels_by_step, **overrides):
        rows = (
            {"step": step, "isfraud": label, **overrides}
            for step, label in labels_by_step.items()
        )
        return clean(bronze_rows(spark, *rows))

    silver_df = make_labelled_df({1: 1, 2: 0, 3: 1, 4: 0, 5: 0})
    verdicts_df = make_labelled_df(
        {1: 1, 2: 1, 3: 0, 4: None, 6: 1}, ingest_timestamp=april_timestamp(2)
    )
    outcomes_df = lineage.review_outcomes(
        silver_df, verdicts_df.union(make_labelled_df({7: None}, type="DEBIT"))
    )
    assert collect_all_values(outcomes_df) == [
        ("DEBIT", 0, 0, 0, 0, 0, 0, None, 1),
        ("PAYMENT", 5, 4, 1, 1, 1, 1, 24.0, 1),
    ]


def test_fraud_by_channel_uses_latest_record_per_transaction(spark, at):
    web_df = bronze_rows(spark, {}, {"step": 2}, {"step": 3, "isfraud": 1})
    resent_df = bronze_rows(spark, {"ingest_timestamp": april_timestamp(2)})
    loads_df = web_df.selectExpr("*", "'web' AS channel").union(
        resent_df.selectExpr("*", "'ussd'")
    )
    stored(loads_df, input_path(at(""), CHANNEL_LOADS))
    assert collect_all_values(fraud_by_channel(spark, at(""))) == [
        ("ussd", "PAYMENT", 1, 0, 0.0),
        ("web", "PAYMENT", 2, 1, 0.5),
    ]


def test_geography_reports_use_current_or_point_in_time_location(spark):
    places_df = make_df_from_columns(
        spark, place_id=[1, 2], place_name=["Ash", "Elm"], region_name=[*"NS"]
    )
    directory_df = spark.createDataFrame(
        [("A", 1, 0), ("A", 2, 10), ("B", 1, 5), ("C", 9, 0)],
        "account_id string, place_id long, from_step int",
    )
    df = silver_rows(
        spark,
        make_transfer("A", "B", 4, isfraud=1),
        make_transfer("A", "B", 10),
        make_transfer("C", "A", 9),
    )
    assert collect_all_values(
        geography.fraud_by_place(df, directory_df, places_df)
    ) == [
        (None, None, None, 1, 0, 0.0),
        (2, "Elm", "S", 2, 1, 0.5),
    ]
    region_pairs_df = geography.fraud_by_region_pair(df, directory_df, places_df)
    assert values(region_pairs_df, "origin_region", "dest_region", "fraud_count") == [
        (None, "N", 0),
        ("N", None, 1),
        ("S", "N", 0),
    ]


def test_row_is_late_if_earlier_load_reached_its_day(spark):
    second_load = (
        {"step": step, "ingest_timestamp": april_timestamp(2)}
        for step in (1, 2, 50, 72, None)
    )
    assert collect_all_values(
        lineage.late_arrivals(bronze_rows(spark, {"step": 48}, *second_load))
    ) == [
        (april_timestamp(1), 1, 0, None, 0, 0, None),
        (april_timestamp(2), 5, 1, 2, 3, 2, 0),
    ]


def test_amount_is_superseded_only_by_later_load(spark):
    corrected_row = {"amount": 10.0, "ingest_timestamp": april_timestamp(2)}
    df = silver_rows(spark, {}, corrected_row, {"step": 2}, {"step": 2, "amount": 7.0})
    assert values(lineage.superseded_amounts(df), TRANSACTION_ID, "newer_id") == [
        ("t0", "t1")
    ]
