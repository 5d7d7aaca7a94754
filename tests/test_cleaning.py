import hashlib

import pytest

from tests.support import (
    NAN,
    april_timestamp,
    bronze_rows,
    make_df_from_columns,
    raw_rows,
    records,
    values,
)
from txnlake.functions.clock import day_bucket, hour_of_day, window_starts
from txnlake.operators import cleaning
from txnlake.schema import TRANSACTION_ID, RAW_COLUMNS, RAW_SCHEMA


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_id_is_hash_of_concatenated_key_fields(spark):
    overrides_by_key = {
        "C1||M1||1||100.0": {},
        "C1||M1||1||1.0E7": {"amount": 10_000_000.0},
        "C1||M1||1||5.0E-4": {"amount": 0.0005},
        "C1||M1||1||-12.34": {"amount": -12.34},
        "C1||1||100.0": {"namedest": None},
        " c1||||-3||100.0": {"nameorig": " c1", "namedest": "", "step": -3},
    }
    cleaned_df = cleaning.clean(raw_rows(spark, *overrides_by_key.values()))
    assert values(cleaned_df, TRANSACTION_ID) == sorted(map(sha256, overrides_by_key))


def test_only_rows_without_sender_type_or_amount_are_dropped(spark):
    invalid_rows = [
        {"nameorig": None},
        {"type": None},
        {"amount": None},
        {"amount": NAN},
    ]
    valid_rows = [
        {"nameorig": ""},
        {"namedest": None},
        {"step": None},
        {"amount": -1.0},
        {"type": "?"},
    ]
    assert cleaning.clean(raw_rows(spark, *invalid_rows)).count() == 0
    assert cleaning.clean(raw_rows(spark, *valid_rows)).count() == len(valid_rows)


def test_casts_strings_and_counts_failures_without_raising(spark):
    # Synthetic numeric strings, some deliberately malformed.
    raw_df = make_df_from_columns(
        spark,
        step=["007", "7.9", " -7 ", "1e3", "3000000000", None],
        amount=["+45.10", ".5", "2.5e3", "1,250.00", "1d", ""],
    )
    typed_df = cleaning.cast_and_count_failures(raw_df)
    assert [tuple(row.values()) for row in records(typed_df)] == [
        (7, 45.1, 0),
        (7, 0.5, 0),
        (-7, 2500.0, 0),
        (None, None, 2),
        (None, None, 2),
        (None, None, 1),
    ]


def test_drops_rows_with_unparseable_amount(spark):
    raw_df = raw_rows(spark, {}).selectExpr("* EXCEPT (amount)", "'n/a' AS amount")
    assert cleaning.clean(raw_df).count() == 0


def test_wider_types_and_mixed_case_columns_produce_same_id(spark):
    raw_df = make_df_from_columns(
        spark,
        nameOrig=["C1"],
        nameDest=["M1"],
        step=[1],
        amount=[100],
        type=["PAYMENT"],
    )
    cleaned_df = cleaning.clean(raw_df)
    assert values(cleaned_df, TRANSACTION_ID) == [sha256("C1||M1||1||100.0")]
    assert dict(cleaned_df.dtypes) == {
        TRANSACTION_ID: "string",
        **{
            name: RAW_SCHEMA[name].dataType.simpleString()
            for name in cleaned_df.columns[1:]
        },
    }


@pytest.mark.parametrize(
    "deduplicate",
    [cleaning.latest_versions, lambda df: cleaning.keep_latest(cleaning.clean(df))],
    ids=["by_key_text", "by_id"],
)
def test_dedup_keeps_latest_record_and_breaks_ties_by_greatest_row(spark, deduplicate):
    bronze_df = bronze_rows(
        spark,
        {"nameorig": "later", "type": "TRANSFER"},
        {"nameorig": "later", "type": "DEBIT", "ingest_timestamp": april_timestamp(2)},
        {"nameorig": "null", "oldbalanceorg": None},
        {"nameorig": "null", "oldbalanceorg": -1.0},
        {
            "nameorig": "nan",
            "oldbalanceorg": float("inf"),
            "type": "CASH_IN",
            "isfraud": 1,
        },
        {"nameorig": "nan", "oldbalanceorg": NAN, "type": "CASH_IN"},
    )
    deduped_df = deduplicate(bronze_df.union(bronze_df).repartition(3))
    assert deduped_df.columns == [TRANSACTION_ID, *bronze_df.columns]
    assert values(deduped_df, "nameorig", "type", "isfraud") == [
        ("later", "DEBIT", 0),
        ("nan", "CASH_IN", 0),
        ("null", "PAYMENT", 0),
    ]
    assert values(deduped_df.where("nameorig = 'null'"), "oldbalanceorg") == [-1.0]


def test_corrected_amount_is_a_distinct_transaction(spark):
    assert (
        cleaning.latest_versions(bronze_rows(spark, {}, {"amount": 100.5})).count() == 2
    )


def test_adds_only_lineage_columns(spark):
    result_df = cleaning.add_lineage_columns(
        raw_rows(spark, {}, {}), "landing/x", april_timestamp(3)
    )
    assert result_df.columns == [*RAW_COLUMNS, "ingest_timestamp", "source_file"]
    assert (
        values(result_df, "ingest_timestamp", "source_file")
        == [(april_timestamp(3), "landing/x")] * 2
    )


def test_days_truncate_toward_zero_and_hours_wrap_around(spark):
    steps_df = raw_rows(spark, *({"step": step} for step in (None, -24, -1, 23, 24)))
    assert values(steps_df, "step", day_bucket(), hour_of_day()) == [
        (None, None, None),
        (-24, -1, 0),
        (-1, 0, 23),
        (23, 0, 23),
        (24, 1, 0),
    ]


def test_windows_start_at_multiples_of_the_slide(spark):
    steps_df = raw_rows(spark, {"step": -1}, {"step": 6})
    assert values(steps_df, window_starts(12, 6)) == [[-6, -12], [6, 0]]
    with pytest.raises(ValueError, match="multiple"):
        window_starts(10, 6)
