import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import april_timestamp, make_df_from_columns, silver_rows, values
from txnlake.operators.upsert import (
    DuplicateKeyError,
    MergeKey,
    newer_rows,
    require_unique,
    upsert,
)
from txnlake.schema import TRANSACTION_ID

BY_KEY = MergeKey(("key",))

keyed_values = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 2))


@settings(
    max_examples=10,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(target=keyed_values, source=keyed_values)
def test_upsert_matches_dict_update_and_is_idempotent(spark, target, source):
    def make_df(entries):
        values_sql = ", ".join(
            f"({key}, {value})" for key, value in {**entries, -1: 0}.items()
        )
        df = spark.sql(
            f"SELECT * FROM VALUES {values_sql.replace('None', 'NULL')} t(key, value)"
        )
        return df.where("key >= 0")

    merged_df = upsert(
        upsert(make_df(target), make_df(source), BY_KEY), make_df(source), BY_KEY
    )
    assert values(merged_df, "key", "value") == sorted({**target, **source}.items())


def test_upsert_keeps_target_only_columns_and_adds_source_only_columns(spark):
    target_df = make_df_from_columns(spark, key=[1, 2], label=[1, 1], balance=[10, 20])
    source_df = make_df_from_columns(
        spark, key=[2, 3], label=[None, 0], channel=["web", "ussd"]
    )
    merged_df = upsert(target_df, source_df, BY_KEY)
    assert merged_df.columns == ["key", "label", "balance", "channel"]
    assert values(merged_df, *merged_df.columns) == [
        (1, 1, 10, None),
        (2, None, 20, "web"),
        (3, 0, None, "ussd"),
    ]


@pytest.mark.parametrize(
    ("nulls_match", "expected"), [(False, [1, 2, 3]), (True, [2, 3])]
)
def test_null_safe_key_matching_is_opt_in(spark, nulls_match, expected):
    target_df = make_df_from_columns(spark, key=[None, 7], value=[1, 3])
    source_df = make_df_from_columns(spark, key=[None, 7], value=[2, 3])
    assert (
        values(upsert(target_df, source_df, MergeKey(("key",), nulls_match)), "value")
        == expected
    )


def test_require_unique_rejects_duplicate_keys(spark):
    require_unique(make_df_from_columns(spark, key=[1, 2, None, None]), BY_KEY)
    with pytest.raises(DuplicateKeyError, match=r"\[2\] 3 times"):
        require_unique(make_df_from_columns(spark, key=[1, 2, 2, 2]), BY_KEY)


def test_newer_rows_excludes_stale_and_unchanged_records(spark):
    existing_df = silver_rows(spark, *[{"ingest_timestamp": april_timestamp(2)}] * 4)
    incoming_df = silver_rows(
        spark,
        {"ingest_timestamp": april_timestamp(1), "isfraud": 1},
        {"ingest_timestamp": april_timestamp(2)},
        {"ingest_timestamp": april_timestamp(2), "isfraud": 1},
        {"ingest_timestamp": april_timestamp(3), "isfraud": None},
        {"ingest_timestamp": april_timestamp(1)},
    )
    assert values(newer_rows(existing_df, incoming_df), TRANSACTION_ID) == [
        "t2",
        "t3",
        "t4",
    ]
