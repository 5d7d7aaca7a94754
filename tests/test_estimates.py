"""Test sketch-based estimates against exact counts."""

from collections import defaultdict

import pytest

from tests.support import read_complete_records, read_input_records, records
from txnlake.queries import estimates
from txnlake.queries.workspace import BRONZE, SILVER


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def day_of(row):
    return None if row["step"] is None else int(row["step"] / 24)


def collect_by_key(rows, key_fn, value_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(value_fn(row))
    return groups


def test_active_senders_are_within_five_percent(spark, data_dir):
    senders_by_day = collect_by_key(
        read_input_records(data_dir, SILVER), day_of, lambda row: row["nameorig"]
    )
    actual = records(estimates.approx_active_accounts(spark, data_dir))
    actual_by_day = {row["day_bucket"]: row for row in actual}
    assert actual_by_day.keys() == senders_by_day.keys() - {None}
    for day, row in actual_by_day.items():
        weekly_senders = {
            name
            for window_day in range(day - 6, day + 1)
            for name in senders_by_day.get(window_day, ())
        }
        assert row["transaction_count"] == len(senders_by_day[day])
        assert row["daily_senders"] == pytest.approx(
            len(set(senders_by_day[day])), rel=0.05, abs=2
        )
        assert row["weekly_senders"] == pytest.approx(
            len(weekly_senders), rel=0.05, abs=2
        )


def test_distinct_transactions_are_within_three_percent(spark, data_dir):
    def concat_key_fields(row):
        fields = (row[name] for name in ("nameorig", "namedest", "step", "amount"))
        return "||".join(str(field) for field in fields if field is not None)

    keys_by_file = collect_by_key(
        read_complete_records(data_dir, BRONZE),
        lambda row: row["source_file"],
        concat_key_fields,
    )
    actual = records(estimates.approx_duplicate_rate(spark, data_dir))
    assert sorted(row["source_file"] for row in actual) == sorted(keys_by_file)
    for row in actual:
        file_keys = keys_by_file[row["source_file"]]
        distinct_count = row["distinct_transactions"]
        assert distinct_count <= row["row_count"] == len(file_keys)
        assert distinct_count == pytest.approx(len(set(file_keys)), rel=0.03, abs=2)
        assert row["duplicate_share"] == pytest.approx(
            1 - distinct_count / len(file_keys)
        )


def test_quantiles_are_input_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = collect_by_key(
        read_input_records(data_dir, SILVER),
        lambda r: (day_of(r), r["type"]),
        lambda r: r["amount"],
    )
    actual = records(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        amounts = amounts_by_group[row["day_bucket"], row["type"]]
        assert row["transaction_count"] == len(amounts)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[name] for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )
