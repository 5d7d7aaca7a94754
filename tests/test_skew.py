"""Tests for the operators that distribute hot keys and global sorts across multiple tasks."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import NAN, make_df_from_columns, records, silver_rows, values
from txnlake.operators import running, skew
from txnlake.operators.activity import with_trailing_activity
from txnlake.operators.numbering import POSITION, index_by_content
from txnlake.operators.ranks import with_quantile_ranks
from txnlake.schema import TRANSACTION_ID
from txnlake.sources.scratch import Scratch


def test_hot_key_is_detected_and_salted_evenly(spark):
    df = spark.range(1_500_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    hot_keys = skew.HotKeys.find(df, ["key"])
    [num_salts] = hot_keys.slices.values()
    rows_per_salt = values(
        hot_keys.spread(hot_keys.filter(df), ["id"]).groupBy(skew.SLICE).count(),
        "count",
    )
    assert len(rows_per_salt) == num_salts and sum(rows_per_salt) == 500_000
    assert max(rows_per_salt) <= 1.2 * skew.ROWS_PER_SLICE


def test_salting_balances_borderline_hot_key_across_partitions(spark):
    df = spark.range(300_000).selectExpr("id", "'hot' AS key")
    hot_keys = skew.HotKeys.find(df, ["key"])
    shuffled_df = hot_keys.spread(df, ["id"]).repartition(8, "key", skew.SLICE)
    assert (
        max(values(shuffled_df.groupBy(spark_partition_id()).count(), "count"))
        < 300_000 / 4
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join(spark, at_any_size, how):
    keys = [1] * 20 + [None] * 10 + [2, 3] + [4] * 9
    df = make_df_from_columns(spark, key=keys, transaction_id=list(range(len(keys))))
    lookup_df = make_df_from_columns(
        spark, key=[None, 1, 2, 5], value=["null", "one", "two", "five"]
    )
    joined_df = skew.lookup(df, lookup_df, ["key"], how, table_rows=4)
    assert joined_df.columns == ["key", TRANSACTION_ID, "value"]
    assert values(joined_df, TRANSACTION_ID, "value") == values(
        df.join(lookup_df, "key", how), TRANSACTION_ID, "value"
    )


def test_hot_keys_over_tracking_limit_are_still_joined(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "PARTS_PER_TASK", 1)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 1)
    df = make_df_from_columns(
        spark, key=[1] * 20 + [2] * 10, transaction_id=list(range(30))
    )
    joined_df = skew.lookup(
        df, make_df_from_columns(spark, key=[1, 2], value=[1, 2]), ["key"]
    )
    assert values(joined_df, "value") == [1] * 20 + [2] * 10


def test_salted_join_rejects_mismatched_key_types(spark, as_if_large):
    df = make_df_from_columns(spark, key=[1] * 20, transaction_id=list(range(20)))
    with pytest.raises(TypeError, match="bigint"):
        skew.lookup(df, df.selectExpr("CAST(key AS INT) AS key").limit(1), ["key"])


def test_trailing_activity_counts_history_but_excludes_it_from_output(
    spark, at_any_size
):
    rng = random.Random(1)
    steps = [None, -(2**31), -3, 0, 1, 23, 24, 25, 48, 2**31 - 1]
    generated = [
        {"nameorig": rng.choice("AAAAB"), "step": rng.choice(steps)} for _ in range(90)
    ]
    rows = generated[:60] + [{"nameorig": "C", "step": 5}]
    history = generated[60:]

    def get_expected_count(row):
        if row["step"] is None:
            return None
        window = range(row["step"] - 24, row["step"])
        return sum(
            other["nameorig"] == row["nameorig"] and other["step"] in window
            for other in rows + history
        )

    activity_df = with_trailing_activity(
        silver_rows(spark, *rows),
        {"own": "nameorig"},
        history=silver_rows(spark, *history),
    )
    actual_counts = {
        row[TRANSACTION_ID]: row["own_count"] for row in records(activity_df)
    }
    assert actual_counts == {
        f"t{n}": get_expected_count(row) for n, row in enumerate(rows)
    }


def test_running_totals_match_sequential_scan(spark, at_any_size):
    rng = random.Random(2)
    sort_keys = [
        float("-inf"),
        *sorted(rng.expovariate(1e-4) - 500 for _ in range(97)),
        1e308,
        NAN,
    ]
    weights = [rng.randrange(-5, 9) for _ in sort_keys]
    df = make_df_from_columns(
        spark, n=list(range(100)), order=sort_keys, weight=weights
    ).repartition(4)
    aggregates = {
        "total": running.sum_before("weight"),
        "peak": running.max_before("weight"),
    }
    cumulative_df = running.accumulate(df, 100, col("order"), **aggregates)
    totals = itertools.accumulate(weights, initial=0)
    peaks = [None, *itertools.accumulate(weights, max)]
    assert values(cumulative_df, "n", "total", "peak") == list(
        zip(range(100), totals, peaks)
    )


def test_running_totals_are_correct_at_max_range_count(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 1)
    monkeypatch.setattr(running, "shuffle_partitions", lambda _: 20_000)
    row_count = 2 * 20_000 * running.RANGES_PER_TASK
    df = spark.range(row_count).withColumn("one", lit(1))
    cumulative_df = running.accumulate(
        df, row_count, col("id"), before=running.sum_before("one")
    )
    assert cumulative_df.where("before = id").count() == row_count


def test_quantile_ranks_are_monotonic_and_span_full_range(spark):
    numbers = [None, *[0.0] * 30, *(2.0**n for n in range(68)), NAN]
    df = make_df_from_columns(spark, n=list(range(100)), number=numbers)
    ranked_df = with_quantile_ranks(df, {"rank": col("number")}, 8)
    ranks = [rank for _, rank in values(ranked_df, "n", "rank")]
    assert ranks == sorted(ranks) and (ranks[0], ranks[-1]) == (0, 7)
    assert len(set(ranks)) >= 6


def test_quantile_ranks_distinguish_strings_with_long_common_prefix(spark):
    strings = [
        None,
        "",
        *(f"{'landing/' * 40}{n:02d}" for n in range(96)),
        'Ｍ"\\',
        "😀",
    ]
    df = make_df_from_columns(spark, n=list(range(100)), text=strings)
    ranked_df = with_quantile_ranks(df, {"rank": col("text")}, 8)
    ranks = [rank for _, rank in values(ranked_df, "n", "rank")]
    assert ranks == sorted(ranks) and all(
        11 <= ranks.count(rank) <= 14 for rank in range(8)
    )


def test_duplicate_rows_get_unique_indices(spark, at_any_size):
    strings = ["hot"] * 23 + [None] * 3 + [str(n) for n in range(30)]
    with Scratch(spark) as scratch:
        indexed = index_by_content(
            make_df_from_columns(spark, text=strings).repartition(3), scratch
        )
        assert values(indexed.rows, POSITION) == list(range(indexed.count))
        assert values(indexed.rows, "text") == values(
            make_df_from_columns(spark, text=strings), "text"
        )
