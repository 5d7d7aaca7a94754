import pytest

from tests.shuffles import shuffled_by_writes, transactions
from tests.support import april_timestamp, make_df_from_columns, stored, values
from txnlake.operators import key_filter
from txnlake.operators.cleaning import clean
from txnlake.operators.upsert import MergeKey, drop_matches, find_matches
from txnlake.plans import silver
from txnlake.sources.scratch import CountedDataFrame
from txnlake.sources.tables import Table, read_table
from txnlake.streaming import layers
from txnlake.streaming.feeds import Feed, StreamRun


@pytest.mark.parametrize(
    ("blocks", "nulls_match"), [(1, False), (100, False), (100, True)]
)
def test_matches_are_exact_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, blocks, nulls_match
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", blocks)
    target_keys = [None, 0, 0, 1, *range(1, 900)]
    source_keys = [None, 0, *range(0, 1200, 3)]
    target_df = make_df_from_columns(spark, key=target_keys).selectExpr(
        "int(key) AS key"
    )
    source = CountedDataFrame(
        make_df_from_columns(spark, key=source_keys), len(source_keys)
    )
    merge_key = MergeKey(("key",), nulls_match)
    matchable_keys = set(source_keys if nulls_match else source_keys[1:])
    assert values(find_matches(target_df, source, merge_key), "key") == [
        n for n in target_keys if n in matchable_keys
    ]
    unmatched_keys = [n for n in target_keys if n not in matchable_keys]
    assert values(drop_matches(target_df, source, merge_key), "key") == unmatched_keys


def test_batch_too_large_to_broadcast_does_not_shuffle_existing_rows(
    spark, at, as_if_large
):
    silver.merge_transactions(
        Table(spark, at("silver")), clean(transactions(spark, range(5000)))
    )
    batch_df = transactions(
        spark, range(4920, 5020), isfraud=1, ingest_timestamp=april_timestamp(2)
    )
    source = Feed(stored(batch_df, at("landing")))
    with shuffled_by_writes() as shuffle_metrics:
        layers.upsert_silver(
            spark, source, at("silver"), StreamRun(at("run"))
        ).awaitTermination()
    assert values(read_table(spark, at("silver")), "isfraud") == [0] * 4920 + [1] * 100
    assert 0 < shuffle_metrics["rows"] < 2000
