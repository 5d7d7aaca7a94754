from tests.shuffles import shuffled_by_writes, transactions
from tests.support import april_timestamp, stored, values
from txnlake.operators.cleaning import clean
from txnlake.plans import change_feed, silver
from txnlake.sources.tables import Table


def test_change_feed_does_not_shuffle_unchanged_rows(spark, at, as_if_large):
    silver.merge_transactions(
        Table(spark, at("silver")), clean(transactions(spark, range(5000)))
    )
    bronze_path = stored(
        transactions(spark, range(4920, 5020), ingest_timestamp=april_timestamp(2)),
        at("bronze"),
    )
    with shuffled_by_writes() as shuffle_metrics:
        change_feed.merge_with_feed(spark, bronze_path, at("silver"), at("feed"))
    change_types = values(change_feed.read_feed(spark, at("feed")), "change_type")
    assert (
        change_types == ["insert"] * 20 + ["update_after"] * 80 + ["update_before"] * 80
    )
    assert 0 < shuffle_metrics["rows"] < 2500
