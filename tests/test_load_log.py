from tests.shuffles import shuffled_by_writes, transactions
from tests.support import values
from txnlake.operators.accounting import reconcile_row_counts_by_load
from txnlake.operators.cleaning import clean
from txnlake.sources.scratch import Scratch, materialize


def test_load_logging_does_not_shuffle_all_silver_ids(spark, at_any_size):
    silver_df = materialize(clean(transactions(spark, range(5000))))
    load_df = transactions(spark, range(4920, 5020)).union(
        transactions(spark, [1], amount=None)
    )
    with Scratch(spark) as scratch, shuffled_by_writes() as shuffle_metrics:
        log_df = reconcile_row_counts_by_load(silver_df, load_df, scratch)
        assert values(log_df, *log_df.columns[1:]) == [(101, 1, 20, 80, 5020)]
    assert 0 < shuffle_metrics["rows"] < 1000
