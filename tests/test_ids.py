from tests.shuffles import shuffled_by_writes, transactions
from tests.support import silver_rows, stored, values
from txnlake.operators.cleaning import clean
from txnlake.operators.ids import identifying_columns, strip_derivable_ids
from txnlake.operators.layout import cluster_by_day
from txnlake.plans import features
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID


def test_clustering_preserves_derived_external_and_null_ids(spark):
    derived_ids_df = clean(transactions(spark, range(3), amount=-0.0, namedest=None))
    df = derived_ids_df.unionByName(
        silver_rows(
            spark, {}, {TRANSACTION_ID: None}, {TRANSACTION_ID: "", "step": None}
        )
    )
    clustered_df = cluster_by_day(df)
    assert clustered_df.columns == [*df.columns, DAY_BUCKET]
    assert values(clustered_df, *df.columns) == values(df, *df.columns)


def test_rows_remain_distinct_after_stripping_ids(spark):
    stripped_df = strip_derivable_ids(
        clean(transactions(spark, range(50), nameorig="busy"))
    )
    assert values(stripped_df, TRANSACTION_ID) == [None] * 50
    assert (
        stripped_df.select(*identifying_columns(stripped_df)).distinct().count() == 50
    )


def test_feature_refresh_shuffles_fewer_bytes_per_row_than_id_length(spark, at):
    silver_path = stored(clean(transactions(spark, range(20_000))), at("silver"))
    with shuffled_by_writes() as shuffle_metrics:
        features.refresh_features(
            spark, silver_path, at("metrics"), at("fraud"), at("features")
        )
    assert values(spark.read.parquet(at("features")), TRANSACTION_ID) == values(
        spark.read.parquet(silver_path), TRANSACTION_ID
    )
    assert 0 < shuffle_metrics["bytes"] < 64 * shuffle_metrics["rows"]
