"""Change data capture (CDC) for the inserts and updates that loads apply to Silver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from txnlake.functions.clock import day_bucket
from txnlake.functions.names import columns
from txnlake.operators.cleaning import keep_latest, latest_versions
from txnlake.schema import CHANGE_TYPE, DAY_BUCKET, TRANSACTION_ID, INGEST_TIMESTAMP

CHANGE_TIME = "load_timestamp"

# Values of ``change_type``. An update emits two rows: the pre-image and the post-image.
INSERT = "insert"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"


def versions_per_load(raw_df: DataFrame) -> DataFrame:
    """Clean raw rows and deduplicate them to one per transaction and load."""
    return latest_versions(raw_df, unix_micros(INGEST_TIMESTAMP))


def build_change_feed(existing: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the change feed for upserting ``versions`` into ``existing`` rows in load order.

    A single window covers all loads: each version replaces the previous one, and the first
    replaces the existing row. A transaction has at most one version per load, so window partitions
    stay small.
    """
    history = existing.unionByName(
        versions.withColumn(CHANGE_TIME, col(INGEST_TIMESTAMP)),
        allowMissingColumns=True,
    )
    post_image = struct(columns(history.drop(CHANGE_TIME).columns))
    pre_image = lag(post_image).over(
        Window.partitionBy(TRANSACTION_ID).orderBy(asc_nulls_first(CHANGE_TIME))
    )

    def build_change(change_type: str, image_col: str) -> Column:
        return struct(
            lit(change_type).alias(CHANGE_TYPE), col(image_col).alias("image")
        )

    changes = when(
        col("before").isNull(), array(build_change(INSERT, "after"))
    ).otherwise(
        array(
            build_change(UPDATE_BEFORE, "before"), build_change(UPDATE_AFTER, "after")
        )
    )
    return (
        history.select(
            CHANGE_TIME, pre_image.alias("before"), post_image.alias("after")
        )
        .where(col(CHANGE_TIME).isNotNull())
        .select(CHANGE_TIME, inline(changes))
        .select(CHANGE_TIME, CHANGE_TYPE, "image.*")
    )


def latest_changed_rows(changes: DataFrame) -> DataFrame:
    """Return the latest post-image of each changed transaction."""
    post_images = changes.where(col(CHANGE_TYPE) != UPDATE_BEFORE).drop(
        CHANGE_TIME, CHANGE_TYPE
    )
    return keep_latest(post_images)


def is_insert() -> Column:
    """Match inserts, including rows with a null ``change_type``, such as from a non-CDC source."""
    return coalesce(CHANGE_TYPE, lit(INSERT)) == INSERT


def daily_aggregates_from_changes(changes: DataFrame) -> DataFrame:
    """Compute volume and fraud metrics per day and type from a batch or streaming change feed."""
    sign = when(col(CHANGE_TYPE) == UPDATE_BEFORE, -1).otherwise(1)
    net_count = F.sum(sign)
    net_amount = F.sum(sign * col("amount"))
    labelled_count = F.sum(when(col("isfraud").isNotNull(), sign))
    fraud_count = when(labelled_count > 0, F.sum(sign * col("isfraud")))
    return (
        changes.groupBy(day_bucket().alias(DAY_BUCKET), "type")
        .agg(
            net_count.alias("transaction_count"),
            net_amount.alias("total_amount"),
            try_divide(net_amount, net_count).alias("avg_amount"),
            fraud_count.alias("fraud_count"),
            try_divide(fraud_count, net_count).alias("fraud_rate"),
        )
        .where("transaction_count > 0")
    )
