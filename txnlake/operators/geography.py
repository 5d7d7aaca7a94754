"""Fraud metrics by location, based on a user-supplied account directory.

``directory`` has ``account_id``, ``place_id`` and ``from_step``, with multiple entries for an
account that changed location. ``places`` has one row per ``place_id``, with ``place_name`` and
``region_name``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, struct, try_divide

from txnlake.functions import measures
from txnlake.functions.keys import KEY_FIELDS
from txnlake.operators.accounts import SIDES
from txnlake.operators.metrics import fraud_by
from txnlake.operators.skew import IS_ROW, HotKeys, lookup, apply_timeline_window

_PLACE_COLUMNS = ("place_id", "place_name", "region_name")


def current_places(directory: DataFrame) -> DataFrame:
    """Return each account's latest place by ``from_step``, breaking ties by highest ``place_id``."""
    latest = F.max(struct("from_step", "place_id"))
    return directory.groupBy("account_id").agg(latest["place_id"].alias("place_id"))


def fraud_by_place(df: DataFrame, directory: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate fraud by the sender's current place. Unknown places form a single null group.

    Rows are pre-aggregated by sender before joining ``directory``, and by place before joining
    ``places``, so both joins are one-to-one.
    """
    sum_exprs = measures.rollup_sums("transaction_count", "fraud_count")
    place_lookup = places.select(col("place_id").alias("listed_place"), *_PLACE_COLUMNS)
    return (
        fraud_by(df, col("nameorig").alias("account_id"))
        .join(current_places(directory), "account_id", "left")
        .groupBy(col("place_id").alias("listed_place"))
        .agg(*sum_exprs)
        .join(place_lookup, "listed_place", "left")
        .groupBy(*_PLACE_COLUMNS)
        .agg(*sum_exprs)
        .withColumn("fraud_rate", try_divide("fraud_count", "transaction_count"))
    )


def region_changes(directory: DataFrame, places: DataFrame) -> DataFrame:
    """Return the region ``entry`` that takes effect for each account and ``step``.

    Ties are broken by highest ``place_id``. The region is wrapped in a struct so that an entry for
    an unknown place is non-null and still supersedes older entries.
    """
    entries = (
        directory.dropna(subset=["account_id", "from_step"])
        .groupBy("account_id", col("from_step").alias("step"))
        .agg(F.max("place_id").alias("place_id"))
    )
    enriched = lookup(
        entries,
        places,
        ["place_id"],
        table_rows=places.count(),
        spread_by=["account_id", "step"],
    )
    return enriched.select("account_id", "step", struct("region_name").alias("entry"))


def fraud_by_region_pair(
    df: DataFrame, directory: DataFrame, places: DataFrame
) -> DataFrame:
    """Aggregate volume and fraud by origin and destination region as of each transaction's step."""

    def forward_fill_region(window: WindowSpec) -> dict[str, Column]:
        running_window = window.orderBy("step", IS_ROW).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return {
            "region": last("entry", ignorenulls=True).over(running_window)[
                "region_name"
            ]
        }

    changes = region_changes(directory, places)
    enriched = df.select(*KEY_FIELDS, "isfraud", F.hash(*KEY_FIELDS).alias("row_hash"))
    for side, account_col in SIDES.items():
        entries = changes.withColumnRenamed("account_id", account_col)
        hot_keys = HotKeys.find(df, [account_col])
        enriched = apply_timeline_window(
            enriched, entries, hot_keys, forward_fill_region, spread_by=["row_hash"]
        )
        enriched = enriched.withColumnRenamed("region", f"{side}_region")
    return enriched.groupBy("origin_region", "dest_region").agg(
        measures.total_amount(),
        measures.transaction_count(),
        measures.fraud_count(),
        measures.fraud_rate(),
    )
