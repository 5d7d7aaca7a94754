"""Per-account totals and rankings, and transactions of the top accounts by volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
)

from txnlake.functions import measures
from txnlake.functions.clock import day_bucket
from txnlake.functions.names import columns
from txnlake.operators.skew import HotKeys, fits_broadcast, lookup
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID
from txnlake.sources.scratch import Scratch

TOP_ACCOUNTS = 100

# Maps each side of a transaction to its account column.
SIDES = {"origin": "nameorig", "dest": "namedest"}


def account_totals(df: DataFrame, account_col: str = "nameorig") -> DataFrame:
    """Return the total amount and transaction count for each non-null ``account_col`` value."""
    return (
        df.where(col(account_col).isNotNull())
        .groupBy(account_col)
        .agg(measures.total_volume(), measures.transaction_count())
    )


def top_accounts(
    df: DataFrame, top_n: int = TOP_ACCOUNTS, account_col: str = "nameorig"
) -> DataFrame:
    """Return the ``top_n`` accounts by volume, breaking ties by name.

    Each task keeps only its local top N.
    """
    return largest(account_totals(df, account_col), top_n, account_col)


def largest(totals: DataFrame, top_n: int, account_col: str = "nameorig") -> DataFrame:
    return totals.orderBy(desc("total_volume"), account_col).limit(top_n)


def with_volume_rank(
    totals: DataFrame, account_col: str, *group_cols: str
) -> DataFrame:
    """Add a 1-based volume rank within each group. Use only to rank or build a top-N list."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_volume"), account_col
    )
    rank = row_number().over(rank_window).alias("volume_rank")
    return totals.select(
        *group_cols, account_col, rank, "total_volume", "transaction_count"
    )


def top_accounts_by_side(df: DataFrame, top_n: int = TOP_ACCOUNTS) -> DataFrame:
    """Return the top senders and top receivers by volume, each ranked from 1."""
    senders, receivers = (
        top_accounts(df, top_n, account_col)
        .withColumnRenamed(account_col, "account_id")
        .withColumn("side", lit(side))
        for side, account_col in SIDES.items()
    )
    return with_volume_rank(senders.union(receivers), "account_id", "side")


def daily_top_senders(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top senders by volume for each day and type.

    Spark applies the rank limit in every task before the window's shuffle, so even a high-volume
    day shuffles only ``top_n`` rows per task for the final ranking.
    """
    totals = df.groupBy(day_bucket().alias(DAY_BUCKET), "type", "nameorig").agg(
        measures.total_volume(), measures.transaction_count()
    )
    return with_volume_rank(totals, "nameorig", DAY_BUCKET, "type").where(
        col("volume_rank") <= top_n
    )


def account_volume(df: DataFrame) -> DataFrame:
    """Return the sent and received totals for each account.

    Rows are pre-aggregated by sender-receiver pair, which also gives the distinct destination
    count without collecting an account's destinations in a single task.
    """
    pair_totals = df.groupBy("nameorig", "namedest").agg(
        count("*").alias("count"),
        F.sum("amount").alias("volume"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    exploded = pair_totals.select(
        "*", posexplode(array(*SIDES.values())).alias("end", "account_id")
    )
    is_sender = col("end") == 0
    return (
        exploded.where(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            measures.sum_if(is_sender, "count").alias("sent_count"),
            measures.sum_if(is_sender, "volume").alias("sent_volume"),
            measures.sum_if(~is_sender, "count").alias("received_count"),
            measures.sum_if(~is_sender, "volume").alias("received_volume"),
            count_if(is_sender & col("namedest").isNotNull()).alias(
                "distinct_destinations"
            ),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
    )


def sent_by_top_accounts(
    df: DataFrame, top_df: DataFrame, top_row_count: int | None
) -> DataFrame:
    """Return the rows whose sender is in ``top_df``, adding that account as ``top_nameorig``.

    ``top_row_count`` is the row count of ``top_df``. A small table is broadcast, so ``df`` is not
    shuffled. A large table is joined with hot senders salted, and None forces a sort-merge join.
    """
    top_senders = top_df.select("nameorig", col("nameorig").alias("top_nameorig"))
    if top_row_count is None:
        top_senders = top_senders.hint("merge")
    matches = lookup(df, top_senders, ["nameorig"], "inner", table_rows=top_row_count)
    return matches.select(*columns(df.columns), "top_nameorig")


def flag_top_account_activity(df: DataFrame, top_n: int = TOP_ACCOUNTS) -> DataFrame:
    """Flag whether each row's sender and receiver are top senders, and add the sender's totals."""
    flagged = df.select(TRANSACTION_ID, *SIDES.values())
    totals, account_count = Scratch(df.sparkSession).store_counted(account_totals(df))
    top_senders = largest(totals, top_n)
    for side, account_col in SIDES.items():
        flags = top_senders.select(
            col("nameorig").alias(account_col), lit(True).alias(f"{side}_listed")
        )
        flagged = lookup(flagged, flags, [account_col], table_rows=top_n)
    hot_keys = None if fits_broadcast(account_count) else HotKeys.find(df, ["nameorig"])
    return lookup(
        flagged, totals, ["nameorig"], table_rows=account_count, hot=hot_keys
    ).select(
        TRANSACTION_ID,
        *(col(f"{side}_listed").isNotNull().alias(f"{side}_is_top") for side in SIDES),
        col("total_volume").alias("origin_volume"),
        col("transaction_count").alias("origin_count"),
    )
