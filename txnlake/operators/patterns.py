"""Rule-based detection of fraud and money laundering patterns in transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_add,
    try_divide,
    when,
)

from txnlake.functions import measures
from txnlake.functions.clock import HOURS_PER_DAY, day_bucket, step_as_long
from txnlake.functions.predicates import (
    LARGE_TRANSFER_AMOUNT,
    has_destination,
    has_step,
    is_cash_out,
    is_fraud,
    is_transfer,
)
from txnlake.operators.activity import HOUR_AMOUNT, HOUR_COUNT, hourly_activity
from txnlake.operators.skew import IS_ROW, HotKeys, apply_timeline_window
from txnlake.schema import ACCOUNT_ID, DAY_BUCKET, TRANSACTION_ID

# By default a burst is five transactions within three hours.
BURST_HOURS = 3
BURST_COUNT = 5


def transfers_followed_by_cash_out(
    df: DataFrame, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return transfers whose receiver cashes out in the same hour or up to ``hours`` later."""
    transfers = df.where(is_transfer() & has_destination() & has_step())
    cash_outs = df.where(is_cash_out()).withColumn("namedest", col("nameorig"))
    return _followed_by(transfers, cash_outs, ["namedest"], hours, "cash_out").select(
        TRANSACTION_ID,
        "amount",
        "isfraud",
        "cash_out_count",
        "cash_out_amount",
        "steps_to_first",
    )


def round_trips(df: DataFrame, hours: int = 3 * HOURS_PER_DAY) -> DataFrame:
    """Return transfers whose receiver sends money back in the same hour or up to ``hours`` later.

    Round-tripping inflates both accounts' volume and obscures the source of funds.
    """
    join_keys = ["nameorig", "namedest"]
    transfers = df.where(
        is_transfer() & (col("nameorig") != col("namedest")) & has_step()
    )
    reverse_transfers = transfers.withColumns(
        {"nameorig": col("namedest"), "namedest": col("nameorig")}
    )
    return _followed_by(
        transfers, reverse_transfers, join_keys, hours, "return"
    ).select(
        TRANSACTION_ID,
        *join_keys,
        "amount",
        "isfraud",
        "return_count",
        "return_amount",
        "steps_to_first",
    )


def _followed_by(
    df: DataFrame, events: DataFrame, on: Sequence[str], hours: int, prefix: str
) -> DataFrame:
    """Return rows followed within ``hours`` by events with the same key.

    Adds the event count, the total event amount and the number of steps to the first event.
    """

    def build_lookahead_columns(window: WindowSpec) -> dict[str, Column]:
        lookahead_window = window.orderBy(step_as_long()).rangeBetween(0, hours)
        first_step = F.min(when(~col(IS_ROW), col("step"))).over(lookahead_window)
        return {
            f"{prefix}_count": F.sum(HOUR_COUNT).over(lookahead_window),
            f"{prefix}_amount": F.sum(HOUR_AMOUNT).over(lookahead_window),
            "steps_to_first": first_step - col("step"),
        }

    enriched_df = apply_timeline_window(
        df, hourly_activity(events, *on), HotKeys.find(df, on), build_lookahead_columns
    )
    return enriched_df.where(col(f"{prefix}_count").isNotNull())


def detect_structuring(
    df: DataFrame, threshold: float = LARGE_TRANSFER_AMOUNT, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return each sender and step where unflagged transfers add up to more than ``threshold``.

    Amounts are summed over a trailing window of ``hours``. The large-transfer rule evaluates one
    row at a time, so it misses a large amount split into smaller transfers.
    """
    small_transfers = df.where(
        is_transfer() & (col("amount") > 0) & (col("amount") <= threshold)
    )
    trailing_window = (
        Window.partitionBy("nameorig")
        .orderBy(step_as_long())
        .rangeBetween(1 - hours, 0)
    )
    return (
        hourly_activity(small_transfers, "nameorig")
        .select(
            "nameorig",
            "step",
            F.sum(HOUR_COUNT).over(trailing_window).alias("window_count"),
            F.sum(HOUR_AMOUNT).over(trailing_window).alias("window_amount"),
        )
        .where(col("window_amount") > threshold)
    )


def detect_bursts(
    df: DataFrame, hours: int = BURST_HOURS, min_count: int = BURST_COUNT
) -> DataFrame:
    """Return each sender and step with at least ``min_count`` transactions in the last ``hours``.

    Only steps in which the sender made a transaction are returned. Each row is exploded into every
    sliding window that contains it, so this also works on streaming DataFrames.
    """
    if hours < 1:
        raise ValueError(f"A window must span at least one hour, not {hours}")
    return (
        df.dropna(subset=["nameorig", "step"])
        .withColumn("age", explode(sequence(lit(0), lit(hours - 1))))
        .groupBy("nameorig", try_add("step", "age").alias("step"))
        .agg(
            count("*").alias("window_count"),
            F.sum("amount").alias("window_amount"),
            F.min("age").alias("least_age"),
        )
        .where((col("least_age") == 0) & (col("window_count") >= min_count))
        .drop("least_age")
    )


def pass_through_days(
    df: DataFrame, min_share: float = 0.8, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return each account and day where at least ``min_share`` of incoming funds was forwarded.

    Funds received by transfer count as forwarded if they leave by transfer or cash-out in the same
    hour or up to ``hours`` later. Amounts may be split, but are never matched twice within a day.
    Self-transactions are ignored. An account that forwards nearly everything is likely a mule.
    """
    transactions = df.where(
        (is_transfer() | is_cash_out()) & (col("amount") > 0) & has_step()
    )
    endpoints = array("nameorig", when(is_transfer(), col("namedest")))
    hourly_totals = (
        transactions.where(~col("namedest").eqNullSafe(col("nameorig")))
        .select(
            "step", "amount", "isfraud", posexplode(endpoints).alias("end", ACCOUNT_ID)
        )
        .where(col(ACCOUNT_ID).isNotNull())
        .groupBy(
            ACCOUNT_ID,
            step_as_long().alias("step"),
            (col("end") == 1).alias("incoming"),
        )
        .agg(
            count("*").alias("count"),
            F.sum("amount").alias("amount"),
            count_if(is_fraud()).alias("frauds"),
        )
    )
    is_incoming = col("incoming")
    hourly_entry = struct("step", "amount")
    # An outflow may match funds received on an earlier day. The collected arrays hold hourly
    # totals, so they stay small.
    first_day = day_bucket(col("step") - when(is_incoming, 0).otherwise(hours))
    inflows = sort_array(collect_list(when(is_incoming, hourly_entry)))
    outflows = sort_array(collect_list(when(~is_incoming, hourly_entry)))
    return (
        hourly_totals.withColumn(DAY_BUCKET, explode(sequence(first_day, day_bucket())))
        .groupBy(ACCOUNT_ID, DAY_BUCKET)
        .agg(
            measures.sum_if(is_incoming, "count").alias("received_count"),
            measures.sum_if(is_incoming, "amount").alias("received_amount"),
            _matched_amount(inflows, outflows, hours).alias("moved_on_amount"),
            measures.sum_if(is_incoming, "frauds").alias("received_frauds"),
        )
        .where(col("received_count") > 0)
        .where(col("moved_on_amount") >= min_share * col("received_amount"))
    )


def _matched_amount(inflows: Column, outflows: Column, hours: int) -> Column:
    """Return the maximum inflow amount that can be matched to outflows, using FIFO matching."""

    def cumulative_outflow(step: Column) -> Column:
        outflows_to_date = F.filter(outflows, lambda outflow: outflow["step"] <= step)
        return aggregate(
            outflows_to_date["amount"], lit(0.0), lambda acc, amount: acc + amount
        )

    def match_inflow(acc: Column, inflow: Column) -> Column:
        spent = greatest(acc["spent"], cumulative_outflow(inflow["step"] - 1))
        matched = least(
            inflow["amount"], cumulative_outflow(inflow["step"] + hours) - spent
        )
        return struct(
            (spent + matched).alias("spent"),
            (acc["matched"] + matched).alias("matched"),
        )

    initial_state = struct(lit(0.0).alias("spent"), lit(0.0).alias("matched"))
    return aggregate(inflows, initial_state, match_inflow)["matched"]


def fraud_by_payee_history(df: DataFrame) -> DataFrame:
    """Compute fraud rates by transaction type for new and existing payees.

    A payee is new during the first hour in which the sender pays them. Rows are pre-aggregated by
    account pair, hour and type, so high-volume pairs do not skew the window.
    """
    pair_cols = ("nameorig", "namedest")
    first_step = F.min("step").over(Window.partitionBy(*pair_cols))
    return (
        df.where(has_destination() & has_step())
        .groupBy(*pair_cols, "step", "type")
        .agg(measures.transaction_count(), measures.fraud_count())
        .withColumn("new_payee", col("step") == first_step)
        .groupBy("type", "new_payee")
        .agg(*measures.rollup_sums("transaction_count", "fraud_count"))
        .withColumn("fraud_rate", try_divide("fraud_count", "transaction_count"))
    )
