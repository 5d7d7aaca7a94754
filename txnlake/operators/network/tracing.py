"""Trace fraudulent funds through the transfer graph using taint propagation."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, posexplode, struct, when

from txnlake.functions.predicates import (
    has_destination,
    has_step,
    is_fraud,
    is_transfer,
)
from txnlake.operators.skew import HotKeys, lookup
from txnlake.operators.unions import union_by_name
from txnlake.schema import ACCOUNT_ID
from txnlake.sources.scratch import CountedDataFrame, Scratch, materialize


def trace_fraud_funds(rows: DataFrame) -> DataFrame:
    """Return the accounts that fraudulent funds could have reached, tracing forward in time.

    A transfer is tainted if it is fraudulent, or if its sender received a tainted transfer at the
    same or an earlier step.
    """
    transfers = rows.where(
        is_transfer() & (col("amount") > 0) & has_destination() & has_step()
    )
    with Scratch(rows.sparkSession) as scratch:
        edges, edge_count = scratch.store_counted(
            transfers.groupBy(
                col("nameorig").alias(ACCOUNT_ID),
                "namedest",
                "step",
                is_fraud().eqNullSafe(True).alias("fraud"),
            ).agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
        )
        hot_keys = HotKeys.find(edges, [ACCOUNT_ID], edge_count)
        return materialize(
            _with_sender_taint(
                edges, _earliest_taints(edges, hot_keys, scratch), hot_keys, "left"
            )
            .where(col("fraud") | _sent_after_taint())
            .groupBy(col("namedest").alias(ACCOUNT_ID))
            .agg(
                F.min("step").alias("first_step"),
                F.sum("count").alias("tainted_count"),
                F.sum("amount").alias("tainted_amount"),
                bool_or("fraud").alias("received_fraud"),
            )
        )


def _earliest_taints(
    edges: DataFrame, hot_keys: HotKeys, scratch: Scratch
) -> CountedDataFrame:
    """Return each tainted account with the earliest step at which it was tainted, as ``since``.

    Each iteration propagates taint one hop from the frontier (the accounts whose step just changed)
    and along routes that double in length. The single hops make the result exact, while the routes
    traverse a chain of n mule accounts in about log n iterations. Each iteration materializes only
    its frontier, not the full result.
    """
    taints = CountedDataFrame(
        edges.select(ACCOUNT_ID, col("step").alias("since")).limit(0), 0
    )
    arrivals = edges.where("fraud").select("namedest", "step")
    frontiers = []
    routes = _iter_doubling_routes(edges, scratch)
    while (frontier := scratch.store_counted(_improved(taints.rows, arrivals))).count:
        frontiers.append(frontier.rows)
        earliest = (
            union_by_name(frontiers)
            .groupBy(ACCOUNT_ID)
            .agg(F.min("since").alias("since"))
        )
        taints = CountedDataFrame(earliest, taints.count + frontier.count)
        hops = _with_sender_taint(edges, frontier, hot_keys).where(_sent_after_taint())
        shortcuts = _with_sender_taint(next(routes), taints).where(_sent_after_taint())
        arrivals = hops.select("namedest", "step").union(
            shortcuts.select("namedest", "arrival")
        )
    return taints


def _iter_doubling_routes(edges: DataFrame, scratch: Scratch) -> Iterator[DataFrame]:
    """Yield routes of 1, 2, 4, ... transfers, built by pointer jumping.

    A route links funds received by ``account_id`` at ``step`` to ``namedest`` at ``arrival``, with
    at most one route per destination and arrival step. Each transfer in a route follows its
    sender's latest incoming transfer. Routes that cannot be doubled are dropped, so the table
    shrinks quickly.
    """
    routes = scratch.store_counted(_single_hop_routes(edges))
    while True:
        yield routes.rows
        predecessors = routes.rows.select(
            struct(ACCOUNT_ID, "step").alias("start"),
            col("namedest").alias(ACCOUNT_ID),
            col("arrival").alias("step"),
        )
        doubled = lookup(
            routes.rows,
            predecessors,
            [ACCOUNT_ID, "step"],
            "inner",
            table_rows=routes.count,
            spread_by=["namedest", "arrival"],
        )
        routes = scratch.store_counted(
            doubled.select("start.*", "namedest", "arrival").where(
                f"{ACCOUNT_ID} != namedest"
            )
        )


def _single_hop_routes(edges: DataFrame) -> DataFrame:
    """For each account and step, select the incoming transfer whose sender was funded last."""
    transfers = edges.where(f"{ACCOUNT_ID} != namedest")
    endpoints = transfers.select(
        posexplode(array(ACCOUNT_ID, "namedest")).alias("end", ACCOUNT_ID), "step"
    )
    # Pre-aggregate to one row per account and hour so hot accounts do not skew the window.
    receipt_step = F.max(when(col("end") == 1, col("step")))
    latest_receipts = endpoints.groupBy(ACCOUNT_ID, "step").agg(
        F.max(receipt_step)
        .over(Window.partitionBy(ACCOUNT_ID).orderBy("step"))
        .alias("receipt")
    )
    return (
        lookup(
            transfers,
            latest_receipts.dropna(),
            [ACCOUNT_ID, "step"],
            "inner",
            spread_by=["namedest"],
        )
        .groupBy("namedest", col("step").alias("arrival"))
        .agg(F.max(struct(col("receipt").alias("step"), ACCOUNT_ID)).alias("start"))
        .select("start.*", "namedest", "arrival")
    )


def _with_sender_taint(
    edges: DataFrame,
    taints: CountedDataFrame,
    hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    taints_df, count = taints
    spread_by = ["namedest", "step"]
    return lookup(
        edges,
        taints_df,
        [ACCOUNT_ID],
        how,
        table_rows=count,
        hot=hot_keys,
        spread_by=spread_by,
    )


def _sent_after_taint() -> Column:
    return col("step") >= col("since")


def _improved(taints: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return accounts that ``arrivals`` taint for the first time or earlier than recorded."""
    return (
        union_by_name([taints, arrivals.withColumnRenamed("namedest", ACCOUNT_ID)])
        .groupBy(ACCOUNT_ID)
        .agg(F.min("since").alias("known"), F.min("step").alias("since"))
        .where("known IS NULL OR since < known")
        .drop("known")
    )
