"""Rank accounts by incoming money flow using weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from txnlake.functions.measures import zero_if_null
from txnlake.functions.predicates import is_transfer
from txnlake.operators.skew import SLICE, HotKeys
from txnlake.schema import ACCOUNT_ID
from txnlake.sources.scratch import Scratch, materialize

DAMPING = 0.85
RANK_ITERATIONS = 20


def money_flow_rank(
    rows: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank over the transfer graph, weighted by amount.

    Dangling nodes (accounts with no outgoing transfers) distribute their rank uniformly.

    An account's rank is ``base_rank + damping * inflow``, where ``base_rank`` is the same for all
    accounts. The dangling mass is 1 minus the total inflow, so each iteration materializes only the
    accounts that have an inflow and derives the next ``base_rank`` from their sum.
    """
    valid_amount = (col("amount") > 0) & (col("amount") < float("inf"))
    transfers = rows.where(
        is_transfer() & valid_amount & (col("namedest") != col("nameorig"))
    )
    with Scratch(rows.sparkSession) as scratch:
        volumes, edge_count = scratch.store_counted(
            transfers.groupBy(col("nameorig").alias(ACCOUNT_ID), "namedest").agg(
                F.sum("amount").alias("amount")
            )
        )
        accounts, account_count = scratch.store_counted(
            volumes.select(
                explode(array(ACCOUNT_ID, "namedest")).alias(ACCOUNT_ID)
            ).distinct()
        )
        hot_keys = HotKeys.find(volumes, [ACCOUNT_ID], edge_count)
        edges = _edge_weights(volumes, hot_keys).persist()
        inflows = accounts.withColumn("inflow", lit(0.0)).limit(0)
        rank = lit(1 / max(account_count, 1))
        try:
            for _ in range(iterations if account_count else 0):
                inflows, metrics = scratch.store_measured(
                    edges.join(hot_keys.copy(inflows), [ACCOUNT_ID, SLICE], "left")
                    .groupBy(col("namedest").alias(ACCOUNT_ID))
                    .agg(F.sum(rank * col("share")).alias("inflow")),
                    F.sum("inflow").alias("passed"),
                )
                base_rank = (1 - damping * metrics["passed"]) / account_count
                rank = base_rank + damping * zero_if_null("inflow")
        finally:
            edges.unpersist()
        ranked = accounts.join(inflows, ACCOUNT_ID, "left")
        return materialize(ranked.select(ACCOUNT_ID, rank.alias("flow_rank")))


def _edge_weights(volumes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute each edge's ``share`` of its sender's total outgoing amount.

    The result is partitioned and sorted by the salted join key so iterations do not reshuffle it.
    """
    sender_totals = volumes.groupBy(ACCOUNT_ID).agg(F.sum("amount").alias("sent"))
    return (
        hot_keys.spread(volumes, ["namedest"])
        .join(hot_keys.copy(sender_totals), [ACCOUNT_ID, SLICE])
        .select(
            ACCOUNT_ID, SLICE, "namedest", (col("amount") / col("sent")).alias("share")
        )
        .repartition(ACCOUNT_ID, SLICE)
        .sortWithinPartitions(ACCOUNT_ID, SLICE)
    )
