"""Connected components, used to group accounts that are linked by transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from txnlake.functions.predicates import has_destination, is_fraud, is_transfer
from txnlake.operators.skew import HotKeys, lookup
from txnlake.schema import ACCOUNT_ID
from txnlake.sources.scratch import CountedDataFrame, Scratch, materialize


def transfer_components(rows: DataFrame) -> DataFrame:
    """Return each account's component in the transfer graph, with its size and fraud count.

    The component ID is the smallest account ID in the component.
    """
    endpoint_cols = ("nameorig", "namedest")
    with Scratch(rows.sparkSession) as scratch:
        edges = scratch.store_counted(
            rows.where(is_transfer() & has_destination())
            .groupBy(
                least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
            )
            .agg(count_if(is_fraud()).alias("frauds"))
        )
        # Attribute each edge's fraud count to its second endpoint to avoid double counting.
        fraud_counts = (
            edges.rows.select(
                posexplode(array("a", "b")).alias("end", "node"), "frauds"
            )
            .groupBy("node")
            .agg(F.sum(col("frauds") * col("end")).alias("frauds"))
        )
        nodes, node_count = connected_components(edges, scratch)
        members = materialize(nodes.join(fraud_counts, "node"))
    totals = members.groupBy("component").agg(
        count("*").alias("component_size"), F.sum("frauds").alias("fraud_transfers")
    )
    return lookup(
        members, totals, ["component"], table_rows=node_count, spread_by=["node"]
    ).select(
        col("node").alias(ACCOUNT_ID),
        col("component").alias("component_id"),
        "component_size",
        "fraud_transfers",
    )


def connected_components(edges: CountedDataFrame, scratch: Scratch) -> CountedDataFrame:
    """Label each ``node`` with the smallest node ID in its connected ``component``.

    ``edges`` is a materialized edge list with columns ``a`` and ``b``.

    Uses randomized contraction: each node merges into the neighbour with the lowest random
    priority. Each set of priorities shrinks any graph, including long chains, by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Contraction
    repeats until no edges remain, then the per-level mappings are composed in reverse order.
    """
    levels = []
    while edges.count or not levels:
        levels.append(scratch.store_counted(_choose_leaders(edges.rows, len(levels))))
        edges = scratch.store_counted(_contract_edges(edges, levels[-1]))

    roots = levels.pop()
    for leaders in reversed(levels):
        roots = CountedDataFrame(_propagate_roots(leaders, roots), leaders.count)
    node_roots = scratch.store(roots.rows) if levels else roots.rows
    min_nodes = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    labelled = lookup(
        node_roots, min_nodes, ["root"], table_rows=roots.count, spread_by=["node"]
    )
    return CountedDataFrame(
        scratch.store(labelled.select("node", "component")), roots.count
    )


def _choose_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Choose a leader for each node and return it as ``root``.

    Each seed is used for two levels, enough to collapse a star of any size. The first two levels
    use node order instead of random priorities, since callers tend to link a group to its smallest
    member.
    """
    seed = level // 2

    def build_candidate(endpoint: str) -> Column:
        priority = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(priority.alias("priority"), col(endpoint).alias("node"))

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(build_candidate("a"), build_candidate("b")).alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["node"].alias("root"))
    )


def _contract_edges(edges: CountedDataFrame, leaders: CountedDataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabelled = edges.rows
    for side in ("a", "b"):
        relabelled = lookup(
            relabelled,
            leaders.rows.select(
                col("node").alias(side), col("root").alias(f"root_{side}")
            ),
            [side],
            "inner",
            table_rows=leaders.count,
            hot=HotKeys.find(edges.rows, [side], edges.count),
            spread_by=["a", "b"],
        )
    return (
        relabelled.where(col("root_a") != col("root_b"))
        .select(
            least("root_a", "root_b").alias("a"),
            greatest("root_a", "root_b").alias("b"),
        )
        .distinct()
    )


def _propagate_roots(
    nodes: CountedDataFrame, next_level: CountedDataFrame
) -> DataFrame:
    """Resolve each node's ``root`` through ``next_level``, leaving unmatched roots unchanged."""
    parents = next_level.rows.select(col("node").alias("leader"), "root")
    children = nodes.rows.withColumnRenamed("root", "leader")
    joined = lookup(
        children, parents, ["leader"], table_rows=next_level.count, spread_by=["node"]
    )
    return joined.select("node", coalesce("root", "leader").alias("root"))
