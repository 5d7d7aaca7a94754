"""Test the graph algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict
from unittest import mock

import pytest

from tests.support import read_input_records, records, run_queries, silver_rows, values
from txnlake.operators import network
from txnlake.operators.network import tracing
from txnlake.queries.network import money_flow_rank, transfer_components
from txnlake.queries.workspace import SILVER


def make_transfer(sender, receiver, **overrides):
    return {"type": "TRANSFER", "nameorig": sender, "namedest": receiver, **overrides}


def get_transfer_edges(rows):
    return [
        row for row in rows if row["type"] == "TRANSFER" and row["namedest"] is not None
    ]


def brute_force_components(rows):
    components = {}
    for edge in get_transfer_edges(rows):
        endpoints = (edge["nameorig"], edge["namedest"])
        merged = frozenset(endpoints).union(
            *(components.get(account, ()) for account in endpoints)
        )
        components.update(dict.fromkeys(merged, merged))
    fraud_counts = Counter(
        components[edge["nameorig"]]
        for edge in get_transfer_edges(rows)
        if edge["isfraud"] == 1
    )
    return {
        account: (min(members), len(members), fraud_counts[members])
        for account, members in components.items()
    }


def brute_force_ranks(rows, iterations):
    edges = [
        e
        for e in get_transfer_edges(rows)
        if e["amount"] > 0 and e["nameorig"] != e["namedest"]
    ]
    accounts = {edge[column] for edge in edges for column in ("nameorig", "namedest")}
    total_sent = defaultdict(float)
    for edge in edges:
        total_sent[edge["nameorig"]] += edge["amount"]
    ranks = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(iterations):
        dangling_share = sum(
            ranks[account] for account in accounts - total_sent.keys()
        ) / len(accounts)
        contributions = dict.fromkeys(accounts, dangling_share)
        for edge in edges:
            sender = edge["nameorig"]
            contributions[edge["namedest"]] += (
                ranks[sender] * edge["amount"] / total_sent[sender]
            )
        ranks = {
            account: 0.15 / len(accounts) + 0.85 * share
            for account, share in contributions.items()
        }
    return ranks


def index_by_account(rows):
    return {row["account_id"]: tuple(row.values())[1:] for row in rows}


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    futures = run_queries(spark, odd_dir, [transfer_components, money_flow_rank])
    return lambda query: futures[query].result().to_pylist()


@pytest.fixture(scope="module")
def hub_and_chain(spark):
    hub_edges = [
        make_transfer("hub", f"spoke{n}", amount=n + 1.0, isfraud=n % 2)
        for n in range(12)
    ]
    chain_edges = [make_transfer(f"link{n:02d}", f"link{n + 1:02d}") for n in range(12)]
    return silver_rows(
        spark,
        *hub_edges,
        *chain_edges,
        make_transfer("spoke3", "hub"),
        make_transfer("alone", "alone"),
    )


def test_components_match_brute_force(results, odd_dir):
    expected = brute_force_components(read_input_records(odd_dir, SILVER))
    assert index_by_account(results(transfer_components)) == expected


def test_ranks_match_brute_force(results, odd_dir):
    ranks = {row["account_id"]: row["flow_rank"] for row in results(money_flow_rank)}
    assert ranks == pytest.approx(
        brute_force_ranks(read_input_records(odd_dir, SILVER), 20), rel=1e-9
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_components_match_brute_force_with_salted_hubs(hub_and_chain, as_if_large):
    actual = index_by_account(records(network.transfer_components(hub_and_chain)))
    assert actual == brute_force_components(records(hub_and_chain))


def test_ranks_match_brute_force_with_salted_hubs(hub_and_chain, as_if_large):
    ranks = dict(
        values(network.money_flow_rank(hub_and_chain, 3), "account_id", "flow_rank")
    )
    assert ranks == pytest.approx(
        brute_force_ranks(records(hub_and_chain), 3), rel=1e-9
    )


def test_taint_propagates_only_forward_in_time_and_ignores_fraud_free_cycles(spark):
    df = silver_rows(
        spark,
        make_transfer("victim", "A", step=10, isfraud=1),
        make_transfer("A", "too early", step=9),
        make_transfer("A", "B", step=10),
        make_transfer("B", "A", step=11),
        make_transfer("X", "Y", step=1),
        make_transfer("Y", "X", step=1),
    )
    assert index_by_account(records(network.trace_fraud_funds(df))) == {
        "A": (10, 2, 200.0, True),
        "B": (10, 1, 100.0, False),
    }


def test_tracing_long_mule_chain_converges_quickly_and_respects_time_order(
    spark, monkeypatch
):
    steps = [*range(300), *range(100)]
    chain_edges = (
        make_transfer(f"mule{n}", f"mule{n + 1}", step=step, isfraud=int(n == 5))
        for n, step in enumerate(steps)
    )
    payroll_edges = (
        make_transfer("employer", f"mule{n}", step=-1) for n in range(len(steps))
    )
    iteration_spy = mock.Mock(wraps=tracing._improved)
    monkeypatch.setattr(tracing, "_improved", iteration_spy)
    tainted_df = network.trace_fraud_funds(
        silver_rows(spark, *chain_edges, *payroll_edges)
    )
    assert dict(values(tainted_df, "account_id", "first_step")) == {
        f"mule{n + 1}": n for n in range(5, 300)
    }
    assert iteration_spy.call_count <= 12


@pytest.mark.parametrize(
    "algorithm", [network.transfer_components, network.money_flow_rank]
)
def test_result_is_empty_without_transfers(spark, algorithm):
    assert algorithm(silver_rows(spark, {"type": "PAYMENT"})).count() == 0
