"""Tests for fraud rings, money trails and risk propagation on graphs with known results."""

import random

import pytest

from tallywatch.operators import network
from tallywatch.sources.batch_tables import KeyedTable
from tests.builders import make_dataframe, transfer
from tests.comparing import assert_same_rows


def test_long_chain_and_self_transfer_form_separate_rings(spark):
    accounts = [f"C{number:04d}" for number in random.Random(1).sample(range(300), 300)]
    chain = [
        transfer(a, b, isfraud=1) for a, b in zip(accounts, accounts[1:], strict=False)
    ]
    others = [
        transfer("X", "X", isfraud=1, amount=None),
        transfer("X", accounts[0], isfraud=0),
    ]
    assert_same_rows(
        network.fraud_rings(make_dataframe(spark, chain + others)).collect(),
        [(account, "C0000", 300, 299, 2990) for account in accounts]
        + [("X", "X", 1, 1, 0)],
    )


def test_taint_propagates_forward_in_time_and_ignores_fraud_free_cycles(spark):
    rows = [
        transfer("victim", "A", 5, isfraud=1),
        transfer("A", "too early", 4),
        transfer("A", "D", 9),
        transfer("A", "B", 5),
        transfer("B", "C", 5, isfraud=None),
        transfer("C", "D", 6),
        transfer("D", "E", 7),
        transfer("E", "A", 8),
        transfer("X", "Y", 1),
        transfer("Y", "X", 1),
    ]
    assert_same_rows(
        network.money_trail(make_dataframe(spark, rows)).collect(),
        [
            ("A", 5, 2, True),
            ("B", 5, 1, False),
            ("C", 5, 1, False),
            ("D", 6, 2, False),
            ("E", 7, 1, False),
        ],
    )


def test_money_trail_processes_only_the_frontier_on_each_hop(spark, monkeypatch):
    hops = 25
    chain = [
        transfer(f"C{n}", f"C{n + 1}", n, isfraud=int(n == 0)) for n in range(hops)
    ]
    others = [transfer(f"X{n}", f"Y{n}") for n in range(3000)]
    write = KeyedTable.write
    read_buckets = KeyedTable.read_buckets
    write_counts = []
    read_counts = []

    def spy_write(table, batch, df):
        write(table, batch, df)
        write_counts.append(len(table.read_latest().collect()))

    def spy_read_buckets(table, keys):
        df = read_buckets(table, keys)
        read_counts.append(df.count())
        return df

    monkeypatch.setattr(KeyedTable, "write", spy_write)
    monkeypatch.setattr(KeyedTable, "read_buckets", spy_read_buckets)
    trail_df = network.money_trail(
        make_dataframe(spark, chain + others), bucket_bytes=16_000
    )
    assert_same_rows(
        trail_df.collect(), [(f"C{n + 1}", n, 1, n == 0) for n in range(hops)]
    )
    assert (
        write_counts == [len(chain + others), *[1] * hops, 0]
        and max(read_counts) < 1000
    )


def test_risk_propagates_by_amount_and_restarts_at_seed(spark):
    outgoing = [transfer("S", "A", amount=3), transfer("S", "B", amount=1)]
    rows = [transfer("V", "S", isfraud=1), *outgoing]
    risk = network.risk_spread(make_dataframe(spark, rows), iterations=1).select(
        "account", "risk"
    )
    assert dict(risk.collect()) == pytest.approx(
        {"V": 0, "S": 0.15, "A": 0.6375, "B": 0.2125}
    )


def test_risk_is_zero_without_fraud(spark):
    risk = network.risk_spread(make_dataframe(spark, [transfer("A", "B")])).collect()
    assert_same_rows(risk, [("A", False, 0.0), ("B", False, 0.0)])
