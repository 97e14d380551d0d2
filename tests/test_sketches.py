"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.operators import sketches
from tallywatch.plans import estimates
from tallywatch.schema import RAW_TRANSACTIONS_SCHEMA
from tallywatch.sources.tables import read_history


@pytest.fixture(scope="module")
def many_accounts_dir(spark, tmp_path_factory) -> str:
    """Write synthetic transactions with more distinct values than any sketch can retain."""
    output_dir = tmp_path_factory.mktemp("many_accounts")
    uniform = F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6
    spark.range(150_000, numPartitions=5).select(
        (F.col("id") % 240).cast("int").alias("step"),
        F.lit("PAYMENT").alias("type"),
        F.exp(15 * uniform).alias("amount"),
        F.concat(F.lit("C"), F.pmod(F.hash("id"), F.lit(90_000))).alias("nameorig"),
        F.concat(F.lit("M"), F.floor(F.exp(14 * uniform))).alias("namedest"),
    ).to(RAW_TRANSACTIONS_SCHEMA).write.parquet(
        str(output_dir / "raw_transactions.parquet")
    )
    return str(output_dir)


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch):
    monkeypatch.setattr(sketches, "_PARTITIONS_PER_MERGE", 2)


@pytest.fixture(params=["many_accounts_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(spark, data_dir):
    return read_history(spark, data_dir).toArrow().to_pandas()


def test_daily_and_weekly_active_accounts_are_within_tolerance(spark, data_dir, rows):
    day = (rows.step - 1) // 24 + 1
    actual = estimates.approx_active_accounts(spark, data_dir).collect()
    assert len(actual) == day.nunique()
    for day_no, total_txn, *estimated in actual:
        daily, weekly = rows[day == day_no], rows[day.between(day_no - 6, day_no)]
        exact = [
            pdf[col].nunique()
            for pdf in (daily, weekly)
            for col in ("nameorig", "namedest")
        ]
        assert total_txn == len(daily)
        assert estimated == pytest.approx(exact, rel=0.03)


def test_amount_quantiles_are_within_rank_error(spark, data_dir, rows):
    rows_with_amount = rows.dropna(subset="amount").fillna(
        {"type": "(null)", "isfraud": -1}
    )
    groups = rows_with_amount.groupby(["type", "isfraud"]).amount
    actual = (
        estimates.approx_amount_quantiles(spark, data_dir)
        .fillna("(null)")
        .fillna(-1)
        .collect()
    )
    assert len(actual) == groups.ngroups
    for txn_type, label, total_txn, *quantiles in actual:
        amounts = np.sort(groups.get_group((txn_type, label)))
        assert total_txn == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = 1 + np.flatnonzero(amounts == amount)
            assert np.abs(ranks - probability * total_txn).min() <= 1 + total_txn / 1000


def test_heavy_hitters_include_all_frequent_receivers_and_exclude_rare_ones(
    spark, data_dir, rows
):
    counts = rows.namedest.value_counts()
    actual = estimates.approx_heavy_receivers(spark, data_dir).collect()
    receivers = {row.namedest for row in actual}
    assert set(counts.index[counts >= 0.003 * counts.sum()]) <= receivers
    assert receivers <= set(counts.index[counts >= 0.002 * counts.sum()])
    for receiver, estimated_txn, all_txn in actual:
        assert all_txn == counts.sum()
        assert abs(estimated_txn - counts[receiver]) <= all_txn / 1000
