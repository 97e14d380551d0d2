"""Detect senders who make many transactions in quick succession.

Spark's session windows either drop late rows at a watermark or re-emit all sessions in every
batch. Instead, each micro-batch is merged with only the stored sessions it could affect. Those
sessions are retracted by writing their negated totals, and the merged sessions replace them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.measures import sum_amount, total
from tallywatch.functions.periods import seconds_between, time_bucket
from tallywatch.schema import LONG, MONEY_TOTAL, STRING, TIMESTAMP, build_schema
from tallywatch.session import cached
from tallywatch.sources.batch_tables import TotalsTable
from tallywatch.streaming.job import (
    StreamJob,
    deduplicate_transactions,
    build_foreach_batch_job,
)

_SESSION_KEY_SCHEMA = build_schema(
    nameorig=STRING, burst_start=TIMESTAMP, burst_end=TIMESTAMP
)
_SESSIONS_SCHEMA = build_schema(
    _SESSION_KEY_SCHEMA, total_txn=LONG, total_amount=MONEY_TOTAL
)


def build_sender_bursts_job(
    feed: DataFrame, folder: str, gap_seconds: int = 600, min_txn: int = 5
) -> StreamJob:
    """Build a job that maintains ``bursts``: sessions with at least ``min_txn`` transactions.

    Consecutive transactions in a session are at most ``gap_seconds`` apart. A late transaction can
    extend a session or merge two, so the ``runs`` table also stores sessions below the threshold.
    Bursts are reported while they are still open.
    """
    sessions_table = TotalsTable(
        feed.sparkSession,
        f"{folder}/runs",
        _SESSIONS_SCHEMA,
        _SESSION_KEY_SCHEMA.names,
        ["nameorig"],
    )
    bursts_table = TotalsTable(
        feed.sparkSession,
        f"{folder}/bursts",
        _SESSIONS_SCHEMA,
        _SESSION_KEY_SCHEMA.names,
    )
    not_retracted = F.col("total_txn") > 0

    def process_batch(batch_id: int, transactions: DataFrame) -> None:
        affected = _find_adjacent_sessions(
            sessions_table, transactions, gap_seconds
        ).filter(not_retracted)
        merged = _merge_sessions(
            _aggregate_by_time_slot(transactions, gap_seconds).unionByName(affected),
            gap_seconds,
        )
        retractions = affected.withColumns(
            {name: -F.col(name) for name in ("total_txn", "total_amount")}
        )
        with cached(merged.unionByName(retractions)) as deltas:
            # Write sessions last: a replayed batch must see their state from before the batch.
            bursts_table.write(
                batch_id,
                _sum_session_deltas(deltas.filter(F.abs("total_txn") >= min_txn)),
            )
            sessions_table.write(batch_id, _sum_session_deltas(deltas))

    valid = feed.dropna(subset=["nameorig", "occurred_at"])
    deduplicated = deduplicate_transactions(valid, "nameorig", "occurred_at", "amount")
    return build_foreach_batch_job(
        deduplicated,
        process_batch,
        folder,
        lambda: bursts_table.read().filter(not_retracted),
    )


def _find_adjacent_sessions(
    sessions_table: TotalsTable, transactions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored sessions within ``gap_seconds`` of their sender's transaction time range."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    time_ranges = transactions.groupBy("nameorig").agg(
        (F.min("occurred_at") - gap).alias("earliest"),
        (F.max("occurred_at") + gap).alias("latest"),
    )
    return (
        sessions_table.read_keys(time_ranges.select("nameorig"))
        .join(time_ranges, "nameorig")
        .filter(F.col("burst_end") >= F.col("earliest"))
        .filter(F.col("burst_start") <= F.col("latest"))
        .select(*_SESSIONS_SCHEMA.names)
    )


def _aggregate_by_time_slot(transactions: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate to one row per sender and time slot to limit skew from busy senders.

    Slots are ``gap_seconds`` wide, so a sender's transactions in one slot always share a session.
    """
    single_txn_sessions = transactions.select(
        "nameorig", "occurred_at", "occurred_at", F.lit(1), "amount"
    )
    return _aggregate_sessions(
        single_txn_sessions.toDF(*_SESSIONS_SCHEMA.names),
        time_bucket("burst_start", gap_seconds),
    )


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    sender_window = Window.partitionBy("nameorig").orderBy("burst_start", "burst_end")
    latest_end = F.max("burst_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between("latest_end", "burst_start") > gap_seconds
    numbered = sessions.withColumn("latest_end", latest_end).withColumn(
        "run_no", F.count_if(is_new_session).over(sender_window)
    )
    return _aggregate_sessions(numbered, F.col("run_no"))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    bounds = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
    ]
    return (
        sessions.groupBy("nameorig", group_key)
        .agg(*bounds, *_total_aggregations())
        .select(*_SESSIONS_SCHEMA.names)
    )


def _sum_session_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*_SESSION_KEY_SCHEMA.names)
        .agg(*_total_aggregations())
        .filter(F.col("total_txn") != 0)
    )


def _total_aggregations() -> list[Column]:
    return [
        total("total_txn").alias("total_txn"),
        sum_amount("total_amount").alias("total_amount"),
    ]
