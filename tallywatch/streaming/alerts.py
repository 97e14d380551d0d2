"""Streaming alerts based on model scores, control rules and transfers followed by cash-outs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.outcomes import is_alert
from tallywatch.functions.periods import SECONDS_PER_HOUR, seconds_between, time_bucket
from tallywatch.models.classifiers import FraudModel
from tallywatch.models.features import SOURCE_COLUMNS, is_complete
from tallywatch.operators.controls import RuleIndex, fraud_receivers
from tallywatch.operators.joins import lookup_join, salted_join
from tallywatch.schema import BOOLEAN, LONG, MONEY, STRING, TIMESTAMP, build_schema
from tallywatch.sources.batch_tables import AppendTable, KeyedTable
from tallywatch.streaming.job import (
    StreamJob,
    build_append_job,
    deduplicate_transactions,
    build_foreach_batch_job,
)

_RULE_ALERTS_SCHEMA = build_schema(
    txn_id=LONG,
    namedest=STRING,
    amount=MONEY,
    rules_hit=LONG,
    first_rule_id=LONG,
    known_receiver=BOOLEAN,
)
_CASHOUT_JOIN_KEYS = ["account", "amount", "slot"]
_MOVEMENTS_SCHEMA = build_schema(
    txn_id=LONG,
    type=STRING,
    occurred_at=TIMESTAMP,
    account=STRING,
    amount=MONEY,
    slot=LONG,
)
_CASHOUT_ALERTS_SCHEMA = build_schema(
    transfer_id=LONG, cashout_id=LONG, account=STRING, amount=MONEY, gap_seconds=LONG
)


def build_model_alerts_job(
    feed_df: DataFrame, model: FraudModel, folder: str
) -> StreamJob:
    """Build a job that scores each transaction once.

    Incomplete transactions are kept, without a score or an alert.
    """
    scored_df = model.score(
        deduplicate_transactions(feed_df, "isfraud", *SOURCE_COLUMNS)
    ).select(
        "txn_id",
        "isfraud",
        is_complete().alias("complete"),
        "score",
        F.coalesce(is_alert(), F.lit(False)).alias("alert"),
    )
    return build_append_job(scored_df, folder, "scores")


def build_rule_alerts_job(
    feed_df: DataFrame, rules_df: DataFrame, history_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that alerts on control rule matches and payments to known fraud receivers."""
    rule_index = RuleIndex(rules_df)
    receivers_df = fraud_receivers(history_df).select(
        "namedest", F.lit(True).alias("is_listed")
    )
    alerts_table = AppendTable(
        feed_df.sparkSession, f"{folder}/alerts", _RULE_ALERTS_SCHEMA
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        joined_df = lookup_join(
            rule_index.with_hits(batch_df), receivers_df, ["namedest"], "left"
        )
        enriched_df = joined_df.withColumns(
            {
                "rules_hit": F.size("rule_ids"),
                "first_rule_id": F.array_min("rule_ids"),
                "known_receiver": F.col("is_listed").isNotNull(),
            }
        )
        alerts_table.write(
            batch_id,
            enriched_df.filter((F.col("rules_hit") > 0) | F.col("known_receiver")),
        )

    deduplicated_df = deduplicate_transactions(feed_df, "type", "amount", "namedest")
    return build_foreach_batch_job(
        deduplicated_df, process_batch, folder, alerts_table.read
    )


def build_transfer_cashout_job(
    feed_df: DataFrame, folder: str, within_hours: int = 3
) -> StreamJob:
    """Build a job that alerts when a transfer's receiver cashes out the same amount.

    The cash-out must occur at most ``within_hours`` hours after the transfer. Both types are kept
    in the ``movements`` state table, so they may arrive in either order. They are bucketed and
    joined by account, amount and time slot, so a batch reads only the buckets that could contain a
    match. The join is salted to spread a skewed slot across multiple tasks.
    """
    spark = feed_df.sparkSession
    window_seconds = within_hours * SECONDS_PER_HOUR
    state_table = KeyedTable(
        spark, f"{folder}/movements", _MOVEMENTS_SCHEMA, _CASHOUT_JOIN_KEYS
    )
    alerts_table = AppendTable(spark, f"{folder}/alerts", _CASHOUT_ALERTS_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        state_df = state_table.read_buckets(_explode_time_slots(batch_df, -1, 0, 1))
        stored_transfer_matches_df = _join_transfers_to_cashouts(
            state_df, batch_df, window_seconds
        )
        new_transfer_matches_df = _join_transfers_to_cashouts(
            batch_df, state_df.unionByName(batch_df), window_seconds
        )
        # Write state last so that a replayed batch cannot emit alerts against its own stored rows.
        alerts_table.write(
            batch_id, stored_transfer_matches_df.unionByName(new_transfer_matches_df)
        )
        state_table.write(batch_id, batch_df)

    account = F.when(F.col("type") == "TRANSFER", F.col("namedest")).when(
        F.col("type") == "CASH_OUT", F.col("nameorig")
    )
    candidates_df = (
        feed_df.withColumns(
            {"account": account, "slot": time_bucket("occurred_at", window_seconds)}
        )
        .dropna(subset=_CASHOUT_JOIN_KEYS)
        .filter(F.col("amount") > 0)
    )
    deduplicated_df = deduplicate_transactions(
        candidates_df, "type", "occurred_at", *_CASHOUT_JOIN_KEYS
    )
    return build_foreach_batch_job(
        deduplicated_df, process_batch, folder, alerts_table.read
    )


def _join_transfers_to_cashouts(
    transfers_df: DataFrame, cashouts_df: DataFrame, window_seconds: int
) -> DataFrame:
    def prepare_join_side(df: DataFrame, txn_type: str, prefix: str) -> DataFrame:
        filtered_df = df.filter(F.col("type") == txn_type).select(
            "txn_id", "occurred_at", *_CASHOUT_JOIN_KEYS
        )
        return filtered_df.toDF(f"{prefix}_id", f"{prefix}_time", *_CASHOUT_JOIN_KEYS)

    # A matching cash-out falls in the transfer's time slot or the next one.
    exploded_transfers_df = _explode_time_slots(
        prepare_join_side(transfers_df, "TRANSFER", "transfer"), 0, 1
    )
    gap_seconds = seconds_between("transfer_time", "cashout_time")
    return (
        salted_join(
            exploded_transfers_df,
            prepare_join_side(cashouts_df, "CASH_OUT", "cashout"),
            _CASHOUT_JOIN_KEYS,
        )
        .filter(gap_seconds.between(0, window_seconds))
        .withColumn("gap_seconds", gap_seconds.cast("long"))
        .select(*_CASHOUT_ALERTS_SCHEMA.names)
    )


def _explode_time_slots(df: DataFrame, *offsets: int) -> DataFrame:
    slots = F.array(*[F.col("slot") + offset for offset in offsets])
    return df.withColumn("slot", F.explode(slots))
