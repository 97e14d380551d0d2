"""Incrementally maintained reports that restate earlier results when late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import outcomes
from tallywatch.functions.measures import (
    fraud_loss,
    is_fraud,
    is_legitimate,
    sum_amount,
    ratio,
    total,
)
from tallywatch.functions.periods import day_no, is_late
from tallywatch.operators.merges import (
    LabelLedger,
    changed_rows,
    current_label,
    payment_events,
    review_events,
)
from tallywatch.schema import INTEGER, LONG, MONEY_TOTAL, build_schema
from tallywatch.session import cached
from tallywatch.sources.batch_tables import TotalsTable
from tallywatch.streaming.job import (
    StreamJob,
    deduplicate_transactions,
    build_foreach_batch_job,
    build_upsert_job,
)

_DAILY_LOSS_SCHEMA = build_schema(
    day_no=INTEGER,
    total_txn=LONG,
    fraud_txn=LONG,
    fraud_loss=MONEY_TOTAL,
    relabelled_txn=LONG,
)


def build_hourly_fraud_job(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates fraud metrics and late transaction counts by step and type."""
    with_late_flag = feed.withColumn("is_late", is_late())
    labelled_count = F.count("isfraud")
    fraud_count = F.count_if(is_fraud())
    report = (
        deduplicate_transactions(
            with_late_flag, "step", "type", "amount", "isfraud", "is_late"
        )
        .groupBy("step", "type")
        .agg(
            F.count("*").alias("total_txn"),
            labelled_count.alias("labelled_txn"),
            fraud_count.alias("fraud_txn"),
            ratio(fraud_count, labelled_count).alias("fraud_rate"),
            fraud_loss().alias("fraud_loss"),
            F.count_if("is_late").alias("late_txn"),
        )
    )
    return build_upsert_job(report, ["step", "type"], folder, "fraud_by_step")


def model_monitor(scores: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks daily score counts, failures, alerts, precision and recall per model.

    Input rows are not deduplicated.
    """
    has_valid_score = F.coalesce(outcomes.is_probability(), F.lit(False))
    is_alert = has_valid_score & outcomes.is_alert()
    report = (
        scores.groupBy("model_name", day_no())
        .agg(
            F.count_if(has_valid_score).alias("scored"),
            F.count_if(~has_valid_score).alias("failed"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & is_fraud()).alias("tp"),
            F.count_if(is_alert & is_legitimate()).alias("fp"),
            F.count_if(has_valid_score & ~is_alert & is_fraud()).alias("fn"),
        )
        .select("*", outcomes.precision(), outcomes.recall())
    )
    return build_upsert_job(report, ["model_name", "day_no"], folder, "model_monitor")


def build_restated_loss_job(
    feed: DataFrame, reviews: DataFrame, folder: str
) -> StreamJob:
    """Build a job that restates daily fraud metrics as reviews confirm or overturn labels.

    For each transaction changed by a batch, its previous contribution to the daily totals is
    retracted and its new contribution is added. Days are never recomputed from scratch.
    """
    spark = feed.sparkSession
    ledger = LabelLedger(spark, folder)
    report = TotalsTable(spark, f"{folder}/daily_loss", _DAILY_LOSS_SCHEMA, ["day_no"])

    def process_batch(batch_id: int, events: DataFrame) -> None:
        with cached(changed_rows(ledger.rows_for(events), events)) as changes:
            # Write the report first: a replayed batch detects changes only against the old ledger.
            report.write(batch_id, _compute_daily_deltas(changes))
            ledger.table.write(batch_id, changes)

    events = payment_events(feed).unionByName(review_events(reviews))
    return build_foreach_batch_job(events, process_batch, folder, report.read)


def _compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Compute daily metric deltas (new minus old) for the changed transactions."""
    before = (F.lit(-1), "old_payment", "old_review")
    after = (F.lit(1), "payment", "review")
    sign = F.col("sign")
    has_fraud_label = current_label() == 1
    is_relabelled = ~current_label().eqNullSafe(F.col("payment.isfraud"))
    return (
        changes.select(
            F.stack(F.lit(2), *before, *after).alias("sign", "payment", "review")
        )
        .filter(F.col("payment").isNotNull())
        .withColumn("amount", sign * F.col("payment.amount"))
        .groupBy(day_no("payment.step"))
        .agg(
            total(sign).alias("total_txn"),
            total(F.when(has_fraud_label, sign)).alias("fraud_txn"),
            sum_amount(where=has_fraud_label).alias("fraud_loss"),
            total(F.when(is_relabelled, sign)).alias("relabelled_txn"),
        )
    )
