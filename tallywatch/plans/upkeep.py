"""Incremental table updates from batches of new transactions and late-arriving label reviews."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.operators.merges import LabelLedger, SenderSummary
from tallywatch.plans import reporting
from tallywatch.plans import sql_terms as sql
from tallywatch.sources.folders import frees_scratch, materialize, resolve_output_folder
from tallywatch.sources.tables import read_history, read_table


@frees_scratch
def user_summary_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the sender summary from the history, then merge the feed in daily batches.

    A rerun with the same ``output_dir`` adds all unprocessed messages, regardless of date, and
    preserves those already merged.
    """
    summary = SenderSummary(
        read_history(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    feed_df = read_table(spark, data_dir, "transaction_feed")
    projected_df = feed_df.select("txn_id", "sent_at", "nameorig", "amount", "isfraud")
    for batch_df in _iter_batches_by_date(projected_df, F.col("sent_at").cast("date")):
        summary.merge(batch_df)
    return summary.read()


USER_SUMMARY_UPSERT_SQL = f"""
WITH merged AS {sql.HISTORY_AND_FEED}, raw_transactions AS (FROM merged)
{reporting.USER_SUMMARY_SQL}"""


@frees_scratch
def label_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the feed's transactions, then merge investigators' label reviews in weekly batches.

    Each batch is compared with the stored rows and only changes are written, so a rerun with the
    same ``output_dir`` may repeat, extend or replace the input.
    """
    ledger = LabelLedger(spark, resolve_output_folder(spark, output_dir))
    feed_df = read_table(spark, data_dir, "transaction_feed")
    ledger.merge_transactions(feed_df)
    reviews_df = read_table(spark, data_dir, "label_reviews")
    week_start = F.trunc(F.col("reviewed_at").cast("date"), "week")
    for batch_df in _iter_batches_by_date(reviews_df, week_start):
        ledger.merge_reviews(batch_df)
    return ledger.read()


LABEL_MERGE_SQL = f"""
SELECT txn_id, step, type, amount, f.isfraud AS first_label,
       coalesce(verdict, f.isfraud) AS isfraud, review_id
FROM {sql.DEDUPLICATED_FEED} f LEFT JOIN {sql.LATEST_REVIEWS} USING (txn_id)"""


def _iter_batches_by_date(df: DataFrame, batch_date: Column) -> Iterator[DataFrame]:
    """Yield one batch per date, oldest first. The input is read only once."""
    staged_df = materialize(df.withColumn("batch_date", batch_date), ["batch_date"])
    for (day,) in sorted(staged_df.select("batch_date").distinct().collect()):
        yield staged_df.filter(F.col("batch_date") == day).select(*df.columns)
