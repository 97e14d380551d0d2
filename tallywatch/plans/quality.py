"""Data quality checks for the raw table, the live feed and its labels."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import quality
from tallywatch.plans import sql_terms as sql
from tallywatch.schema import RAW_COLUMNS, MAX_STRING_LENGTHS
from tallywatch.sources.tables import read_feed, read_history, read_table


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for null, distinct, negative, padded and empty values."""
    return quality.column_profile(read_history(spark, data_dir))


_NUMERIC_PROFILE_SQL = """count(*) FILTER (v < 0) AS negative_rows,
    NULL::BIGINT AS padded_rows, NULL::BIGINT AS empty_rows, NULL::INT AS max_length"""
_STRING_PROFILE_SQL = """NULL, count(*) FILTER (v LIKE ' %' OR v LIKE '% '), count(*) FILTER (v = ''),
    max(length(v))::INT"""

DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS null_rows,
           count(DISTINCT v) AS distinct_values,
           {_STRING_PROFILE_SQL if name in MAX_STRING_LENGTHS else _NUMERIC_PROFILE_SQL}
    FROM (SELECT {name} AS v FROM raw_transactions)""" for name in RAW_COLUMNS)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and the amount by which they overstate fraud loss."""
    return quality.find_duplicate_rows(read_history(spark, data_dir))


REPEATED_TRANSACTIONS_SQL = f"""
SELECT *, count(*) AS copies,
       ({sql.FRAUD_LOSS} - coalesce(if(isfraud = 1, amount, 0), 0))::DECIMAL(28, 2) AS excess_loss
FROM raw_transactions GROUP BY {sql.RAW_COLUMNS} HAVING copies > 1"""


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile balance changes against transaction amounts, by type and label."""
    return quality.balance_reconciliation(read_history(spark, data_dir))


BALANCE_RECONCILIATION_SQL = """
SELECT type, isfraud, count(*) AS total_txn,
       count(*) FILTER (abs(newbalanceorig::DECIMAL(28, 2) - oldbalanceorg) <> abs(amount))
           AS sender_mismatch,
       count(*) FILTER (abs(newbalancedest::DECIMAL(28, 2) - oldbalancedest) <> abs(amount))
           AS receiver_mismatch,
       count(*) FILTER (oldbalanceorg > 0 AND newbalanceorig = 0) AS emptied,
       count(*) - count(*) FILTER (oldbalanceorg >= 0 AND newbalanceorig >= 0
                                   AND oldbalancedest >= 0 AND newbalancedest >= 0) AS repaired
FROM raw_transactions GROUP BY type, isfraud"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed health metrics: redeliveries, late arrivals and missing values."""
    return quality.feed_health(read_table(spark, data_dir, "transaction_feed"))


FEED_HEALTH_SQL = """
SELECT sent_at::DATE AS sent_on, count(DISTINCT txn_id) AS total_txn,
       count(*) - total_txn AS redeliveries,
       count(DISTINCT txn_id) FILTER (sent_at > occurred_at + INTERVAL 1 HOUR) AS late_txn,
       count(DISTINCT txn_id) FILTER (sent_at < occurred_at) AS early_txn,
       count(DISTINCT txn_id) FILTER (occurred_at IS NULL) AS untimed_txn,
       count(DISTINCT txn_id) FILTER (isfraud IS NULL) AS unlabelled_txn
FROM transaction_feed GROUP BY 1"""


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from transaction to final label, to decide when data is ready to train on."""
    feed_df = read_feed(spark, data_dir, ["occurred_at", "isfraud"])
    return quality.label_maturity(feed_df, read_table(spark, data_dir, "label_reviews"))


LABEL_MATURITY_SQL = f"""
SELECT *, {sql.share("sum(relabelled_txn) OVER (ORDER BY days)", "sum(relabelled_txn) OVER ()")}
              AS relabelled_share
FROM (SELECT (reviewed_at::DATE - occurred_at::DATE)::INT AS days, count(*) AS decided_txn,
             count(*) FILTER (verdict IS DISTINCT FROM isfraud) AS relabelled_txn
      FROM {sql.DEDUPLICATED_FEED} JOIN {sql.LATEST_REVIEWS} USING (txn_id)
      WHERE occurred_at IS NOT NULL GROUP BY 1)"""
