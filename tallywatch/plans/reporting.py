"""Jobs that publish the four report views and export the four overview reports."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import reports, views
from tallywatch.operators.cleaning import clean
from tallywatch.plans import sql_terms as sql
from tallywatch.schema import RAW_COLUMNS
from tallywatch.sources.folders import resolve_output_folder
from tallywatch.sources.source_table import scan_table
from tallywatch.sources.tables import read_feed, read_history
from tallywatch.sources.warehouse import CLEAN_TABLE, DEFAULT_NAMESPACE, Warehouse

_VIEW_COUNTS_SQL = """count(*) AS total_txn, sum(isfraud)::BIGINT AS fraud_txn,
    mean(isfraud) AS fraud_rate"""
_VIEW_LOSS_SQL = "sum(if(isfraud = 1, amount, 0))::DECIMAL(28, 2) AS fraud_loss"


def fraud_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``vw_fraud_by_day``: transaction and fraud counts, fraud rate and loss per hour."""
    return views.publish_session_view(read_history(spark, data_dir), "vw_fraud_by_day")


FRAUD_BY_STEP_SQL = f"SELECT step, {_VIEW_COUNTS_SQL}, {_VIEW_LOSS_SQL} FROM raw_transactions GROUP BY ALL"


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``vw_fraud_by_type``: transaction and fraud counts, fraud rate and loss per type."""
    return views.publish_session_view(read_history(spark, data_dir), "vw_fraud_by_type")


FRAUD_BY_TYPE_SQL = f"SELECT type, {_VIEW_COUNTS_SQL}, {_VIEW_LOSS_SQL} FROM raw_transactions GROUP BY ALL"


def top_fraud_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``vw_fraud_by_origin``: the 20 senders with the largest fraud loss."""
    return views.publish_session_view(
        read_history(spark, data_dir), "vw_fraud_by_origin"
    )


TOP_FRAUD_SENDERS_SQL = """
SELECT nameorig, sum(amount)::DECIMAL(28, 2) AS fraud_loss
FROM raw_transactions WHERE isfraud = 1
GROUP BY ALL ORDER BY fraud_loss DESC NULLS FIRST, nameorig NULLS LAST LIMIT 20"""


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``vw_user_summary``: transaction counts, amounts and fraud metrics per sender."""
    return views.publish_session_view(read_history(spark, data_dir), "vw_user_summary")


USER_SUMMARY_SQL = f"""
SELECT nameorig, {_VIEW_COUNTS_SQL}, mean(amount) AS avg_amount, sum(amount)::DOUBLE AS total_amount,
       {_VIEW_LOSS_SQL}
FROM raw_transactions GROUP BY ALL"""


def view_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Publish views over the history, reload the table with the feed added, and read the views.

    The views are published once and reflect the reloaded table without being recreated.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), namespace)
    history_df = read_history(spark, data_dir)
    warehouse.replace_table(CLEAN_TABLE, clean(history_df))
    views.publish_views(warehouse)
    feed_df = read_feed(spark, data_dir, RAW_COLUMNS).drop("txn_id")
    warehouse.replace_table(CLEAN_TABLE, clean(history_df.unionByName(feed_df)))
    return views.read_views(warehouse)


VIEW_PUBLISH_SQL = f"""
WITH reloaded AS {sql.HISTORY_AND_FEED}, raw_transactions AS (FROM reloaded)
SELECT 'vw_fraud_by_day' AS view_name, step::VARCHAR AS group_key, total_txn, fraud_txn, fraud_loss
FROM ({FRAUD_BY_STEP_SQL})
UNION ALL
SELECT 'vw_fraud_by_type', type, total_txn, fraud_txn, fraud_loss FROM ({FRAUD_BY_TYPE_SQL})
UNION ALL
SELECT 'vw_fraud_by_origin', nameorig, NULL, NULL, fraud_loss FROM ({TOP_FRAUD_SENDERS_SQL})
UNION ALL
SELECT 'vw_user_summary', nameorig, total_txn, fraud_txn, fraud_loss FROM ({USER_SUMMARY_SQL})"""


def _export_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, report_name: str
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    return reports.export_report(read_history(spark, data_dir), folder, report_name)


def _report_metrics_sql(group_key: str, alias: str) -> str:
    fraud_rate = sql.share("fraud_cases", "total_transactions")
    return f"""(
    SELECT {group_key} AS {alias}, count(isfraud) AS total_transactions,
           coalesce(sum(isfraud), 0)::BIGINT AS fraud_cases, {sql.sum_money()} AS total_amount,
           {sql.FRAUD_LOSS} AS total_fraud_loss_usd,
           round_even({fraud_rate} * 100 * 100, 0) / 100 AS fraud_rate_pct
    FROM raw_transactions WHERE {group_key} IS NOT NULL GROUP BY 1)"""


def report_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``fraud_by_day``: fraud count, rate and loss grouped by step modulo 7."""
    return _export_report(spark, data_dir, output_dir, "fraud_by_day")


REPORT_BY_DAY_SQL = f"""
SELECT step_day, total_transactions, fraud_cases, fraud_rate_pct AS fraud_rate, total_fraud_loss_usd
FROM {_report_metrics_sql(sql.STEP_DAY, "step_day")}"""


def report_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``fraud_by_type``: fraud count, rate and loss per transaction type."""
    return _export_report(spark, data_dir, output_dir, "fraud_by_type")


REPORT_BY_TYPE_SQL = f"""
SELECT type, total_transactions, fraud_cases, fraud_rate_pct AS fraud_rate, total_fraud_loss_usd
FROM {_report_metrics_sql("type", "type")}"""


def report_by_sender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``fraud_by_sender``: total amount and fraud count, loss and rate per sender."""
    return _export_report(spark, data_dir, output_dir, "fraud_by_sender")


REPORT_BY_SENDER_SQL = f"SELECT * FROM {_report_metrics_sql('nameorig', 'nameorig')}"


def report_by_receiver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``fraud_by_receiver``: total amount and fraud count, loss and rate per receiver."""
    return _export_report(spark, data_dir, output_dir, "fraud_by_receiver")


REPORT_BY_RECEIVER_SQL = f"SELECT * FROM {_report_metrics_sql('namedest', 'namedest')}"


def overview_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the clean table, export all four reports from it and return their control totals."""
    folder = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, folder, namespace)
    warehouse.replace_table(CLEAN_TABLE, clean(read_history(spark, data_dir)))
    clean_df = scan_table(spark, warehouse.full_name(CLEAN_TABLE))
    return reports.control_totals(
        reports.export_overview(clean_df, f"{folder}/exports")
    )


OVERVIEW_EXPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report_name}' AS export_name, count(*) AS report_rows,
           coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
           coalesce(sum(fraud_cases), 0)::BIGINT AS fraud_cases,
           {sql.sum_money("total_fraud_loss_usd")} AS total_fraud_loss_usd
    FROM ({report_sql})"""
    for report_name, report_sql in (
        ("fraud_by_day", REPORT_BY_DAY_SQL),
        ("fraud_by_type", REPORT_BY_TYPE_SQL),
        ("fraud_by_sender", REPORT_BY_SENDER_SQL),
        ("fraud_by_receiver", REPORT_BY_RECEIVER_SQL),
    )
)
