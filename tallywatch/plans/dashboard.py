"""Jobs for the dashboard's KPI cards, trend lines, rankings and drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import dashboard
from tallywatch.operators.cleaning import clean
from tallywatch.operators.publishing import publish_files
from tallywatch.plans import reporting
from tallywatch.plans import sql_terms as sql
from tallywatch.sources.folders import resolve_output_folder
from tallywatch.sources.source_table import scan_table
from tallywatch.sources.tables import read_history, read_table
from tallywatch.sources.warehouse import (
    CLEAN_TABLE,
    DEFAULT_NAMESPACE,
    SCORE_TABLE,
    Warehouse,
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main KPIs: transaction and fraud counts, fraud rate, total amount and loss."""
    return dashboard.headline_figures(read_history(spark, data_dir))


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_txn, count(isfraud) AS labelled_txn,
       coalesce(sum(isfraud), 0)::BIGINT AS fraud_txn,
       {sql.share("fraud_txn", "labelled_txn")} AS fraud_rate,
       {sql.sum_money()} AS total_amount, {sql.FRAUD_LOSS} AS fraud_loss
FROM raw_transactions"""


def top_fraud_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 receivers by fraud loss, with their distinct sender counts."""
    return dashboard.top_receivers(read_history(spark, data_dir))


TOP_FRAUD_RECEIVERS_SQL = """
SELECT namedest, count(*) AS fraud_txn, count(DISTINCT nameorig) AS senders,
       sum(amount)::DECIMAL(28, 2) AS fraud_loss
FROM raw_transactions WHERE isfraud = 1
GROUP BY ALL ORDER BY fraud_loss DESC NULLS FIRST, namedest NULLS LAST LIMIT 20"""


def fraud_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction type's share of the total fraud count and fraud loss."""
    return dashboard.share_by_type(read_history(spark, data_dir))


FRAUD_SHARE_BY_TYPE_SQL = f"""
SELECT type, fraud_txn, {sql.share("fraud_txn", "sum(fraud_txn) OVER ()")} AS fraud_share,
       fraud_loss, {sql.share("fraud_loss", "sum(fraud_loss) OVER ()")} AS loss_share
FROM (SELECT type, {sql.FRAUD_COUNT} AS fraud_txn, {sql.FRAUD_LOSS} AS fraud_loss
      FROM raw_transactions GROUP BY ALL)"""


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rate and loss by type and amount band, to show where limits would be effective."""
    return dashboard.by_amount_band(read_history(spark, data_dir))


FRAUD_BY_AMOUNT_BAND_SQL = f"""
WITH bands AS (SELECT 0 AS band_from UNION SELECT pow(10, unnest(range(16)))::BIGINT)
SELECT type, (SELECT max(band_from) FROM bands WHERE band_from <= amount) AS band_from,
       count(*) AS labelled_txn, {sql.FRAUD_COUNT} AS fraud_txn, mean(isfraud) AS fraud_rate,
       {sql.FRAUD_LOSS} AS fraud_loss
FROM raw_transactions WHERE isfraud IN (0, 1) AND amount > 0 GROUP BY 1, 2"""


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour fraud rate and cumulative loss for each hour."""
    return dashboard.hourly_trend(read_history(spark, data_dir))


FRAUD_TREND_SQL = f"""
WITH hours AS (
    SELECT step, count(isfraud) AS labelled, {sql.FRAUD_COUNT} AS frauds, {sql.FRAUD_LOSS} AS loss
    FROM raw_transactions GROUP BY ALL)
SELECT this.step, this.frauds AS fraud_txn,
       sum(past.labelled) FILTER (past.step >= this.step::BIGINT - 23)::BIGINT AS labelled_24h,
       sum(past.frauds) FILTER (past.step >= this.step::BIGINT - 23)::BIGINT AS fraud_24h,
       {sql.share("fraud_24h", "labelled_24h")} AS fraud_rate_24h,
       {sql.sum_money("past.loss")} AS loss_to_date
FROM hours this JOIN hours past ON past.step <= this.step GROUP BY 1, 2"""


def fraud_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rate and lift by transaction type and hour of day."""
    return dashboard.daily_cycle(read_history(spark, data_dir))


FRAUD_BY_HOUR_OF_DAY_SQL = f"""
SELECT *, {sql.share("fraud_rate", "sum(fraud_txn) OVER w / sum(labelled_txn) OVER w")} AS lift
FROM (SELECT type, (((step::BIGINT - 1) % 24 + 24) % 24)::INT AS hour_of_day,
             count(*) AS labelled_txn, {sql.FRAUD_COUNT} AS fraud_txn,
             fraud_txn / labelled_txn AS fraud_rate
      FROM raw_transactions WHERE step IS NOT NULL AND isfraud IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY type)"""


def dashboard_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write KPIs for every combination of the dashboard's day and type filters, with subtotals."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), namespace)
    totals = dashboard.filter_totals(read_history(spark, data_dir))
    return warehouse.replace_table("dashboard_totals", totals)


DASHBOARD_TOTALS_SQL = f"""
SELECT ['day_type', 'day', 'type', 'all'][grouping(day_no, type) + 1] AS grain, day_no, type,
       count(*) AS total_txn, {sql.FRAUD_COUNT} AS fraud_txn, {sql.FRAUD_LOSS} AS fraud_loss,
       count(DISTINCT nameorig) AS senders, count(DISTINCT namedest) AS receivers
FROM (SELECT *, {sql.DAY_NO} AS day_no FROM raw_transactions) GROUP BY CUBE (day_no, type)"""


def receiver_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank receivers by fraud loss, with cumulative shares to show how concentrated it is."""
    return dashboard.loss_concentration(read_history(spark, data_dir))


RECEIVER_LOSS_CONCENTRATION_SQL = f"""
SELECT namedest, row_number() OVER w AS loss_rank, fraud_loss,
       (sum(fraud_loss) OVER w)::DECIMAL(28, 2) AS running_loss,
       {sql.share("running_loss", "sum(fraud_loss) OVER ()")} AS running_share
FROM (SELECT namedest, {sql.FRAUD_LOSS} AS fraud_loss FROM raw_transactions GROUP BY ALL)
WHERE namedest IS NOT NULL AND fraud_loss > 0
WINDOW w AS (ORDER BY fraud_loss DESC, namedest)"""


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions matching any of the types or accounts that analysts selected."""
    selections = read_table(spark, data_dir, "drill_selections")
    return dashboard.drill_through(read_history(spark, data_dir), selections)


DRILL_THROUGH_SQL = """
SELECT * FROM raw_transactions
WHERE type IN (SELECT picked_value FROM drill_selections WHERE picked_field = 'type')
   OR nameorig IN (SELECT picked_value FROM drill_selections WHERE picked_field = 'nameorig')
   OR namedest IN (SELECT picked_value FROM drill_selections WHERE picked_field = 'namedest')"""


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the clean table and the score log, then refresh the three CSV exports from them.

    ``tallywatch publish`` runs only the export step, using existing tables.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, output_folder, namespace)
    warehouse.replace_table(CLEAN_TABLE, clean(read_history(spark, data_dir)))
    warehouse.replace_table(SCORE_TABLE, read_table(spark, data_dir, SCORE_TABLE))
    sources = [
        scan_table(spark, warehouse.full_name(name))
        for name in (CLEAN_TABLE, SCORE_TABLE)
    ]
    return publish_files(*sources, f"{output_folder}/exports")


DASHBOARD_PUBLISH_SQL = f"""
WITH cells AS (
    SELECT model_name, count(*) FILTER (score > 0.5 AND isfraud = 1) AS tp,
           count(*) FILTER (score > 0.5 AND isfraud = 0) AS fp,
           {sql.FRAUD_COUNT} - tp AS fn, {sql.NON_FRAUD_COUNT} - fp AS tn, (tp + tn) / count(*) AS accuracy,
           {sql.PRECISION_AND_RECALL}, {sql.share("2 * tp", "2 * tp + fp + fn", "0")} AS f1_fraud
    FROM {sql.LABELLED_SCORES} GROUP BY model_name),
best AS (FROM cells ORDER BY recall_fraud DESC, model_name LIMIT 1),
fraud_by_day(row_label) AS ({reporting.REPORT_BY_DAY_SQL}),
model_metrics(row_label) AS (
    SELECT model_name, accuracy, precision_fraud, recall_fraud, f1_fraud, auc
    FROM cells JOIN {sql.auc_by("model_name")} USING (model_name)),
confusion_matrix(row_label, Pred_0, Pred_1) AS (
    SELECT 'Actual_0', coalesce(sum(tn), 0), coalesce(sum(fp), 0) FROM best
    UNION ALL SELECT 'Actual_1', coalesce(sum(fn), 0), coalesce(sum(tp), 0) FROM best)
""" + " UNION ALL ".join(
    f"""
SELECT '{name}.csv' AS file_name, row_label, column_name, cell_value
FROM (SELECT row_label::VARCHAR AS row_label, COLUMNS(* EXCLUDE row_label)::DOUBLE FROM {name})
UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE row_label)))"""
    for name in ("fraud_by_day", "model_metrics", "confusion_matrix")
)
