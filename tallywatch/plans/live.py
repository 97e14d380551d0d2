"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` processes the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models.classifiers import SCREENING_MODEL, BoostedTrees
from tallywatch.models.registry import ModelRegistry
from tallywatch.plans import loading, upkeep
from tallywatch.plans import sql_terms as sql
from tallywatch.sources.folders import frees_scratch, resolve_output_folder
from tallywatch.sources.tables import read_history, read_table, stream_table
from tallywatch.streaming import alerts, bursts, ingest, reports


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "transaction_feed")


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest transaction files as they arrive and return each file's load status."""
    loader = ingest.FileLoader(spark, resolve_output_folder(spark, output_dir))
    # The source's batch size limit could split a file across batches, so the loader does the batching.
    lines_df = stream_table(spark, data_dir, "transaction_lines", batch_bytes=None)
    return loader.from_lines(lines_df).catch_up()


STREAM_FILE_INGEST_SQL = f"""
SELECT file_name, if(count(reason) = 0, 'loaded', 'rejected') AS status,
       count(*) FILTER (line_no <> 1) AS data_lines, count(reason) AS bad_lines,
       count(loaded.line_no) AS loaded_rows, {sql.FRAUD_LOSS} AS fraud_loss
FROM transaction_lines
LEFT JOIN ({loading.CSV_QUARANTINE_SQL}) USING (file_name, line_no)
LEFT JOIN ({loading.CSV_INGEST_SQL}) loaded USING (file_name, line_no)
GROUP BY file_name"""


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the live feed and append each transaction to the clean table exactly once."""
    return ingest.build_clean_feed_job(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_CLEAN_INGEST_SQL = (
    f"SELECT * EXCLUDE (sent_at) FROM {sql.clean_transactions(sql.DEDUPLICATED_FEED)}"
)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: BoostedTrees = SCREENING_MODEL,
) -> DataFrame:
    """Score live transactions with a saved boosted model and raise alerts.

    The first run fits the model on historical transactions. Later runs load the saved model.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, f"{folder}/screening_model")
    if not registry.versions():
        registry.save(classifier.fit(read_history(spark, data_dir)))
    return alerts.build_model_alerts_job(
        _read_feed_stream(spark, data_dir), registry.load(), folder
    ).catch_up()


def stream_fraud_by_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly fraud metrics per transaction type for the live dashboard."""
    return reports.build_hourly_fraud_job(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_FRAUD_BY_STEP_SQL = f"""
SELECT step, type, count(*) AS total_txn, count(isfraud) AS labelled_txn, {sql.FRAUD_COUNT} AS fraud_txn,
       {sql.share("fraud_txn", "labelled_txn")} AS fraud_rate, {sql.FRAUD_LOSS} AS fraud_loss,
       count(*) FILTER (sent_at > occurred_at + INTERVAL 1 HOUR) AS late_txn
FROM {sql.DEDUPLICATED_FEED} GROUP BY step, type"""


@frees_scratch
def stream_rule_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen live transactions against amount-based control rules and known fraud receivers."""
    rules_df = read_table(spark, data_dir, "control_rules")
    history_df = read_history(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return alerts.build_rule_alerts_job(
        _read_feed_stream(spark, data_dir), rules_df, history_df, folder
    ).catch_up()


STREAM_RULE_ALERTS_SQL = f"""
SELECT txn_id, namedest, amount, count(rule_id) AS rules_hit, min(rule_id) AS first_rule_id,
       coalesce(namedest IN (SELECT namedest FROM raw_transactions WHERE isfraud = 1), false)
           AS known_receiver
FROM {sql.DEDUPLICATED_FEED} t LEFT JOIN control_rules r ON {sql.rule_match_condition("t", "r")}
GROUP BY txn_id, namedest, amount, known_receiver HAVING rules_hit > 0 OR known_receiver"""


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of five or more transactions per sender with gaps of at most ten minutes."""
    return bursts.build_sender_bursts_job(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_SENDER_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY nameorig ORDER BY occurred_at)
                            + INTERVAL 10 MINUTE AS opens
    FROM {sql.DEDUPLICATED_FEED} WHERE nameorig IS NOT NULL AND occurred_at IS NOT NULL)
SELECT nameorig, min(occurred_at) AS burst_start, max(occurred_at) AS burst_end,
       count(*) AS total_txn, {sql.sum_money()} AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY nameorig ORDER BY occurred_at) AS burst
      FROM marked)
GROUP BY nameorig, burst HAVING total_txn >= 5"""


def stream_transfer_cashout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a transfer is cashed out in full within three hours."""
    folder = resolve_output_folder(spark, output_dir)
    return alerts.build_transfer_cashout_job(
        _read_feed_stream(spark, data_dir), folder
    ).catch_up()


STREAM_TRANSFER_CASHOUT_SQL = f"""
SELECT t.txn_id AS transfer_id, c.txn_id AS cashout_id, c.nameorig AS account, c.amount,
       (epoch_us(c.occurred_at) - epoch_us(t.occurred_at)) // 1000000 AS gap_seconds
FROM {sql.DEDUPLICATED_FEED} t JOIN {sql.DEDUPLICATED_FEED} c ON t.namedest = c.nameorig AND t.amount = c.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.amount > 0
  AND c.occurred_at BETWEEN t.occurred_at AND t.occurred_at + INTERVAL 3 HOUR"""


def stream_restated_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily fraud metrics as late-arriving reviews confirm or correct the initial labels."""
    reviews_df = stream_table(spark, data_dir, "label_reviews")
    folder = resolve_output_folder(spark, output_dir)
    return reports.build_restated_loss_job(
        _read_feed_stream(spark, data_dir), reviews_df, folder
    ).catch_up()


STREAM_RESTATED_LOSS_SQL = f"""
SELECT {sql.DAY_NO} AS day_no, count(*) AS total_txn, {sql.FRAUD_COUNT} AS fraud_txn,
       {sql.FRAUD_LOSS} AS fraud_loss,
       count(review_id) FILTER (first_label IS NULL OR first_label <> isfraud) AS relabelled_txn
FROM ({upkeep.LABEL_MERGE_SQL}) GROUP BY 1"""


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each model's daily alerts, scoring failures, precision and recall as scores arrive."""
    scores_df = stream_table(spark, data_dir, "score_log")
    return reports.model_monitor(
        scores_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_MODEL_MONITOR_SQL = f"""
SELECT model_name, {sql.DAY_NO} AS day_no, count(alert) AS scored, count(*) - scored AS failed,
       count(*) FILTER (alert) AS alerts, count(*) FILTER (alert AND isfraud = 1) AS tp,
       count(*) FILTER (alert AND isfraud = 0) AS fp,
       count(*) FILTER (NOT alert AND isfraud = 1) AS fn, {sql.PRECISION_AND_RECALL}
FROM (SELECT *, if(score BETWEEN 0 AND 1, score > 0.5, NULL) AS alert FROM score_log)
GROUP BY 1, 2"""
