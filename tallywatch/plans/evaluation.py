"""Model evaluation jobs based on the score log."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import calibration, curves, evaluation
from tallywatch.plans import sql_terms as sql
from tallywatch.sources.folders import materialize, resolve_output_folder
from tallywatch.sources.tables import read_table


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _confusion_counts_sql(threshold: str = "0.5") -> str:
    return f"""count(*) FILTER (score > {threshold} AND isfraud = 1) AS tp,
       count(*) FILTER (score > {threshold} AND isfraud = 0) AS fp,
       {sql.FRAUD_COUNT} - tp AS fn, {sql.NON_FRAUD_COUNT} - fp AS tn"""


_CURVE_POINTS_SQL = f"""(
    SELECT DISTINCT model_name, score,
           {sql.FRAUD_COUNT} OVER down AS tp, {sql.NON_FRAUD_COUNT} OVER down AS fp,
           {sql.FRAUD_COUNT} OVER model AS frauds, {sql.NON_FRAUD_COUNT} OVER model AS honest,
           sum(amount) FILTER (isfraud = 1) OVER down AS caught
    FROM {sql.LABELLED_SCORES}
    WINDOW model AS (PARTITION BY model_name),
           down AS (PARTITION BY model_name ORDER BY score DESC))"""


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 highest-scoring transactions as a review queue."""
    return evaluation.review_queue(_read_score_log(spark, data_dir))


RISK_RANKING_SQL = """
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, txn_id))::INT AS risk_rank,
       txn_id, score, amount
FROM (SELECT model_name, txn_id, max(score) AS score, max(amount) AS amount
      FROM score_log WHERE score BETWEEN 0 AND 1 GROUP BY ALL)
QUALIFY risk_rank <= 100"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model."""
    return curves.roc_auc(_read_score_log(spark, data_dir))


ROC_AUC_SQL = f"SELECT * FROM {sql.auc_by('model_name')}"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, averages and accuracy."""
    return evaluation.classification_report(_read_score_log(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH decided AS (
    SELECT *, (score > 0.5)::INT AS said, unnest([0, 1]) AS c FROM {sql.LABELLED_SCORES}),
classes AS (
    SELECT model_name, c::VARCHAR AS class_label,
           coalesce(mean((isfraud = c)::INT) FILTER (said = c), 0) AS p,
           coalesce(mean((said = c)::INT) FILTER (isfraud = c), 0) AS r,
           {sql.share("2 * p * r", "p + r", "0")} AS f, count(*) FILTER (isfraud = c) AS support,
           mean((said = isfraud)::INT) AS accuracy
    FROM decided GROUP BY model_name, c)
SELECT * RENAME (p AS class_precision, r AS class_recall, f AS class_f1) FROM classes
UNION ALL
SELECT model_name, 'macro avg', mean(p), mean(r), mean(f), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a labelled 2x2 confusion matrix for each model."""
    counts_df = materialize(
        evaluation.confusion_counts_by_model(_read_score_log(spark, data_dir))
    )
    matrix_df = evaluation.confusion_table(counts_df)
    evaluation.export_confusion_table(
        matrix_df, resolve_output_folder(spark, output_dir)
    )
    return matrix_df


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, unnest(['Actual_0', 'Actual_1']) AS actual,
       unnest([tn, fn]) AS pred_0, unnest([fp, tp]) AS pred_1
FROM (SELECT model_name, {_confusion_counts_sql()} FROM {sql.LABELLED_SCORES} GROUP BY model_name)"""


def misclassified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's false negatives and false positives."""
    return evaluation.misclassified(_read_score_log(spark, data_dir))


MISCLASSIFIED_TRANSACTIONS_SQL = f"""
SELECT model_name, txn_id, step, type, amount, isfraud, score, (score > 0.5)::INT AS prediction,
       if(isfraud = 1, 'missed_fraud', 'false_alarm') AS error_kind
FROM {sql.LABELLED_SCORES} WHERE prediction <> isfraud"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives, by count and amount, at 100 thresholds."""
    return evaluation.threshold_sweep(_read_score_log(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, threshold_pct, {_confusion_counts_sql("threshold_pct / 100")}, {sql.PRECISION_AND_RECALL},
       {sql.sum_money(where="score > threshold_pct / 100 AND isfraud = 1")} AS caught_loss,
       {sql.sum_money(where="score > threshold_pct / 100 AND isfraud = 0")} AS blocked_honest_amount
FROM (SELECT *, unnest(range(100))::INT AS threshold_pct FROM {sql.LABELLED_SCORES})
GROUP BY model_name, threshold_pct"""


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest thresholds reaching 80, 90, 94 and 99% recall, with their precision."""
    return curves.cutoffs_for_recall(_read_score_log(spark, data_dir))


THRESHOLD_FOR_RECALL_SQL = f"""
SELECT model_name, target_pct, score AS cutoff, tp, fp,
       tp / (tp + fp) AS precision_fraud, tp / frauds AS recall_fraud
FROM (SELECT *, unnest([80, 90, 94, 99]) AS target_pct FROM {_CURVE_POINTS_SQL})
WHERE frauds > 0 AND 100 * tp >= target_pct * frauds
QUALIFY score = max(score) OVER (PARTITION BY model_name, target_pct)"""


def cheapest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thresholds maximizing net savings at false positive costs of 100, 1,000 and 10,000."""
    return curves.cheapest_cutoffs(_read_score_log(spark, data_dir))


CHEAPEST_THRESHOLD_SQL = f"""
SELECT model_name, alarm_cost, score AS cutoff, tp, fp,
       (caught - alarm_cost * fp)::DECIMAL(28, 2) AS net_saving
FROM (SELECT *, unnest([100, 1000, 10000]) AS alarm_cost FROM {_CURVE_POINTS_SQL})
WHERE net_saving > 0
QUALIFY rank() OVER (PARTITION BY model_name, alarm_cost ORDER BY net_saving DESC, score DESC) = 1
"""


def model_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant AUC difference on their shared transactions."""
    return curves.auc_differences(_read_score_log(spark, data_dir))


MODEL_SIGNIFICANCE_SQL = f"""
WITH best AS (
    SELECT txn_id, model_name, max(score) AS score,
           max(max(isfraud)) OVER (PARTITION BY txn_id) AS isfraud
    FROM {sql.LABELLED_SCORES} GROUP BY 1, 2),
sides AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, txn_id, a.isfraud,
           unnest(['a', 'b']) AS side, unnest([a.score, b.score]) AS score
    FROM best a JOIN best b USING (txn_id) WHERE a.model_name < b.model_name),
ranked AS (
    SELECT *, rank() OVER everyone + count(*) OVER everyone
              - rank() OVER own_class - count(*) OVER own_class AS halves_below,
           count(*) OVER (PARTITION BY model_a, model_b, side)
              - count(*) OVER (PARTITION BY model_a, model_b, side, isfraud) AS rivals,
           {sql.share("if(isfraud = 1, halves_below, 2 * rivals - halves_below)", "2 * rivals")}
              AS placement
    FROM sides
    WINDOW everyone AS (PARTITION BY model_a, model_b, side ORDER BY score),
           own_class AS (PARTITION BY model_a, model_b, side, isfraud ORDER BY score)),
placed AS (
    SELECT model_a, model_b, txn_id, isfraud, max(placement) FILTER (side = 'a') AS a,
           max(placement) FILTER (side = 'b') AS b
    FROM ranked GROUP BY ALL)
SELECT model_a, model_b, {sql.FRAUD_COUNT} AS fraud_txn, {sql.NON_FRAUD_COUNT} AS honest_txn,
       mean(a) FILTER (isfraud = 1) AS auc_a, mean(b) FILTER (isfraud = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (isfraud = 1) / fraud_txn
            + var_samp(a - b) FILTER (isfraud = 0) / honest_txn) AS std_error,
       coalesce(abs(auc_a - auc_b) > 1.96 * std_error, false) AS significant
FROM placed GROUP BY 1, 2"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall and ROC curves and its average precision."""
    return curves.precision_recall_curve(_read_score_log(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = f"""
WITH points AS {_CURVE_POINTS_SQL},
averages AS (
    SELECT model_name, mean(tp / (tp + fp)) FILTER (isfraud = 1) AS average_precision
    FROM {sql.LABELLED_SCORES} JOIN points USING (model_name, score) GROUP BY model_name)
SELECT model_name, score, tp, fp, tp / (tp + fp) AS precision_fraud,
       {sql.share("tp", "frauds", "0")} AS recall_fraud,
       {sql.share("fp", "honest", "0")} AS false_positive_rate, average_precision
FROM points JOIN averages USING (model_name)"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative fraud capture rate and lift by score decile."""
    return curves.deciles(_read_score_log(spark, data_dir))


SCORE_DECILES_SQL = f"""
WITH ranked AS (
    SELECT *, (10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
               // count(*) OVER (PARTITION BY model_name) + 1)::INT AS decile
    FROM {sql.LABELLED_SCORES})
SELECT *, {sql.share("sum(fraud_rows) OVER down", "sum(fraud_rows) OVER model")} AS captured_share,
       fraud_rows / total_rows / nullif(sum(fraud_rows) OVER model / sum(total_rows) OVER model, 0)
           AS lift
FROM (SELECT model_name, decile, count(*) AS total_rows, {sql.FRAUD_COUNT} AS fraud_rows,
             mean(score) AS mean_score
      FROM ranked GROUP BY ALL)
WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY decile)"""


def model_metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's evaluation metrics by transaction type."""
    return curves.quality(
        _read_score_log(spark, data_dir), ["model_name", "type"]
    ).select(
        "model_name",
        "type",
        "total_rows",
        "accuracy",
        "precision_fraud",
        "recall_fraud",
        "f1_fraud",
        "auc",
        "log_loss",
        "missed_loss",
    )


MODEL_METRICS_BY_TYPE_SQL = f"""
WITH cells AS (
    SELECT model_name, type, count(*) AS total_rows, {_confusion_counts_sql()},
           mean(-ln(greatest(if(isfraud = 1, score, 1 - score), 1e-15))) AS log_loss,
           {sql.sum_money(where="isfraud = 1 AND score <= 0.5")} AS missed_loss
    FROM {sql.LABELLED_SCORES} GROUP BY model_name, type)
SELECT c.model_name, c.type, total_rows, (tp + tn) / total_rows AS accuracy,
       {sql.PRECISION_AND_RECALL}, {sql.share("2 * tp", "2 * tp + fp + fn", "0")} AS f1_fraud,
       auc, log_loss, missed_loss
FROM cells c JOIN {sql.auc_by("model_name, type")} a
  ON a.model_name = c.model_name AND a.type IS NOT DISTINCT FROM c.type"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on shared transactions and count frauds only one detects."""
    return evaluation.model_agreement(_read_score_log(spark, data_dir))


MODEL_AGREEMENT_SQL = """
WITH verdicts AS (
    SELECT txn_id, model_name, max(score) > 0.5 AS flags,
           bool_or(bool_or(isfraud = 1)) OVER (PARTITION BY txn_id) AS fraud
    FROM score_log WHERE score BETWEEN 0 AND 1 GROUP BY txn_id, model_name)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_txn,
       count(*) FILTER (a.flags AND b.flags) AS both_flag,
       count(*) FILTER (a.flags > b.flags) AS only_a, count(*) FILTER (b.flags > a.flags) AS only_b,
       count(*) FILTER (a.fraud AND a.flags > b.flags) AS fraud_only_a,
       count(*) FILTER (a.fraud AND b.flags > a.flags) AS fraud_only_b
FROM verdicts a JOIN verdicts b ON a.txn_id = b.txn_id AND a.model_name < b.model_name
GROUP BY ALL"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's inflated scores to probabilities that match observed fraud rates."""
    return calibration.calibrate(_read_score_log(spark, data_dir))
