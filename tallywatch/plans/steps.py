"""Individual steps of the larger jobs, exposed for standalone runs and inspection."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.measures import is_fraud
from tallywatch.functions.outcomes import is_probability, prediction
from tallywatch.functions.periods import step_day
from tallywatch.models import features
from tallywatch.models.classifiers import Classifier, LogisticRegression
from tallywatch.operators import cleaning, controls, evaluation, reports
from tallywatch.plans import loading, reporting, training
from tallywatch.plans import sql_terms as sql
from tallywatch.sources import source_table
from tallywatch.sources.exports import export_csv, export_labelled_csv
from tallywatch.sources.folders import resolve_output_folder
from tallywatch.sources.tables import read_history, read_table
from tallywatch.sources.warehouse import DEFAULT_NAMESPACE, RAW_TABLE, Warehouse

ALL_TRANSACTIONS_SQL = "SELECT * FROM raw_transactions"


def table_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Overwrite the catalog's raw table with the history, creating the namespace if needed."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), namespace)
    return warehouse.replace_table(RAW_TABLE, read_history(spark, data_dir))


TABLE_REPLACE_SQL = ALL_TRANSACTIONS_SQL


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the transaction history."""
    return source_table.table_shape(read_history(spark, data_dir))


TABLE_SHAPE_SQL = (
    "SELECT count(*) AS row_count, 11 AS column_count FROM raw_transactions"
)


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history as CSV files that can be reloaded, and return the written rows."""
    return export_csv(
        read_history(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        "history",
    )


CSV_EXPORT_SQL = ALL_TRANSACTIONS_SQL


def csv_export_labeled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the upstream flag's confusion matrix, with an empty header for the row labels."""
    confusion_counts_df = controls.upstream_flag_confusion_counts(
        read_history(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output_dir)
    return export_labelled_csv(
        evaluation.confusion_table(confusion_counts_df), folder, "flag_matrix", "actual"
    )


CSV_EXPORT_LABELED_SQL = """
SELECT 'Actual_' || class AS actual,
       count(isfraud) FILTER (isflaggedfraud IS DISTINCT FROM 1) AS pred_0,
       count(isfraud) FILTER (isflaggedfraud = 1) AS pred_1
FROM (VALUES (0), (1)) classes(class) LEFT JOIN raw_transactions ON isfraud = class
GROUP BY class"""


def clamp_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with negative and null balances replaced by 0."""
    return cleaning.floor_balances(read_history(spark, data_dir))


CLAMP_BALANCES_SQL = f"SELECT * FROM {sql.floored('raw_transactions')}"


def balance_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the history's balances and add the sender's balance delta."""
    return cleaning.with_balance_delta(clamp_balances(spark, data_dir))


BALANCE_DELTA_SQL = f"""
SELECT {sql.RAW_COLUMNS}, balance_delta FROM ({loading.TRANSACTIONS_CLEAN_SQL})"""


def balance_change_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp balances, then add the sender's balance delta and its ratio to the old balance."""
    return cleaning.with_balance_change_ratio(balance_delta(spark, data_dir))


BALANCE_CHANGE_RATIO_SQL = f"""
SELECT {sql.RAW_COLUMNS}, balance_delta, balance_change_ratio
FROM ({loading.TRANSACTIONS_CLEAN_SQL})"""


def merchant_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with a flag for receivers classified as merchants."""
    return cleaning.with_merchant_flag(read_history(spark, data_dir))


MERCHANT_FLAG_SQL = (
    "SELECT *, namedest[1] IN ('M', 'C') AS is_merchant FROM raw_transactions"
)


def type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with one flag for each of the four main transaction types."""
    return cleaning.with_type_flags(read_history(spark, data_dir))


TYPE_FLAGS_SQL = f"SELECT *, {sql.TYPE_FLAGS} FROM raw_transactions"


def step_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with ``step_day`` (0 to 6), the grouping key of the report by day."""
    return read_history(spark, data_dir).select("*", step_day())


STEP_BUCKET_SQL = f"SELECT *, {sql.STEP_DAY} AS step_day FROM raw_transactions"


def fraud_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions labelled as fraud."""
    return read_history(spark, data_dir).filter(is_fraud())


FRAUD_ONLY_SQL = "SELECT * FROM raw_transactions WHERE isfraud = 1"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training examples: transactions with all features and a label."""
    return features.filter_valid_examples(read_history(spark, data_dir))


DROP_INCOMPLETE_SQL = f"SELECT * FROM {sql.LABELLED_EXAMPLES}"


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report by sender, sorted in export order."""
    return reports.in_key_order(reports.by_sender(read_history(spark, data_dir)))


ORDER_REPORT_SQL = f"{reporting.REPORT_BY_SENDER_SQL} ORDER BY nameorig"


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with class weights for logistic regression and random forest."""
    return training.class_weights(spark, data_dir).drop("positive_weight")


BALANCED_WEIGHTS_SQL = (
    f"SELECT * EXCLUDE (positive_weight) FROM ({training.CLASS_WEIGHTS_SQL})"
)


def positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with class weights for gradient-boosted trees."""
    examples_df = drop_incomplete(spark, data_dir)
    return examples_df.withColumn("positive_weight", features.positive_weight())


POSITIVE_WEIGHTS_SQL = (
    f"SELECT * EXCLUDE (balanced_weight) FROM ({training.CLASS_WEIGHTS_SQL})"
)


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the score log to valid probabilities and add the predicted class."""
    scores_df = read_table(spark, data_dir, "score_log")
    return scores_df.filter(is_probability()).select("*", prediction())


PREDICT_LABEL_SQL = """
SELECT *, (score > 0.5)::INT AS prediction FROM score_log WHERE score BETWEEN 0 AND 1"""


def predict_probability(
    spark: SparkSession, data_dir: str, classifier: Classifier = LogisticRegression()
) -> DataFrame:
    """Fit the classifier and add fraud probabilities to the history, including unlabelled rows."""
    history_df = read_history(spark, data_dir)
    return classifier.fit(history_df).score(history_df)
