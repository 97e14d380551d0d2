"""Threshold-based model evaluation.

The input has one row per prediction, with ``model_name``, ``score`` and the label ``isfraud``.
See ``curves`` for metrics that depend on the full score ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import outcomes
from tallywatch.functions.measures import (
    has_valid_label,
    is_fraud,
    is_legitimate,
    sum_amount,
    total,
)
from tallywatch.sources.exports import export_labelled_csv

_PERCENT = 100


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows that have a valid label and whose score is a valid probability."""
    return scores.filter(has_valid_label() & outcomes.is_probability())


def confusion_counts_by_model(scores: DataFrame) -> DataFrame:
    """Return one row per model with ``tp``, ``fp``, ``fn`` and ``tn``."""
    return (
        filter_valid_scores(scores)
        .groupBy("model_name")
        .agg(*outcomes.confusion_counts(outcomes.is_alert()))
    )


def confusion_table(counts: DataFrame) -> DataFrame:
    """Reshape confusion counts into a 2x2 matrix of actual (rows) by predicted (columns) class."""
    legit_row = (F.lit("Actual_0"), "tn", "fp")
    fraud_row = (F.lit("Actual_1"), "fn", "tp")
    rows = F.stack(F.lit(2), *legit_row, *fraud_row).alias("actual", "pred_0", "pred_1")
    return (
        counts.select("model_name", rows)
        if "model_name" in counts.columns
        else counts.select(rows)
    )


def export_confusion_table(table: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``confusion_matrix`` CSV export, one matrix per ``model_name`` if present."""
    return export_labelled_csv(
        table.withColumnsRenamed({"pred_0": "Pred_0", "pred_1": "Pred_1"}),
        output_dir,
        "confusion_matrix",
        labels="actual",
        one_per="model_name" if "model_name" in table.columns else None,
    )


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""

    def class_metrics(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
        return [
            outcomes.precision(tp_col, fp_col),
            outcomes.recall(tp_col, fn_col),
            outcomes.f1(tp_col, fp_col, fn_col),
        ]

    legit_metrics = class_metrics("tn", "fn", "fp")
    fraud_metrics = class_metrics("tp", "fp", "fn")
    legit_support = F.col("tn") + F.col("fp")
    fraud_support = F.col("tp") + F.col("fn")
    total_support = legit_support + fraud_support
    metric_pairs = list(zip(legit_metrics, fraud_metrics, strict=True))
    report_rows = {
        "0": [*legit_metrics, legit_support],
        "1": [*fraud_metrics, fraud_support],
        "macro avg": [*[(a + b) / 2 for a, b in metric_pairs], total_support],
        "weighted avg": [
            *[
                (a * legit_support + b * fraud_support) / total_support
                for a, b in metric_pairs
            ],
            total_support,
        ],
    }
    stack_args = [
        arg
        for label, metrics in report_rows.items()
        for arg in (F.lit(label), *metrics)
    ]
    return confusion_counts_by_model(scores).select(
        "model_name",
        F.stack(F.lit(len(report_rows)), *stack_args).alias(
            "class_label", "class_precision", "class_recall", "class_f1", "support"
        ),
        outcomes.accuracy(),
    )


def misclassified(scores: DataFrame) -> DataFrame:
    """Return the false negative and false positive rows, tagged with ``error_kind``."""
    error_kind = (
        F.when(is_fraud(), "missed_fraud").otherwise("false_alarm").alias("error_kind")
    )
    other_cols = [name for name in scores.columns if name != "model_name"]
    return (
        filter_valid_scores(scores)
        .select("model_name", *other_cols, outcomes.prediction(), error_kind)
        .filter(F.col("prediction") != F.col("isfraud"))
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute each model's metrics and blocked amounts at the thresholds 0%, 1%, ... 99%.

    Rows are pre-aggregated by the number of thresholds exceeded, leaving at most 101 per model.
    """
    nearest_pct = F.rint(F.col("score") * _PERCENT)
    thresholds_exceeded = (
        nearest_pct + (F.col("score") > nearest_pct / _PERCENT).cast("int")
    ).alias("exceeded")
    is_blocked = F.col("threshold_pct") < F.col("exceeded")
    confusion_exprs = {
        "tp": F.when(is_blocked, F.col("fraud_rows")),
        "fp": F.when(is_blocked, F.col("honest_rows")),
        "fn": F.when(~is_blocked, F.col("fraud_rows")),
        "tn": F.when(~is_blocked, F.col("honest_rows")),
    }
    return (
        filter_valid_scores(scores)
        .groupBy("model_name", thresholds_exceeded)
        .agg(
            F.count_if(is_fraud()).alias("fraud_rows"),
            F.count_if(is_legitimate()).alias("honest_rows"),
            sum_amount(where=is_fraud()).alias("fraud_amount"),
            sum_amount(where=is_legitimate()).alias("honest_amount"),
        )
        .withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(_PERCENT - 1)))
        )
        .groupBy("model_name", "threshold_pct")
        .agg(
            *[total(expr).alias(name) for name, expr in confusion_exprs.items()],
            sum_amount("fraud_amount", where=is_blocked).alias("caught_loss"),
            sum_amount("honest_amount", where=is_blocked).alias(
                "blocked_honest_amount"
            ),
        )
        .select(
            "model_name",
            "threshold_pct",
            *confusion_exprs,
            outcomes.precision(),
            outcomes.recall(),
            "caught_loss",
            "blocked_honest_amount",
        )
    )


def review_queue(scores: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each model's ``top_n`` riskiest transactions, deduplicated to their highest score.

    For ``top_n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task emits only its
    local top rows, which avoids sorting all of a model's scores in a single partition.
    """
    risk_window = Window.partitionBy("model_name").orderBy(F.desc("score"), "txn_id")
    return (
        scores.filter(outcomes.is_probability())
        .groupBy("model_name", "txn_id")
        .agg(F.max("score").alias("score"), F.max("amount").alias("amount"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= top_n)
        .select("model_name", "risk_rank", "txn_id", "score", "amount")
    )


def model_agreement(scores: DataFrame) -> DataFrame:
    """Compare the predictions of each pair of models on the transactions both scored.

    Transactions with the same predictions from the same models are pre-aggregated, so model pairs
    are generated from a few distinct patterns rather than for every transaction.
    """
    prediction_patterns = (
        scores.filter(outcomes.is_probability())
        .groupBy("txn_id", "model_name")
        .agg(
            F.bool_or(outcomes.is_alert()).alias("flags"),
            F.bool_or(is_fraud()).alias("fraud"),
        )
        .groupBy("txn_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "flags"))).alias(
                "verdicts"
            ),
            F.bool_or("fraud").alias("fraud"),
        )
        .groupBy("verdicts", "fraud")
        .agg(F.count("*").alias("txn"))
    )
    flagged_by_a = F.col("a_flags")
    flagged_by_b = F.col("b_flags")
    fraud = F.col("fraud")
    conditions = {
        "both_flag": flagged_by_a & flagged_by_b,
        "only_a": flagged_by_a & ~flagged_by_b,
        "only_b": flagged_by_b & ~flagged_by_a,
        "fraud_only_a": fraud & flagged_by_a & ~flagged_by_b,
        "fraud_only_b": fraud & flagged_by_b & ~flagged_by_a,
    }
    return (
        prediction_patterns.select(
            "*", F.inline("verdicts").alias("model_a", "a_flags")
        )
        .select("*", F.inline("verdicts").alias("model_b", "b_flags"))
        .filter(F.col("model_a") < F.col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            total("txn").alias("shared_txn"),
            *[
                total(F.when(condition, F.col("txn"))).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
