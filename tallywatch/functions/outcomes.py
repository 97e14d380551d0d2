"""Column expressions for fraud predictions and classification metrics.

Metrics read the confusion matrix from the ``tp``, ``fp``, ``fn`` and ``tn`` columns, with fraud as
the positive class. A metric with a zero denominator is reported as 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.measures import is_fraud, is_legitimate, ratio_or_zero

ALERT_THRESHOLD = 0.5


def is_probability(score_col: str = "score") -> Column:
    """Return whether the score is in [0, 1]. Failures are logged as null or out-of-range scores."""
    return F.col(score_col).between(0.0, 1.0)


def is_alert(score_col: str = "score", threshold: float = ALERT_THRESHOLD) -> Column:
    """Return whether the score is strictly above the fraud threshold."""
    return F.col(score_col) > threshold


def prediction(score_col: str = "score", threshold: float = ALERT_THRESHOLD) -> Column:
    return is_alert(score_col, threshold).cast("int").alias("prediction")


def confusion_counts(flagged: Column) -> list[Column]:
    """Return aggregates counting ``tp``, ``fp``, ``fn`` and ``tn`` for a boolean prediction."""
    return [
        F.count_if(flagged & is_fraud()).alias("tp"),
        F.count_if(flagged & is_legitimate()).alias("fp"),
        F.count_if(~flagged & is_fraud()).alias("fn"),
        F.count_if(~flagged & is_legitimate()).alias("tn"),
    ]


def accuracy() -> Column:
    correct = F.col("tp") + F.col("tn")
    return ratio_or_zero(correct, correct + F.col("fp") + F.col("fn")).alias("accuracy")


def precision(tp_col: str = "tp", fp_col: str = "fp") -> Column:
    return ratio_or_zero(tp_col, F.col(tp_col) + F.col(fp_col)).alias("precision_fraud")


def recall(tp_col: str = "tp", fn_col: str = "fn") -> Column:
    return ratio_or_zero(tp_col, F.col(tp_col) + F.col(fn_col)).alias("recall_fraud")


def f1(tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn") -> Column:
    """Return the harmonic mean of precision and recall."""
    twice_tp = 2 * F.col(tp_col)
    return ratio_or_zero(twice_tp, twice_tp + F.col(fp_col) + F.col(fn_col)).alias(
        "f1_fraud"
    )
