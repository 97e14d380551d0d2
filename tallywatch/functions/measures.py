"""Aggregates and ratios shared by the reports.

Monetary amounts are summed as exact decimals, so totals do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.schema import MONEY_TOTAL


def is_fraud() -> Column:
    return F.col("isfraud") == 1


def is_legitimate() -> Column:
    return F.col("isfraud") == 0


def has_valid_label() -> Column:
    """Return whether the fraud label is 0 or 1."""
    return F.col("isfraud").isin(0, 1)


def integer_digit_count(amount_col: str) -> Column:
    """Return the number of digits before the decimal point, or 0 for amounts below 1."""
    digits = F.length(F.col(amount_col).cast("long").cast("string"))
    return F.when(F.col(amount_col) < 1, 0).otherwise(digits)


def total(count_col: Column | str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(count_col), F.lit(0)).cast("long")


def sum_amount(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Sum the non-null amounts in rows matching ``where``, returning 0 if there are none."""
    amount = F.col(amount_col) if where is None else F.when(where, F.col(amount_col))
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def fraud_loss() -> Column:
    """Sum the amounts of fraudulent transactions."""
    return sum_amount(where=is_fraud())


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if the denominator is 0.

    Rounds half to even on the binary floating-point value, matching NumPy and pandas: 1 / 32 gives
    3.12 and 23 / 4,000 gives 0.57. Spark's decimal rounding functions differ in such cases.
    """
    percent = ratio(numerator, denominator) * 100
    return F.rint(percent * 100) / 100


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
