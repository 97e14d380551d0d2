"""Clean raw transactions. All transforms are row-wise and support both batch and streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.measures import ratio_or_zero
from tallywatch.schema import BALANCE_COLUMNS, MONEY, TYPE_FLAGS

# Receiver names that start with one of these count as merchants.
MERCHANT_PREFIXES = ("M", "C")


def clean(raw: DataFrame) -> DataFrame:
    """Floor the balances at zero and append the seven derived columns.

    Idempotent. Preserves all rows and passes other columns through unchanged.
    """
    return (
        raw.transform(floor_balances)
        .transform(with_balance_delta)
        .transform(with_balance_change_ratio)
        .transform(with_merchant_flag)
        .transform(with_type_flags)
    )


def floor_balances(
    raw: DataFrame, balances: Sequence[str] = BALANCE_COLUMNS
) -> DataFrame:
    """Replace negative and null balances with 0."""
    zero = F.lit(0).cast(MONEY)
    return raw.withColumns({name: F.greatest(name, zero) for name in balances})


def with_balance_delta(floored: DataFrame) -> DataFrame:
    """Add ``balance_delta``, the exact change in the sender's balance."""
    return floored.withColumn(
        "balance_delta", F.col("newbalanceorig") - F.col("oldbalanceorg")
    )


def with_balance_change_ratio(with_delta: DataFrame) -> DataFrame:
    """Add the ratio of ``balance_delta`` to the old balance: -1 if drained, 0 if it was zero."""
    return with_delta.withColumn(
        "balance_change_ratio", ratio_or_zero("balance_delta", "oldbalanceorg")
    )


def with_merchant_flag(
    rows: DataFrame, prefixes: Sequence[str] = MERCHANT_PREFIXES
) -> DataFrame:
    """Flag receiver names that start with one of ``prefixes``; null if the receiver is null."""
    return rows.withColumn(
        "is_merchant", reduce(or_, map(F.col("namedest").startswith, prefixes))
    )


def with_type_flags(rows: DataFrame) -> DataFrame:
    """One-hot encode the four main transaction types. All flags are null if ``type`` is null."""
    return rows.withColumns(
        {flag: F.col("type") == txn_type for flag, txn_type in TYPE_FLAGS.items()}
    )
