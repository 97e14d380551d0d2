"""Training example filters, the twelve model features, and weights for class imbalance."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.measures import (
    has_valid_label,
    is_fraud,
    is_legitimate,
    ratio,
)
from tallywatch.operators.cleaning import MERCHANT_PREFIXES, clean
from tallywatch.schema import BALANCE_COLUMNS, FEATURES

# Cleaning fills missing balances, so only these columns can make a feature null.
REQUIRED_COLUMNS = ("amount", "type", "namedest")
SOURCE_COLUMNS = (*REQUIRED_COLUMNS, *BALANCE_COLUMNS)

FRAUD_WEIGHT = 10


def is_complete() -> Column:
    """Check whether all twelve features can be derived."""
    return reduce(and_, [F.col(name).isNotNull() for name in REQUIRED_COLUMNS])


def filter_valid_examples(transactions: DataFrame) -> DataFrame:
    """Filter to complete transactions with a valid label."""
    return transactions.filter(is_complete() & has_valid_label())


def model_input_columns() -> list[Column]:
    """Return the feature source columns and label, with ``namedest`` truncated to its prefix."""
    dest_prefix = F.substring("namedest", 1, max(map(len, MERCHANT_PREFIXES))).alias(
        "namedest"
    )
    return [
        dest_prefix if name == "namedest" else F.col(name)
        for name in (*SOURCE_COLUMNS, "isfraud")
    ]


def features(transactions: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, then the twelve features as doubles. Accepts raw or cleaned rows."""
    return clean(transactions).select(
        *keep_cols, *[F.col(name).cast("double") for name in FEATURES]
    )


def feature_matrix(transactions: DataFrame) -> DataFrame:
    """Return the features and label of every valid example."""
    return features(filter_valid_examples(transactions), "isfraud").select(
        *FEATURES, "isfraud"
    )


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class for a set of examples."""

    honest: int
    fraud: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        return cls(*df.agg(*cls.counts()).first())

    @staticmethod
    def counts() -> list[Column]:
        return [F.count_if(is_legitimate()), F.count_if(is_fraud())]

    @property
    def total(self) -> int:
        return self.honest + self.fraud

    @property
    def has_both(self) -> bool:
        return self.honest > 0 and self.fraud > 0

    def at_most(self, max_rows: int) -> "ClassSizes":
        """Cap the total at ``max_rows``. A class no larger than half the cap is kept in full."""
        fraud_count = min(self.fraud, max(max_rows // 2, max_rows - self.honest))
        return ClassSizes(min(self.honest, max_rows - fraud_count), fraud_count)

    def own_class(self) -> Column:
        """Return the size of the class each row belongs to."""
        return F.when(is_fraud(), self.fraud).otherwise(self.honest).cast("long")


def balanced_weight(sizes: ClassSizes) -> Column:
    """Return row weights that average 1 and give every class present the same total weight."""
    num_classes = 2 if sizes.has_both else 1
    return ratio(F.lit(sizes.total), num_classes * sizes.own_class())


def positive_weight(fraud_weight: float = FRAUD_WEIGHT) -> Column:
    """Return ``fraud_weight`` for fraud rows and 1 for all others."""
    return F.when(is_fraud(), float(fraud_weight)).otherwise(1.0)
