"""Unsupervised anomaly scoring of transactions, relative to their transaction type.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each signal has a
fixed-bin histogram per transaction type. A transaction's score is the sum over signals of the log
ratio of the largest bin count to its own bin's count. Fitting takes one scan over all rows, and
scoring takes a second one with no shuffle. The top contributing signal is also reported.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallywatch.functions.measures import ratio
from tallywatch.functions.periods import hour_of_day
from tallywatch.schema import DOUBLE, INTEGER, TYPE_FLAGS, build_schema
from tallywatch.sources.tables import create_literal_dataframe

SIGNALS = (
    "amount",
    "sender_balance",
    "sender_mismatch",
    "share_left",
    "receiver_balance",
    "receiver_mismatch",
    "hour_of_day",
)

# Each of the four main types has its own peer group. All other types share group 0.
_PEER_GROUPS = len(TYPE_FLAGS) + 1
# Signal values range from -33 to 33, and bin 0 is reserved for nulls.
_BIN_SHIFT = 34
_BINS = 2 * _BIN_SHIFT


def score_anomalies(
    transactions: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Add ``anomaly_score`` (>= 0), its top contributor ``top_signal``, and ``top_signal_score``.

    The histograms are fitted on ``baseline``, which defaults to ``transactions``.
    """
    rarities = _compute_rarities(transactions if baseline is None else baseline)
    signal_scores = {
        f"{name}_part": F.col("rarity")[i][F.col(f"{name}_bin")]
        for i, name in enumerate(SIGNALS)
    }
    max_score = F.greatest(*signal_scores)
    top_signal = F.coalesce(
        *[F.when(F.col(f"{name}_part") == max_score, name) for name in SIGNALS]
    )
    return (
        _binned(transactions)
        .join(F.broadcast(rarities), "peer_group")
        .withColumns(signal_scores)
        .select(
            *transactions.columns,
            sum(map(F.col, signal_scores)).alias("anomaly_score"),
            top_signal.alias("top_signal"),
            max_score.alias("top_signal_score"),
        )
    )


def _binned(transactions: DataFrame) -> DataFrame:
    """Add ``peer_group`` and a ``<signal>_bin`` for each signal."""

    def balance_mismatch(before_col: str, after_col: str) -> Column:
        return F.abs(F.col(after_col) - F.col(before_col)) - F.abs("amount")

    def to_log_bin(amount: Column) -> Column:
        """Bin an amount on a signed log scale, two bins per power of ten. Only 0 maps to 0."""
        return F.signum(amount) * F.ceil(2 * F.log10(1 + F.abs(amount)))

    amounts = {
        "amount": F.col("amount"),
        "sender_balance": F.col("oldbalanceorg"),
        "sender_mismatch": balance_mismatch("oldbalanceorg", "newbalanceorig"),
        "receiver_balance": F.col("oldbalancedest"),
        "receiver_mismatch": balance_mismatch("oldbalancedest", "newbalancedest"),
    }
    balance_ratio = F.col("left_over")
    signals = {
        **{name: to_log_bin(F.col(f"{name}_sum")) for name in amounts},
        "share_left": F.when(balance_ratio < 0, -1)
        .when(balance_ratio > 1, 6)
        .otherwise(F.ceil(5 * balance_ratio)),
        "hour_of_day": hour_of_day(),
    }
    indices = {f"{name}_bin": value + _BIN_SHIFT for name, value in signals.items()}
    indices["peer_group"] = F.array_position(
        F.lit(list(TYPE_FLAGS.values())), F.col("type")
    )
    return (
        transactions.withColumns(
            {f"{name}_sum": col.cast(DOUBLE) for name, col in amounts.items()}
        )
        .withColumn("left_over", ratio("newbalanceorig", "oldbalanceorg"))
        .withColumns(
            {
                name: F.coalesce(col.cast(INTEGER), F.lit(0))
                for name, col in indices.items()
            }
        )
    )


def _compute_rarities(baseline: DataFrame) -> DataFrame:
    """Build a fixed-size lookup with one row per peer group and a ``rarity`` per signal and bin."""
    bins = F.array(*[f"{name}_bin" for name in SIGNALS])
    histogram = (
        _binned(baseline)
        .select("peer_group", F.posexplode(bins).alias("signal", "bin"))
        .groupBy("peer_group", "signal", "bin")
        .count()
    )
    # Apply add-one smoothing so that unseen bins get a finite score.
    counts = np.ones((_PEER_GROUPS, len(SIGNALS), _BINS))
    for peer_group, signal, bin_index, n_rows in histogram.collect():
        counts[peer_group, signal, bin_index] += n_rows
    rarity = np.log(counts.max(axis=2, keepdims=True) / counts)
    schema = build_schema(peer_group=INTEGER, rarity=ArrayType(ArrayType(DOUBLE)))
    return create_literal_dataframe(
        baseline.sparkSession, enumerate(rarity.tolist()), schema
    )
