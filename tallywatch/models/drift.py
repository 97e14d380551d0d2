"""Feature drift between historical and live transactions.

Drift is measured as the exact Kolmogorov-Smirnov distance, the largest gap between the two
empirical CDFs. To avoid sorting every value of every feature, one scan counts the values in
fixed, narrow bins. This gives the exact gap at each bin's upper edge and an upper bound on the
gap inside it. Only the bins that could contain a larger gap are then sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.measures import ratio, total
from tallywatch.models.binning import fine_bin
from tallywatch.models.features import features, is_complete
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import with_running_totals
from tallywatch.schema import FEATURES, INTEGER, build_schema
from tallywatch.sources.folders import materialize
from tallywatch.sources.tables import create_literal_dataframe

_SIDES = ("history", "feed")
_BIN_KEYS = ["position", "bin"]


def feature_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each feature's complete-row count and mean per side, and KS distance ``max_gap``."""
    values = _values(history, "history").unionByName(_values(feed, "feed"))
    bin_counts = materialize(_bin_counts(values))
    edge_gaps = bin_counts.withColumn("gap", _cdf_gap(F.col("history"), F.col("feed")))
    all_features = create_literal_dataframe(
        history.sparkSession,
        [(i,) for i in range(len(FEATURES))],
        build_schema(position=INTEGER),
    )
    return (
        edge_gaps.unionByName(
            _within_bin_gaps(edge_gaps, values), allowMissingColumns=True
        )
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy(F.lit(list(FEATURES))[F.col("position")].alias("feature"))
        .agg(
            *[total(side).alias(f"{side}_rows") for side in _SIDES],
            *[
                ratio(F.sum(f"{side}_sum"), F.sum(side)).alias(f"{side}_mean")
                for side in _SIDES
            ],
            F.max("gap").alias("max_gap"),
        )
    )


def _values(transactions: DataFrame, side: str) -> DataFrame:
    """Unpivot complete transactions to one row per transaction and feature."""
    return (
        features(transactions.filter(is_complete()))
        .select(F.posexplode(F.array(*FEATURES)).alias("position", "value"))
        .withColumn("bin", fine_bin("value"))
        .withColumns({name: F.lit(int(name == side)) for name in _SIDES})
    )


def _bin_counts(values: DataFrame) -> DataFrame:
    """Count each side's rows per bin, in preceding bins and in total.

    A feature has at most 25,000 bins.
    """
    feature_window = Window.partitionBy("position")
    return (
        values.groupBy(*_BIN_KEYS)
        .agg(
            *[F.sum(side).alias(side) for side in _SIDES],
            *[
                F.sum(F.col("value") * F.col(side)).alias(f"{side}_sum")
                for side in _SIDES
            ],
            (F.min("value") < F.max("value")).alias("mixed"),
        )
        .withColumns(
            {f"{side}_all": F.sum(side).over(feature_window) for side in _SIDES}
        )
        .withColumns(
            {
                f"{side}_before": F.sum(side).over(feature_window.orderBy("bin"))
                - F.col(side)
                for side in _SIDES
            }
        )
    )


def _within_bin_gaps(edge_gaps: DataFrame, values: DataFrame) -> DataFrame:
    """Compute the CDF gap at every value in bins where it could exceed the largest edge gap."""
    zero = F.lit(0)
    gap_upper_bound = F.greatest(
        _cdf_gap(F.col("history"), zero), _cdf_gap(zero, F.col("feed"))
    )
    candidate_bins = (
        edge_gaps.withColumn(
            "widest_known", F.max("gap").over(Window.partitionBy("position"))
        )
        .filter(F.col("mixed") & (gap_upper_bound >= F.col("widest_known")))
        .select(
            *_BIN_KEYS,
            *[f"{side}_{suffix}" for side in _SIDES for suffix in ("before", "all")],
        )
    )
    value_counts = (
        lookup_join(values, candidate_bins, _BIN_KEYS)
        .groupBy(*candidate_bins.columns, "value")
        .agg(*[F.sum(side).alias(side) for side in _SIDES])
    )
    return with_running_totals(value_counts, _BIN_KEYS, ["value"], _SIDES).select(
        "position",
        _cdf_gap(F.col("running_history"), F.col("running_feed")).alias("gap"),
    )


def _cdf_gap(history_count: Column, feed_count: Column) -> Column:
    """Return the CDF gap at the given running counts within a bin, or null if a side is empty."""
    history_cdf = ratio(F.col("history_before") + history_count, "history_all")
    return F.abs(history_cdf - ratio(F.col("feed_before") + feed_count, "feed_all"))
