"""Approximate aggregates from fixed-size sketches, built in one scan without shuffling transactions.

Each input partition produces one sketch per group. Sketches are merged in two stages, so no single
task has to merge one from every partition, even with a million partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.periods import day_no
from tallywatch.schema import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MOST_FREQUENT = 1000

_PARTITIONS_PER_MERGE = 512
# Frequency error is at most 0.03% of the row count.
_TRACKED_VALUES = 10_000
# Rank error is about 0.02% of the group's row count at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# Distinct counts have a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
_ROLES = {"senders": "nameorig", "receivers": "namedest"}


def frequent_values(df: DataFrame, column: str) -> DataFrame:
    """Return the top ``MOST_FREQUENT`` non-null values with ``estimated_rows`` and ``all_rows``."""
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {MOST_FREQUENT})"
    return (
        df.filter(F.col(column).isNotNull())
        .select(F.col(column).alias("item"), _merge_group())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {_TRACKED_VALUES})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Merging zero sketches fails, so group by a constant to get no groups on empty input.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("rows").alias("all_rows"))
        .select(F.inline("top").alias(column, "estimated_rows"), "all_rows")
    )


def heavy_receivers(transactions: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return receivers with an estimated ``min_share`` or more of transactions with a receiver."""
    if min_share * MOST_FREQUENT < 2:
        raise ValueError(f"shares below {2 / MOST_FREQUENT} need exact counts")
    return (
        frequent_values(transactions, "namedest")
        .filter(F.col("estimated_rows") >= min_share * F.col("all_rows"))
        .toDF("namedest", "estimated_txn", "all_txn")
    )


def amount_quantiles(
    transactions: DataFrame,
    group_cols: Sequence[str] = ("type", "isfraud"),
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Return approximate quantiles and the exact count of non-null amounts in each group.

    The KLL sketch stores integer cents, so every estimate is an amount that occurs in the group.
    """
    cents = (F.col("amount") * 100).cast("long").alias("cents")

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (quantile_cents.cast("decimal(19,0)") / 100).cast(MONEY)

    return (
        transactions.filter(F.col("amount").isNotNull())
        .select(*group_cols, cents, _merge_group())
        .groupBy(*group_cols, "merge_group")
        .agg(
            F.count("*").alias("total_txn"),
            F.kll_sketch_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("total_txn").alias("total_txn"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            *group_cols,
            "total_txn",
            *[estimate_quantile(q).alias(name) for name, q in quantiles.items()],
        )
    )


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return each day's transaction count and mergeable HLL sketches of senders and receivers."""
    # HLL sketches ignore empty strings, which are valid account names, so prefix every name.
    prefixed_names = [
        F.concat(F.lit("@"), column).alias(role) for role, column in _ROLES.items()
    ]
    return (
        transactions.filter(F.col("step").isNotNull())
        .select(day_no(), *prefixed_names, _merge_group())
        .groupBy("day_no", "merge_group")
        .agg(
            F.count("*").alias("total_txn"),
            *[
                F.hll_sketch_agg(role, _DISTINCT_SKETCH_BITS).alias(role)
                for role in _ROLES
            ],
        )
        .groupBy("day_no")
        .agg(
            F.sum("total_txn").alias("total_txn"),
            *[F.hll_union_agg(role).alias(role) for role in _ROLES],
        )
    )


def active_accounts(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct senders and receivers per day and over a trailing ``days``-day window."""
    is_current_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy((F.col("day_no") + F.col("age")).alias("day_no"))
        .agg(
            F.sum(F.when(is_current_day, F.col("total_txn"))).alias("total_txn"),
            *[
                estimate_distinct(F.when(is_current_day, F.col(role))).alias(role)
                for role in _ROLES
            ],
            *[
                estimate_distinct(F.col(role)).alias(f"{role}_{days}d")
                for role in _ROLES
            ],
        )
        .filter(F.col("total_txn").isNotNull())
    )


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE).alias("merge_group")
