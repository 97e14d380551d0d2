"""Running totals over groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that, rows are first
range-partitioned by the sort order. Each range is summed independently, and groups that span
several ranges are offset by the subtotals of their preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.sources.folders import materialize


def assign_ranges(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add ``range_no``, the partition index in sort order.

    Spark resamples the range boundaries on each evaluation, so the result is materialized to keep
    them stable.
    """
    ranged_df = df.repartitionByRange(*order_cols).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(ranged_df)


def repartition_by_range_no(ranged_df: DataFrame) -> DataFrame:
    """Put each range in its own partition. Hash partitioning would give some tasks several ranges.

    ``ranged_df`` must be, or derive from, a result of :func:`assign_ranges`, which has one file
    per range.
    """
    return ranged_df.repartitionById(max(1, len(ranged_df.inputFiles())), "range_no")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` and ``all_<column>`` for each column in ``sum_cols``.

    These hold the group's cumulative sum through the current row and the group total, respectively.
    ``order_cols`` must be unique within a group, so aggregate ties first, and ``sum_cols`` must
    not contain nulls. Nulls in ``group_cols`` are treated as regular key values.
    """
    ranged_df = assign_ranges(df, [*group_cols, *order_cols])
    partition_cols = [*group_cols, "range_no"]
    offsets = _cross_range_totals(ranged_df, group_cols, sum_cols)
    joined = repartition_by_range_no(ranged_df).join(
        F.broadcast(offsets),
        [F.col(name).eqNullSafe(F.col(f"carried_{name}")) for name in partition_cols],
        "left",
    )
    total_window = Window.partitionBy(*partition_cols)
    running_window = total_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (F.sum(name).over(window) + F.zeroifnull(f"{offset_prefix}_{name}")).alias(
            f"{prefix}_{name}"
        )
        for name in sum_cols
        for prefix, window, offset_prefix in (
            ("running", running_window, "before"),
            ("all", total_window, "elsewhere"),
        )
    ]
    return joined.select(*df.columns, *totals)


def _cross_range_totals(
    ranged_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each range of a multi-range group, sum its preceding ranges and all its other ranges.

    Only the first and last group in a range can extend into another, so the result has at most
    two rows per shuffle partition, regardless of the number of groups.
    """
    partition_cols = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged_df.groupBy(*partition_cols)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *[F.col(name).alias(f"carried_{name}") for name in partition_cols],
            *[
                F.sum(name).over(preceding_window).alias(f"before_{name}")
                for name in sum_cols
            ],
            *[
                (F.sum(name).over(group_window) - F.col(name)).alias(
                    f"elsewhere_{name}"
                )
                for name in sum_cols
            ],
            F.count("*").over(group_window).alias("ranges"),
        )
        .filter(F.col("ranges") > 1)
    )
