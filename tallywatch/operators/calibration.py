"""Exact isotonic calibration that maps model scores to observed fraud rates.

Uses the pool adjacent violators algorithm (PAVA), which merges adjacent scores until the fraud rate
is strictly increasing. Pooling order does not matter, so each score range is pooled in its own task
and the results are combined by tree reduction. Because the pooled rates are strictly increasing
fractions, n rows yield at most about n^(2/3) pools, and typically n^(1/3).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.measures import is_fraud, ratio
from tallywatch.operators.evaluation import filter_valid_scores
from tallywatch.operators.running import assign_ranges, repartition_by_range_no
from tallywatch.session import pickle_by_value, get_shuffle_partitions

_RANGES_PER_MERGE = 64


def calibrate(scores: DataFrame) -> DataFrame:
    """Return row counts and the ``calibrated`` probability for each model and distinct score."""
    counts = (
        filter_valid_scores(scores)
        .groupBy("model_name", "score")
        .agg(
            F.count("*").alias("total_rows"), F.count_if(is_fraud()).alias("fraud_rows")
        )
    )
    points = assign_ranges(counts, ["model_name", "score"])

    # Each pool is represented by its minimum score and the first and last range it spans.
    pools = repartition_by_range_no(points).withColumn(
        "last_range_no", F.col("range_no")
    )
    pools = _pool_within_ranges(pools, F.col("range_no"))
    ranges_per_group = 1
    while ranges_per_group < get_shuffle_partitions(scores.sparkSession):
        ranges_per_group *= _RANGES_PER_MERGE
        pools = _pool_within_ranges(
            pools, F.floor(F.col("range_no") / ranges_per_group)
        )

    pool_rates = pools.select(
        "model_name",
        "score",
        F.explode(F.sequence("range_no", "last_range_no")).alias("range_no"),
        ratio("fraud_rows", "total_rows").alias("level"),
    )
    score_window = Window.partitionBy("model_name", "range_no").orderBy("score")
    return (
        repartition_by_range_no(
            points.unionByName(pool_rates, allowMissingColumns=True)
        )
        .select(*counts.columns, F.max("level").over(score_window).alias("calibrated"))
        .where(F.col("total_rows").isNotNull())
    )


def _pool_within_ranges(pools: DataFrame, range_group: Column) -> DataFrame:
    return pools.groupBy("model_name", range_group).applyInPandas(
        pickle_by_value(_pool_adjacent_violators), pools.schema
    )


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    pools = pools.sort_values("score")
    fraud_counts = pools["fraud_rows"].to_numpy()
    row_counts = pools["total_rows"].to_numpy()
    # A pool can only start where the rate increases, so pre-aggregate runs to keep the loop short.
    run_starts = np.flatnonzero(np.diff(fraud_counts / row_counts, prepend=-1) > 0)
    runs = np.column_stack(
        [
            run_starts,
            np.add.reduceat(fraud_counts, run_starts),
            np.add.reduceat(row_counts, run_starts),
        ]
    )

    stack: list[tuple[int, int, int]] = []
    for start, run_frauds, run_rows in runs.tolist():
        while stack and stack[-1][1] * run_rows >= run_frauds * stack[-1][2]:
            start, prev_frauds, prev_rows = stack.pop()
            run_frauds = run_frauds + prev_frauds
            run_rows = run_rows + prev_rows
        stack.append((start, run_frauds, run_rows))

    pool_starts, fraud_rows, total_rows = np.array(stack).T
    return pools.iloc[pool_starts].assign(
        fraud_rows=fraud_rows,
        total_rows=total_rows,
        last_range_no=np.maximum.reduceat(
            pools["last_range_no"].to_numpy(), pool_starts
        ),
    )
