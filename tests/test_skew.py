"""Tests that joins and running totals stay correct and evenly partitioned under data skew."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.joins import (
    PinnedRows,
    fits_broadcast,
    lookup_join,
    materialise_if_large,
)
from tallywatch.operators.running import assign_ranges, with_running_totals
from tallywatch.session import settings
from tests.comparing import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 97 END")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def get_max_partition_share(df: DataFrame, partition=None) -> float:
    partition_ids = df.select(
        (F.spark_partition_id() if partition is None else partition).alias("task")
    )
    return (
        partition_ids.groupBy("task")
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    actual = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(actual.collect(), skewed.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_lookup_join_distributes_hot_and_null_keys(spark, skewed, columns):
    df = skewed.select(columns)
    lookup_df = spark.range(50).toDF("key")
    assert get_max_partition_share(df.join(lookup_df, "key", "left")) >= 0.5
    assert get_max_partition_share(lookup_join(df, lookup_df, ["key"], "left")) < 0.2


def test_pinned_rows_are_shuffled_once_and_unpersisted(spark, skewed):
    lookup_df = spark.range(50).toDF("key")
    with PinnedRows(skewed, ["key"]) as pinned:
        joined = pinned.join(lookup_df)
        plan_above_cache = (
            joined._jdf.queryExecution().executedPlan().toString().split("InMemory")[0]
        )
        assert "Exchange" not in plan_above_cache
        assert joined.count() == skewed.join(lookup_df, "key").count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_lookup_is_broadcast_based_on_materialized_size(spark):
    lookup_df = spark.range(5_000_000).select((F.col("id") % 3).alias("key")).distinct()
    assert not fits_broadcast(lookup_df)
    assert fits_broadcast(materialise_if_large(lookup_df))


@pytest.mark.parametrize("group", [["key"], []], ids=["by key", "overall"])
def test_running_totals_match_plain_window(skewed, group):
    df = skewed.withColumn("value", F.col("id") % 7)
    window = Window.partitionBy(group)
    expected = df.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("id"))),
        F.sum("value").over(window),
    )
    actual = with_running_totals(df, group, [F.desc("id")], ["value"])
    assert_same_rows(actual.collect(), expected.collect())


def test_range_partitioning_splits_large_group(skewed):
    assert (
        get_max_partition_share(assign_ranges(skewed, ["key", "id"]), F.col("range_no"))
        < 0.1
    )
