"""Quantile binning of numeric features."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fine_bin(column: str) -> Column:
    """Map a value monotonically to one of at most 25,000 fixed log-scale bins, each 0.4% wide."""
    return F.floor(256 * F.signum(column) * F.log1p(1000 * F.abs(column))).alias("bin")


def quantile_bins(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> list[Transformer]:
    """Build pipeline stages that replace each column with its bin index, using up to ``bins`` bins.

    The bins have roughly equal frequency in ``rows``. They are built from exact counts of fine
    bins, so unlike those from a quantile sketch they do not depend on partitioning or row order.
    """
    column_window = Window.partitionBy("position")
    rows_before = F.sum("count").over(column_window.orderBy("bin")) - F.col("count")
    upper_bounds = (
        rows.select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .groupBy("position", fine_bin("value"))
        .agg(F.count("*").alias("count"), F.max("value").alias("end"))
        .withColumn(
            "quantile", F.floor(bins * rows_before / F.sum("count").over(column_window))
        )
        .groupBy("position", "quantile")
        .agg(F.max("end"))
        .collect()
    )
    splits = [[-math.inf] for _ in columns]
    for position, _, upper_bound in sorted(upper_bounds):
        splits[position].append(math.nextafter(upper_bound, math.inf))

    bin_cols = [f"{name}_bin" for name in columns]
    # Adding 0 strips the categorical metadata, which would let a tree ignore the bin order.
    ordinal_exprs = ", ".join(f"{name}_bin + 0 AS {name}" for name in columns)
    excluded_cols = ", ".join([*columns, *bin_cols])
    return [
        Bucketizer(
            inputCols=columns,
            outputCols=bin_cols,
            splitsArray=[[*bounds, math.inf] for bounds in splits],
        ),
        SQLTransformer(
            statement=f"SELECT {ordinal_exprs}, * EXCEPT ({excluded_cols}) FROM __THIS__"
        ),
    ]
