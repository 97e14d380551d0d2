"""Skew-resistant joins between a large DataFrame and a lookup table.

A lookup within the session's ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so the large
side is not shuffled. A larger lookup uses a shuffle join: each hot key is salted across several
tasks, and only the lookup rows for that key are replicated to them.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.sketches import frequent_values
from tallywatch.schema import INTEGER, LONG, build_schema
from tallywatch.session import get_shuffle_partitions
from tallywatch.sources.folders import materialize
from tallywatch.sources.tables import create_literal_dataframe

# Target size of a hot key's salt buckets, as a fraction of an average shuffle partition.
_PIECE_SIZE = 0.25

# Target rows per salt bucket for each key and side of a many-to-many join.
PAIR_BLOCK_ROWS = 2_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold.

    The optimizer's estimate is based on input file sizes and ignores reductions from filters or
    aggregations, so a DataFrame that may grow with a large table never qualifies.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def materialise_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup with a large size estimate, so its actual size sets the join strategy.

    This is useful for lookups that reduce a large table to what is usually a few rows.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup that has few rows per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    return SkewedRows(df, on).join(lookup, how)


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    Each key is split into salt buckets on both sides, and every pair of buckets gets its own
    composite join key.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = [
        df.select(*on, F.lit(side).alias("_side")) for side, df in sides.items()
    ]
    salt_count_exprs = [
        F.ceil(F.count_if(F.col("_side") == side) / PAIR_BLOCK_ROWS).alias(side)
        for side in sides
    ]
    salt_counts = materialize(
        tagged_keys[0]
        .unionByName(tagged_keys[1])
        .groupBy(*on)
        .agg(*salt_count_exprs)
        .filter(F.least(*sides) > 0)
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(sides[side], salt_counts, on)
            .withColumn(side, F.pmod(F.xxhash64(*sides[side].columns), F.col(side)))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .repartition(get_shuffle_partitions(left.sparkSession), *on, *sides)
        )

    salted_left = salt_and_replicate("_left", "_right").hint("merge")
    return salted_left.join(salt_and_replicate("_right", "_left"), [*on, *sides]).drop(
        *sides
    )


class SkewedRows:
    """The large side of one or more lookup joins. Hot key detection runs at most once."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.rows = rows
        self.on = list(on)
        self._partitions = get_shuffle_partitions(rows.sparkSession)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        if fits_broadcast(lookup):
            return self.rows.join(F.broadcast(lookup), self.on, how)
        replicated_lookup = self._with_pieces(lookup).select(
            *lookup.columns,
            F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"),
        )
        return (
            self._dealt()
            .join(replicated_lookup, [*self.on, "_piece"], how)
            .drop("_piece")
        )

    def _dealt(self) -> DataFrame:
        # Unlike a random salt, this is deterministic across task retries. The partition ID
        # spreads identical rows across salt buckets.
        salt_hash = F.hash(*self.rows.columns).cast("long") + F.spark_partition_id()
        return self._with_pieces(self.rows).select(
            *self.rows.columns,
            F.pmod(salt_hash, F.col("_pieces")).cast("int").alias("_piece"),
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        is_hot_key = F.xxhash64(*self.on) == F.col("_hot_key")
        return df.join(F.broadcast(self._hot_keys), is_hot_key, "left").fillna(
            {"_pieces": 1}
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Hot key hashes and their salt counts, bounded by the ``frequent_values`` row limit."""
        key_hashes = self.rows.select(F.xxhash64(*self.on).alias("key"))
        salt_counts = [
            (key, math.ceil(count / total_rows * self._partitions / _PIECE_SIZE))
            for key, count, total_rows in frequent_values(key_hashes, "key").collect()
        ]
        hot_keys = [(key, count) for key, count in salt_counts if count > 1]
        return create_literal_dataframe(
            self.rows.sparkSession,
            hot_keys,
            build_schema(_hot_key=LONG, _pieces=INTEGER),
        )


class PinnedRows(SkewedRows):
    """The large side of repeated joins in an iterative job. Use it as a context manager.

    If a shuffle is needed, it runs once and the result is cached, so later joins shuffle only the
    lookup. Cached blocks lost to an executor failure are recomputed from ``rows``.
    """

    _pinned: DataFrame | None = None

    def _dealt(self) -> DataFrame:
        if self._pinned is None:
            join_keys = [*self.on, "_piece"]
            partitioned = super()._dealt().repartition(self._partitions, *join_keys)
            self._pinned = partitioned.sortWithinPartitions(*join_keys).persist()
            # The planner only uses a cache's partitioning after the cache is populated.
            self._pinned.count()
        return self._pinned

    def __enter__(self) -> "PinnedRows":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._pinned is not None:
            self._pinned.unpersist()
