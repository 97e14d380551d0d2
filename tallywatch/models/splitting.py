"""Stratified splits and folds with exact sizes, for rows without a unique key.

Each class is ranked in a pseudo-random order that depends only on the seed and the row values,
then assigned by systematic sampling. The result is therefore independent of file layout, and
heavily duplicated rows are split in the same proportions as all other rows.
"""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.models.features import ClassSizes, filter_valid_examples
from tallywatch.schema import BOOLEAN, INTEGER, LONG, RAW_COLUMNS, build_schema
from tallywatch.session import get_shuffle_partitions
from tallywatch.sources.tables import create_literal_dataframe

SEED = 42
TEST_SHARE = Fraction(1, 5)

_BUCKET_SCHEMA = build_schema(
    isfraud=INTEGER, bucket=LONG, offset=LONG, crowded=BOOLEAN
)
_BUCKETS_PER_PARTITION = 8
_COPIES_PER_CHUNK = 10_000


def stratified_split(
    transactions: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the valid examples with a ``split`` column set to ``train`` or ``test``."""
    return ranked_split(transactions, test_share, seed).drop("position")


def ranked_split(
    transactions: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Like :func:`stratified_split`, with ``position`` ranking the training rows of each class."""
    ranked, sizes = _rank_by_hash(filter_valid_examples(transactions), seed)
    test_sizes = held_out_sizes(sizes, test_share)
    is_test = _is_sampled(test_sizes, sizes)
    test_count = test_sizes.own_class()
    quotient = F.call_function(
        "div", _multiply_position(test_count, sizes), sizes.own_class()
    )
    # Position 0 is held out if any row is, plus one more row each time the quotient increases.
    test_rows_before = F.least(test_count, F.lit(1)) + quotient
    return ranked.withColumns(
        {
            "split": F.when(is_test, "test").otherwise("train"),
            "position": F.when(~is_test, F.col("position") - test_rows_before),
        }
    )


def stratified_sample(
    transactions: DataFrame, sample_sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Sample exactly the number of examples per class given by ``sample_sizes``."""
    ranked, sizes = _rank_by_hash(filter_valid_examples(transactions), seed)
    return sample_ranked(ranked, sample_sizes, sizes)


def sample_ranked(
    ranked: DataFrame, sample_sizes: ClassSizes, sizes: ClassSizes
) -> DataFrame:
    """Like :func:`stratified_sample`, but reuse an existing ``position`` to avoid a shuffle."""
    return ranked.filter(_is_sampled(sample_sizes, sizes)).drop("position")


def stratified_folds(
    transactions: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each valid example a 1-based ``fold``. Lower folds get each class's remainder."""
    ranked, _ = ranked_folds(transactions, num_folds, seed)
    return ranked.drop("position")


def ranked_folds(
    transactions: DataFrame,
    num_folds: int,
    seed: int = SEED,
    kept: Sequence[Column | str] = ("*",),
) -> tuple[DataFrame, ClassSizes]:
    """Like :func:`stratified_folds`, plus each row's ``position`` in its class and the class sizes.

    Only the ``kept`` columns, which must include the label, are sorted and returned.
    """
    ranked, sizes = _rank_by_hash(filter_valid_examples(transactions), seed, kept)
    return (
        ranked.withColumn("fold", (F.col("position") % num_folds + 1).cast("int")),
        sizes,
    )


def training_folds(ranked: DataFrame, fold: int, num_folds: int) -> DataFrame:
    """Exclude ``fold`` from :func:`ranked_folds` output and renumber ``position`` contiguously."""
    new_position = F.expr(f"position - (position + {num_folds - fold}) div {num_folds}")
    return ranked.filter(F.col("fold") != fold).withColumn("position", new_position)


def training_fold_sizes(sizes: ClassSizes, fold: int, num_folds: int) -> ClassSizes:
    """Compute the class sizes of the rows returned by :func:`training_folds`."""
    return ClassSizes(
        *(n - len(range(fold - 1, n, num_folds)) for n in (sizes.honest, sizes.fraud))
    )


def held_out_sizes(sizes: ClassSizes, test_share: Fraction = TEST_SHARE) -> ClassSizes:
    """Compute the test set's class sizes, rounding the total up and the fraud count half up."""
    test_count = math.ceil(sizes.total * test_share)
    fraud_count = math.floor(
        Fraction(test_count * sizes.fraud, sizes.total or 1) + Fraction(1, 2)
    )
    return ClassSizes(test_count - fraud_count, fraud_count)


def _is_sampled(sample_sizes: ClassSizes, sizes: ClassSizes) -> Column:
    """Check whether a row is in the systematic sample of its class.

    Exactly k of the positions 0 to n - 1, evenly spaced, satisfy position * k mod n < k.
    """
    sample_size = sample_sizes.own_class()
    return _multiply_position(sample_size, sizes) % sizes.own_class() < sample_size


def _multiply_position(count: Column, sizes: ClassSizes) -> Column:
    """Compute ``position * count`` exactly, using slower decimals only if a long could overflow."""
    return (
        F.col("position").cast("long" if sizes.total**2 < 2**63 else "decimal(19,0)")
        * count
    )


def _rank_by_hash(
    df: DataFrame, seed: int, kept: Sequence[Column | str] = ("*",)
) -> tuple[DataFrame, ClassSizes]:
    """Assign each row a 0-based ``position`` within its class, ordered by a hash of its values.

    The hash's leading bits form evenly sized buckets. One scan counts their rows to find each
    bucket's offset, and rows are then ranked only within their bucket. The number of buckets
    scales with the shuffle partition count, not the data size.
    """
    spark = df.sparkSession
    columns = df.select(*kept).columns
    bucket_bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark) - 1
    ).bit_length()
    hashed = df.select(*kept, _row_hash(seed).alias("draw")).withColumn(
        "bucket", F.shiftright("draw", 64 - bucket_bits)
    )

    bucket_counts = sorted(hashed.groupBy("isfraud", "bucket").count().collect())
    skew_threshold = (
        _COPIES_PER_CHUNK
        + 2 * sum(count for *_, count in bucket_counts) / 2**bucket_bits
    )
    buckets, class_counts = [], Counter()
    for label, bucket, count in bucket_counts:
        buckets.append((label, bucket, class_counts[label], count > skew_threshold))
        class_counts[label] += count

    with_offsets = hashed.join(
        F.broadcast(create_literal_dataframe(spark, buckets, _BUCKET_SCHEMA)),
        ["isfraud", "bucket"],
    )
    bucket_window = Window.partitionBy("isfraud", "bucket").orderBy("draw", *columns)
    position = F.col("offset") + F.row_number().over(bucket_window) - 1
    ranked = with_offsets.filter(~F.col("crowded")).select(
        *columns, position.alias("position")
    )
    if any(is_skewed for *_, is_skewed in buckets):
        # Only duplicate rows can skew a bucket, so rank them as a single row with a count.
        deduplicated = (
            with_offsets.filter("crowded")
            .groupBy(*with_offsets.columns)
            .agg(F.count("*").alias("copies"))
        )
        runs = deduplicated.withColumn(
            "end", F.col("offset") + F.sum("copies").over(bucket_window)
        )
        ranked = ranked.unionByName(_explode_runs(runs).select(*columns, "position"))
    return ranked, ClassSizes(class_counts[0], class_counts[1])


def _row_hash(seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(
        F.lit(seed), *RAW_COLUMNS, *[F.isnull(name) for name in RAW_COLUMNS]
    )


def _explode_runs(runs: DataFrame) -> DataFrame:
    """Explode runs to one row per ``position`` in ``[end - copies, end)``, in parallel chunks."""
    last_position = F.col("end") - 1
    chunk_starts = F.sequence(
        F.col("end") - F.col("copies"), last_position, F.lit(_COPIES_PER_CHUNK)
    )
    positions = F.sequence(
        "start", F.least(F.col("start") + _COPIES_PER_CHUNK - 1, last_position)
    )
    return (
        runs.withColumn("start", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(runs.sparkSession), "start")
        .withColumn("position", F.explode(positions))
    )
