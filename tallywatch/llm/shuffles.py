"""Helpers for materialising intermediate DataFrames and grouping by heavily skewed keys.

A group is never collected into a single task. It is aggregated map-side, and the aggregate is
materialised and joined back. Materialising makes both sides of that join plain shuffles, the plan
shape that adaptive query execution (AQE) needs to split a skewed partition across tasks.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import document_key, temp_column_name
from tallywatch.session import settings
from tallywatch.sources.folders import frees_scratch, materialize

# Broadcast Bloom filter size in 64-bit words, one per row. Stays selective up to 20 million keys.
FILTER_WORDS = 2**20

_WHILE_STORING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder, clean up its shuffle files and read it back."""
    with settings(df.sparkSession, _WHILE_STORING):
        return materialize(df)


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    The Bloom filter has at most ``FILTER_WORDS`` rows regardless of the number of keys; more keys
    only raise the false positive rate. Follow this with an exact join to remove false positives.
    """
    return _split_by_bloom_filter(df, keys_df, key)[0]


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``document`` column of ``excluded``.

    Documents that miss the Bloom filter skip the exact join, so little text is shuffled when there
    are few exclusions.
    """
    key = temp_column_name()
    excluded_col = temp_column_name()
    keys_df = excluded.select(
        F.col("document").alias(key), F.lit(True).alias(excluded_col)
    )
    candidates, unmatched = _split_by_bloom_filter(
        documents.withColumn(key, document_key()), keys_df, key
    )
    # Avoid an anti join: the optimiser would push it below the filter and shuffle every text.
    false_positives = candidates.join(keys_df.hint("merge"), key, "left").filter(
        F.col(excluded_col).isNull()
    )
    return unmatched.drop(key).union(false_positives.drop(key, excluded_col))


def find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with its count in ``occurrences``.

    ``df`` is scanned twice. For rows with a unique key, usually only the key is shuffled.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("occurrences"))
    duplicate_keys = materialise(counts.filter(F.col("occurrences") > 1))
    return bloom_filter_rows(df, duplicate_keys, key).join(duplicate_keys, key)


def with_is_later(df: DataFrame, key: str, position: Column) -> DataFrame:
    """Add ``is_later``, which is true if the row's ``key`` also occurs at an earlier ``position``."""
    key_stats = df.groupBy(key).agg(
        F.min(position).alias("_first"), F.count("*").alias("_rows")
    )
    first_occurrences = materialise(key_stats.filter(F.col("_rows") > 1).drop("_rows"))
    is_later = F.coalesce(position > F.col("_first"), F.lit(False))
    return (
        df.join(first_occurrences, key, "left")
        .withColumn("is_later", is_later)
        .drop("_first")
    )


def run_in_batches(
    documents: DataFrame, job: Callable[[DataFrame], DataFrame], n_batches: int
) -> DataFrame:
    """Run a per-document job on hash-partitioned batches in sequence and union the results.

    Each document belongs to exactly one batch. Shuffle files and scratch tables are cleaned up
    between batches, which divides peak disk usage by ``n_batches`` at the cost of a scan per batch.
    """

    @frees_scratch
    def run_batch(batch_index: int) -> DataFrame:
        return materialise(
            job(
                documents.filter(
                    F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)) == batch_index
                )
            )
        )

    return reduce(lambda acc, df: acc.unionByName(df), map(run_batch, range(n_batches)))


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite misses using a Bloom filter of ``keys_df``."""
    hash_col = temp_column_name()
    word_index_col = temp_column_name()
    bits_col = temp_column_name()
    one = F.lit(1).cast("long")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [
            F.call_function("shiftleft", one, _extract_bits(F.col(hash_col), shift, 6))
            for shift in (40, 46, 52)
        ],
    )

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        with_hash = input_df.withColumn(hash_col, F.xxhash64(key))
        return with_hash.withColumn(
            word_index_col, F.col(hash_col).bitwiseAND(FILTER_WORDS - 1)
        )

    bloom_filter = (
        add_hash_columns(keys_df)
        .groupBy(word_index_col)
        .agg(F.bit_or(bitmask).alias(bits_col))
    )
    probed = add_hash_columns(df).join(
        F.broadcast(bloom_filter), word_index_col, "left"
    )
    might_contain = F.col(bits_col).bitwiseAND(bitmask) == bitmask
    candidates = probed.filter(might_contain)
    unmatched = probed.filter(~might_contain.eqNullSafe(True))
    return candidates.drop(hash_col, word_index_col, bits_col), unmatched.drop(
        hash_col, word_index_col, bits_col
    )


def _extract_bits(value: Column, shift: int, count: int) -> Column:
    return F.shiftright(value, shift).bitwiseAND(2**count - 1).cast("int")
