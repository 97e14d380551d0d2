"""Helpers for reading a corpus, building document keys and joining per-document results."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word delimiters, for use in a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Replaces a null doc_id, so those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return split_at_spaces(F.regexp_replace(text, r"[\x09-\x0D]", " "))


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. A single literal character avoids the regex engine."""
    return F.array_remove(F.split(text, " "), "")


def document_key() -> Column:
    """Return a document's non-null join and sort key: a struct of its id and text hash."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    columns_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join per-document results to add or replace columns of ``documents``.

    ``results`` must have at most one row per ``document`` key. ``columns_fn`` receives that row as
    a struct, which is null for unmatched documents. Results scale with the corpus, so a sort-merge
    join is used regardless of size.
    """
    key = temp_column_name()
    result_col = temp_column_name()
    nested_df = results.select(
        F.col("document").alias(key), F.struct("*").alias(result_col)
    )
    joined_df = documents.withColumn(key, document_key()).join(
        nested_df.hint("merge"), key, "left"
    )
    return joined_df.withColumns(dict(columns_fn(F.col(result_col)))).drop(
        key, result_col
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a higher-order function for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
