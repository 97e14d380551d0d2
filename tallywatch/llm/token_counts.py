"""Exact token counts from a map-side, two-tier lookup.

A pre-token's token count is looked up in a broadcast table of the corpus's frequent pre-tokens,
falling back to the worker's cache, which calls the tokenizer on a cache miss.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import (
    Batches,
    apply_to_texts,
    offsets_from_sizes,
    as_byte_view,
    to_list_array,
    map_batches,
    iter_slices,
    text_bytes,
)
from tallywatch.llm.pretokens import require_byte_level, split_pretokens
from tallywatch.llm.vocabularies import CACHED_PIECE_BYTES, ID, Vocabulary
from tallywatch.session import get_shuffle_partitions

FREQUENT_PRETOKENS = 2**16

_SLOTS_PER_ENTRY = 8
_SUMMARY_SCHEMA = "piece array<binary>, count array<long>"
_MERGE_FAN_IN = 32


@dataclass(frozen=True)
class LengthTable:
    """A hash table mapping a pre-token's 64-bit hash to its token count, using 9 bytes per slot.

    Each slot holds one entry. On a slot collision, the less frequent pre-token is dropped.
    """

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: Sequence[bytes], vocabulary: Vocabulary) -> "LengthTable":
        """Build the table from pre-tokens sorted by descending frequency."""
        n_slots = _SLOTS_PER_ENTRY * len(pretokens) + 1
        table = cls(np.zeros(n_slots, np.uint64), np.zeros(n_slots, np.uint8))
        hashes = _hash_pretokens(pretokens)
        lengths = vocabulary.encoder().encode(pretokens).sizes
        slots, first_indices = np.unique(hashes % np.uint64(n_slots), return_index=True)
        table.hashes[slots] = hashes[first_indices]
        table.lengths[slots] = np.where(lengths < 256, lengths, 0)[first_indices]
        return table

    def lookup(self, pretokens: Sequence[bytes]) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        hashes = _hash_pretokens(pretokens)
        slots = hashes % np.uint64(len(self.hashes))
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], 0).astype(
            np.int64
        )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    top_pretokens: Sequence[bytes] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, using a byte-level ``tokenizers`` file.

    No special tokens are added, and a special token's string inside a text counts as that token.
    ``top_pretokens`` is a result of :func:`frequent_pretokens`. It only affects performance, so a
    result from an earlier crawl can be reused to skip the extra scan.

    Null or empty texts have zero bytes and tokens, and long texts are not truncated. Rows are
    counted independently, so ids, ties and duplicates have no effect. Empty input gives empty
    output. Other columns pass through, including nulls, unless a new column replaces them.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_file)
    require_byte_level(vocabulary)
    pretokens = (
        frequent_pretokens(documents) if top_pretokens is None else top_pretokens
    )
    table = spark.sparkContext.broadcast(LengthTable.of(pretokens, vocabulary))
    return documents.withColumns(
        {
            "n_bytes": F.length(text_bytes()).cast("long"),
            "n_tokens": apply_to_texts(
                spark, partial(_count_batch_tokens, vocabulary, table), "long"
            ),
        }
    )


def frequent_pretokens(
    documents: DataFrame, most: int = FREQUENT_PRETOKENS
) -> list[bytes]:
    """Return the corpus's approximate top ``most`` short pre-tokens, most frequent first.

    Each task reduces its partition to one bounded-size summary, and a tree aggregation merges them.
    """
    texts = documents.select(text_bytes().alias("text"))
    summaries = map_batches(texts, partial(_summarise_texts, most), _SUMMARY_SCHEMA)
    n_partitions = max(get_shuffle_partitions(documents.sparkSession), 2)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _MERGE_FAN_IN)
        summaries = map_batches(
            summaries.repartition(n_partitions),
            partial(_merge_summaries, most),
            _SUMMARY_SCHEMA,
        )
    return pc.list_flatten(summaries.select("piece").toArrow()["piece"]).to_pylist()


def _count_batch_tokens(
    vocabulary: Vocabulary, table: Broadcast, texts: pa.BinaryArray
) -> pa.Array:
    pretokens, offsets = split_pretokens(texts)
    distinct = pretokens.dictionary.to_pylist()
    lengths = table.value.lookup(distinct)
    miss_indices = np.flatnonzero(lengths == 0)
    packed = vocabulary.encoder().encode_cached(
        [distinct[i] for i in miss_indices.tolist()]
    )
    lengths[miss_indices] = as_byte_view(packed).sizes // ID.itemsize
    return pa.array(
        np.diff(offsets_from_sizes(lengths[pretokens.indices.to_numpy()])[offsets])
    )


def _summarise_texts(most: int, batches: Batches) -> Batches:
    def count_pretokens(texts: pa.BinaryArray) -> pa.Table:
        pretokens, _ = split_pretokens(texts)
        counts = pa.table(
            {"piece": pretokens.dictionary, "count": np.bincount(pretokens.indices)}
        )
        return counts.filter(
            as_byte_view(pretokens.dictionary).sizes <= CACHED_PIECE_BYTES
        )

    text_arrays = (batch["text"].cast(pa.binary()) for batch in batches)
    return _summarise_counts(
        (
            count_pretokens(texts[rows])
            for texts in text_arrays
            for rows in iter_slices(texts)
        ),
        most,
    )


def _merge_summaries(most: int, batches: Batches) -> Batches:
    rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    counts = (
        pa.table({name: row[name].flatten() for name in row.schema.names})
        for row in rows
    )
    return _summarise_counts(counts, most)


def _summarise_counts(counts: Iterable[pa.Table], most: int) -> Batches:
    """Yield at most one row of the top totals, approximate because small partial sums are pruned."""

    def aggregate_top_k(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("piece", use_threads=False)
        sums = grouped.aggregate([("count", "sum")]).select(["piece", "count_sum"])
        order = np.argsort(-sums["count_sum"].to_numpy(), kind="stable")
        return sums.take(order[:most]).rename_columns(["piece", "count"])

    buffer: list[pa.Table] = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) > 4 * most:
            buffer = [aggregate_top_k(buffer)]
    if buffer:
        top_k = aggregate_top_k(buffer)
        offsets = np.array([0, len(top_k)])
        list_arrays = [
            to_list_array(column.combine_chunks(), offsets) for column in top_k.columns
        ]
        yield pa.record_batch(list_arrays, top_k.column_names)


def _hash_pretokens(pretokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, pretokens), np.uint64, len(pretokens)
    )
