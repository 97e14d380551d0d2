"""Detection of exact duplicate word windows at any offset within a paragraph.

Equivalent to grouping every window by its hash, but shuffles far fewer rows. A window's anchor
(minimizer) is the smallest hash among its short word n-grams, so identical windows share an anchor.
Consecutive windows with the same anchor form a span, which is shuffled as one row. A span with a
unique anchor contains no duplicates, and one that matches an earlier span is a full duplicate.
Only the remaining spans, at the edges of copied passages, are exploded into individual windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import apply_to_texts, to_list_array
from tallywatch.llm.shingles import (
    ngram_hashes,
    reduce_windows,
    window_hashes,
    window_starts,
    word_hashes,
)
from tallywatch.llm.shuffles import (
    bloom_filter_rows,
    find_duplicates_by_key,
    materialise,
    with_is_later,
)
from tallywatch.sources.folders import frees_scratch


@frees_scratch
def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Find the spans covered by windows of ``width`` words that duplicate an earlier window.

    ``texts`` has a sortable ``document`` key and a ``text``. The result has the ``document`` and
    the ``start`` and ``stop`` word offsets of each span. Spans may overlap.
    """
    sort_key = F.struct("document", "start")
    spans = materialise(
        with_is_later(_find_anchored_spans(texts, width), "digest", sort_key)
    )
    candidate_spans = find_duplicates_by_key(spans.filter(~F.col("is_later")), "anchor")
    windows = with_is_later(
        _expand_to_windows(candidate_spans, texts, width), "digest", sort_key
    )
    return (
        spans.unionByName(
            windows.withColumn("windows", F.lit(1)), allowMissingColumns=True
        )
        .filter("is_later")
        .select(
            "document",
            "start",
            (F.col("start") + F.col("windows") + width - 1).alias("stop"),
        )
    )


@frees_scratch
def _find_anchored_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once."""
    spans_col = apply_to_texts(
        texts.sparkSession,
        partial(_extract_spans, width),
        "array<struct<anchor: long, digest: long, start: int, windows: int>>",
    )
    spans_by_document = texts.select("document", spans_col.alias("stretches"))
    spans = materialise(spans_by_document).select("document", F.inline("stretches"))
    return materialise(find_duplicates_by_key(spans, "anchor").drop("occurrences"))


def _expand_to_windows(spans: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    starts = F.sequence("start", F.col("start") + F.col("windows") - 1)
    starts_by_document = materialise(
        spans.groupBy("document").agg(F.flatten(F.collect_set(starts)).alias("at"))
    )
    digests = apply_to_texts(
        texts.sparkSession, partial(_window_digests, width), "array<long>"
    )
    return materialise(
        bloom_filter_rows(texts, starts_by_document, "document")
        .join(starts_by_document, "document")
        .select("document", "at", digests.alias("digests"))
        .select("document", "digests", F.explode("at").alias("start"))
        .select("document", "start", F.get("digests", "start").alias("digest"))
    )


def _extract_spans(width: int, texts: pa.BinaryArray) -> pa.ListArray:
    words = word_hashes(texts)
    starts = window_starts(words, width)
    ngram_size = max(width // 3, 1)
    ngrams = ngram_hashes(words.values, ngram_size)
    anchor_indices = reduce_windows(
        np.arange(len(ngrams)),
        width - ngram_size + 1,
        lambda left, right: np.where(ngrams[left] <= ngrams[right], left, right),
    )[starts.values]

    span_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    offsets = np.searchsorted(span_starts, starts.bounds)
    digests = np.add.reduceat(
        ngram_hashes(words.values, width)[starts.values], span_starts
    )
    spans = pa.StructArray.from_arrays(
        [
            ngrams[anchor_indices[span_starts]].view(np.int64),
            digests.view(np.int64),
            span_starts - np.repeat(starts.bounds[:-1], np.diff(offsets)),
            np.diff(span_starts, append=len(anchor_indices)),
        ],
        ["anchor", "digest", "start", "windows"],
    )
    return to_list_array(spans, offsets)


def _window_digests(width: int, texts: pa.BinaryArray) -> pa.ListArray:
    return window_hashes(word_hashes(texts), width).signed().to_arrow()
