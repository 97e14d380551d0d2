"""Exact and fuzzy deduplication of long passages across a corpus."""

import re
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import Ragged, apply_to_texts, offsets_from_sizes
from tallywatch.llm.clustering import cluster_texts
from tallywatch.llm.corpus import WHITESPACE_CHARS, document_key, join_document_results
from tallywatch.llm.short_lines import nearly_repeated_spans
from tallywatch.llm.shuffles import materialise
from tallywatch.llm.sketches import MinHash
from tallywatch.llm.verbatim import repeated_spans
from tallywatch.sources.folders import frees_scratch

_WORD_WITH_WHITESPACE = re.compile(rb"\s*\S+\s*")


@frees_scratch
def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence of each.

    Passages have at least ``min_words`` words and are compared ignoring ASCII case. Three kinds
    are removed:

    - Every paragraph except the first in its cluster; see :func:`repeated_paragraphs`.
    - Exact duplicates of an earlier word sequence. These may cover a small part of a paragraph or
      span several, so paragraph-level comparison would miss them.
    - Near duplicates of an earlier run of short lines; see :func:`nearly_repeated_spans`.

    A line that loses all its words is removed along with its newline. ``n_removed_paragraphs``
    counts the first kind, ``n_removed_words`` covers all three, and ``has_repeats`` indicates
    whether anything was removed.

    Null, empty and short texts are returned unchanged, and long texts are not truncated.
    Occurrences are ordered by id, then by word position; null ids sort last and a text hash breaks
    ties. Duplicate rows are treated as one document and get the same result. Empty input gives
    empty output. Other columns are preserved unless they clash with the three added columns.
    """
    sketch = MinHash(threshold, shingle_words)
    texts = documents.select(document_key().alias("document"), "text")
    paragraphs = repeated_paragraphs(documents, min_words, sketch)
    spans = repeated_spans(texts, min_words).unionByName(
        nearly_repeated_spans(texts, min_words, sketch)
    )
    removals = materialise(
        paragraphs.select("document", "line")
        .unionByName(
            spans.select("document", F.array("start", "stop").alias("span")),
            allowMissingColumns=True,
        )
        .groupBy("document")
        .agg(F.collect_set("line").alias("lines"), F.collect_set("span").alias("spans"))
    )

    def build_columns(result: Column) -> dict[str, Column]:
        cleaned = apply_to_texts(
            documents.sparkSession,
            _remove_passages_batch,
            "struct<text: binary, removed: long>",
            *[F.coalesce(result[name], F.array()) for name in ("lines", "spans")],
        )
        return {
            "text": F.coalesce(cleaned["text"].cast("string"), "text"),
            "n_removed_paragraphs": F.zeroifnull(F.array_size(result["lines"])).cast(
                "long"
            ),
            "n_removed_words": cleaned["removed"],
            "has_repeats": result.isNotNull(),
        }

    return join_document_results(documents, removals, build_columns)


@frees_scratch
def repeated_paragraphs(
    documents: DataFrame, min_words: int, sketch: MinHash
) -> DataFrame:
    """Return the ``document`` and ``line`` of every paragraph except the ``first`` in its cluster.

    A paragraph is a line with at least ``min_words`` words. Two paragraphs match if they share a
    MinHash band and their exact Jaccard similarity meets the sketch's threshold. Clusters are the
    connected components of those matches.
    """
    has_min_words = F.col("text").rlike(
        f"^(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{{min_words}}}+"
    )
    lines = (
        documents.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .filter(F.octet_length("text") >= 2 * min_words - 1)
        .select(F.struct("document", "line").alias("place"), "text")
    )
    duplicates = cluster_texts(lines, sketch, only=has_min_words).filter(
        F.col("place") != F.col("first")
    )
    return materialise(duplicates.select("place.*", "first"))


def _remove_passages_batch(
    texts: pa.BinaryArray, lines: pa.ListArray, spans: pa.ListArray
) -> pa.StructArray:
    line_numbers = Ragged(
        lines.flatten().to_numpy(), offsets_from_sizes(lines.value_lengths())
    )
    endpoints = spans.flatten().flatten().to_numpy()
    word_spans = Ragged(
        endpoints.reshape(-1, 2), offsets_from_sizes(spans.value_lengths())
    )
    results = [(None, 0)] * len(texts)
    for row in np.flatnonzero(line_numbers.sizes + word_spans.sizes).tolist():
        results[row] = _remove_passages(
            texts[row].as_py(), line_numbers[row], word_spans[row]
        )
    return pa.array(results, pa.struct({"text": pa.binary(), "removed": pa.int64()}))


def _remove_passages(
    text: bytes, line_numbers: np.ndarray, spans: np.ndarray
) -> tuple[bytes, int]:
    """Remove the given lines and word spans, returning the new text and the removed word count."""
    lines = text.split(b"\n")
    line_offsets = offsets_from_sizes([len(line.split()) for line in lines])
    start_counts, stop_counts = (
        np.bincount(
            np.append(spans[:, side], line_offsets[line_numbers + side]),
            minlength=line_offsets[-1] + 1,
        )
        for side in (0, 1)
    )
    keep_mask = (np.cumsum(start_counts - stop_counts) == 0).tobytes()

    output_lines = []
    for line, (start, stop) in zip(lines, pairwise(line_offsets.tolist()), strict=True):
        line_mask = keep_mask[start:stop]
        if False not in line_mask:
            output_lines.append(line)
        elif True in line_mask:
            output_lines.append(
                b"".join(
                    compress(_WORD_WITH_WHITESPACE.findall(line), line_mask)
                ).rstrip()
            )
    return b"\n".join(output_lines), keep_mask.count(False)
