"""Near-duplicate detection for passages made of short lines.

Adjacent short lines are merged into units. A unit starts at every line, so two copies of a passage
have matching units regardless of the preceding text. Because units overlap, connected components
would transitively link duplicates to unique text. Each unit is therefore compared directly with
the earliest unit in each of its MinHash LSH buckets.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import (
    Ragged,
    apply_to_texts,
    offsets_from_sizes,
    as_byte_view,
    to_list_array,
    iter_slices,
)
from tallywatch.llm.shingles import chained, window_hashes, word_hashes, word_offsets
from tallywatch.llm.shuffles import bloom_filter_rows, materialise
from tallywatch.llm.sketches import MinHash
from tallywatch.sources.folders import frees_scratch

_UNIT_SCHEMA = (
    "struct<start: int, stop: int, text: binary, buckets: array<long>, n_counted: int>"
)


@frees_scratch
def nearly_repeated_spans(texts: DataFrame, width: int, sketch: MinHash) -> DataFrame:
    """Find runs of short lines (under ``width`` words each) that nearly duplicate an earlier run.

    ``texts`` must have a sortable ``document`` key and a ``text`` column. The result has the
    ``document`` and the ``start`` and ``stop`` word offsets of each span, from the first to the
    last shingle shared by the two units. Spans have at least ``width`` words and may overlap.
    """
    spark = texts.sparkSession
    unit_array = apply_to_texts(
        spark, partial(_sketched_units, width, sketch), f"array<{_UNIT_SCHEMA}>"
    )
    units = materialise(
        texts.select("document", F.inline(unit_array)).select(
            F.struct("document", "start", "stop").alias("place"),
            "text",
            "buckets",
            "n_counted",
        )
    )
    candidate_pairs = _find_collisions(units)
    positions = candidate_pairs.select(
        F.explode(F.array("place", "first")).alias("place")
    )
    candidate_texts = materialise(
        bloom_filter_rows(units.select("place", "text"), positions, "place").distinct()
    )
    shared_span = apply_to_texts(
        spark,
        partial(_shared_spans, sketch),
        "struct<start: int, stop: int>",
        F.col("earlier"),
    )
    spans = materialise(
        candidate_pairs.join(
            candidate_texts.toDF("first", "earlier").hint("merge"), "first"
        )
        .join(candidate_texts.hint("merge"), "place")
        .select("place", shared_span.alias("shared"))
    )
    return spans.filter(F.col("shared.stop") - F.col("shared.start") >= width).select(
        "place.document",
        *[
            (F.col("place.start") + F.col("shared")[endpoint]).alias(endpoint)
            for endpoint in ("start", "stop")
        ],
    )


@frees_scratch
def _find_collisions(units: DataFrame) -> DataFrame:
    """Pair each ``place`` with the ``first`` in each of its buckets, skipping overlapping pairs."""
    counted_buckets = units.select(
        F.explode(F.slice("buckets", 1, F.col("n_counted"))).alias("bucket")
    )
    shared_buckets = materialise(
        counted_buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    unit_buckets = units.select("place", F.explode("buckets").alias("bucket"))
    collisions = materialise(
        bloom_filter_rows(unit_buckets, shared_buckets, "bucket").join(
            shared_buckets.hint("merge"), "bucket"
        )
    )
    first_occurrences = materialise(
        collisions.groupBy("bucket")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .filter(_ends_before("first", "last"))
        .drop("last")
    )
    pairs = collisions.join(first_occurrences.hint("merge"), "bucket")
    return materialise(
        pairs.filter(_ends_before("first", "place")).drop("bucket").distinct()
    )


def _ends_before(left_col: str, right_col: str) -> Column:
    def get_position(span_col: str, endpoint: str) -> Column:
        return F.struct(
            F.col(f"{span_col}.document"), F.col(f"{span_col}.{endpoint}").alias("word")
        )

    return get_position(left_col, "stop") <= get_position(right_col, "start")


def _sketched_units(width: int, sketch: MinHash, texts: pa.BinaryArray) -> pa.ListArray:
    """Return each text's units with their LSH buckets.

    Only a unit's first ``n_counted`` buckets count towards a collision. In the rest, it overlaps
    the bucket's first unit from the same text, which is common for adjacent units.
    """
    units, offsets = _extract_units(width, texts)
    keys = np.concatenate(
        [
            _band_keys(sketch, units["text"][chunk])
            for chunk in iter_slices(units["text"])
        ]
    )
    _, first_indices, inverse = np.unique(
        chained(
            _row_indices(offsets).view(np.uint64)[:, None], keys.view(np.uint64)
        ).ravel(),
        return_index=True,
        return_inverse=True,
    )
    first_unit = first_indices[inverse].reshape(keys.shape) // sketch.bands
    unit_index = np.arange(len(keys))[:, None]
    is_counted = (first_unit == unit_index) | (
        units["stop"].to_numpy()[first_unit] <= units["start"].to_numpy()[unit_index]
    )
    ordered_keys = np.take_along_axis(
        keys, np.argsort(~is_counted, axis=1, kind="stable"), axis=1
    )
    buckets = Ragged(ordered_keys.ravel(), np.arange(len(keys) + 1) * sketch.bands)
    sketched_units = pa.StructArray.from_arrays(
        [*units.columns, buckets.to_arrow(), is_counted.sum(axis=1)],
        [*units.schema.names, "buckets", "n_counted"],
    )
    return to_list_array(sketched_units, offsets)


def _extract_units(
    width: int, texts: pa.BinaryArray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the units of all texts in order, and each text's offsets into them."""
    text_bytes = as_byte_view(texts)
    word_starts, word_stops = word_offsets(text_bytes)
    line_offsets = np.union1d(
        np.flatnonzero(text_bytes.values == ord("\n")), text_bytes.bounds
    )
    word_counts = np.diff(np.searchsorted(word_starts, line_offsets)).tolist()
    units_per_text = [
        list(_unit_bounds(word_counts[start_line:stop_line], width))
        for start_line, stop_line in pairwise(
            np.searchsorted(line_offsets, text_bytes.bounds).tolist()
        )
    ]
    offsets = offsets_from_sizes([len(units) for units in units_per_text])
    start, stop = (
        np.array([unit for units in units_per_text for unit in units], np.int64)
        .reshape(-1, 2)
        .T
    )

    base_index = np.searchsorted(word_starts, text_bytes.bounds)[_row_indices(offsets)]
    raw = text_bytes.values.tobytes()
    spans = map(
        slice,
        word_starts[base_index + start].tolist(),
        word_stops[base_index + stop - 1].tolist(),
    )
    unit_texts = pa.array([raw[span] for span in spans], pa.binary())
    return pa.record_batch({"start": start, "stop": stop, "text": unit_texts}), offsets


def _unit_bounds(word_counts: list[int], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start and stop word offsets of the units that begin at each short line.

    The units span the fewest lines needed to reach ``width`` and ``2 * width`` words. The longer
    unit tolerates closely spaced edits, and is truncated where the run of short lines ends.
    """
    offsets = [0]
    for is_short, run in groupby(
        filter(None, word_counts), lambda count: count < width
    ):
        offsets = list(accumulate(run, initial=offsets[-1]))
        for start in offsets if is_short else ():
            if start + width <= offsets[-1]:
                targets = start + width, min(start + 2 * width, offsets[-1])
                yield from sorted(
                    {
                        (start, offsets[bisect_left(offsets, target)])
                        for target in targets
                    }
                )


def _band_keys(sketch: MinHash, texts: pa.BinaryArray) -> np.ndarray:
    """Compute LSH band keys. MinHash needs neither sorted nor deduplicated shingles."""
    shingle_words = sketch.shingle_words
    shingles = window_hashes(word_hashes(texts, pad_to=shingle_words), shingle_words)
    return sketch.band_keys(sketch.signatures(shingles))


def _shared_spans(
    sketch: MinHash, texts: pa.BinaryArray, earlier: pa.Array
) -> pa.StructArray:
    """Return each text's word span from the first to the last shingle shared with ``earlier``.

    The span is empty if the pair is below the similarity threshold.
    """
    shingle_words = sketch.shingle_words
    n_pairs = len(texts)
    units = pa.concat_arrays([texts, earlier.cast(texts.type)]).dictionary_encode()
    shingle_lists = (
        window_hashes(word_hashes(units.dictionary), shingle_words)
        .to_arrow()
        .take(units.indices)
    )
    shingles = Ragged(
        shingle_lists.flatten().to_numpy(), shingle_lists.offsets.to_numpy()
    )
    pair_ids = _row_indices(shingles.bounds) % n_pairs
    encoded = pa.array(
        chained(pair_ids.view(np.uint64), shingles.values)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = len(encoded.dictionary)
    text_codes, earlier_codes = np.split(codes, [shingles.bounds[n_pairs]])
    in_text, in_earlier = (
        np.bincount(side, minlength=n_codes) > 0 for side in (text_codes, earlier_codes)
    )
    code_to_pair = np.empty(n_codes, np.int64)
    code_to_pair[codes] = pair_ids
    intersection_sizes = np.bincount(
        code_to_pair[in_text & in_earlier], minlength=n_pairs
    )
    union_sizes = np.bincount(code_to_pair, minlength=n_pairs)

    matches = np.flatnonzero(
        (intersection_sizes > 0) & sketch.is_similar(intersection_sizes, union_sizes)
    )
    shared_indices = np.flatnonzero(in_earlier[text_codes])
    offsets = shingles.bounds[matches]
    start, stop = np.zeros((2, n_pairs), np.int32)
    start[matches] = shared_indices[np.searchsorted(shared_indices, offsets)] - offsets
    stop[matches] = (
        shared_indices[
            np.searchsorted(shared_indices, shingles.bounds[matches + 1]) - 1
        ]
        - offsets
        + shingle_words
    )
    return pa.StructArray.from_arrays([start, stop], ["start", "stop"])


def _row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
