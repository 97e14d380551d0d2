"""Vectorised 64-bit hashing of words, n-grams and shingle sets for batches of texts.

Words are byte sequences delimited by ASCII whitespace, with ASCII letters lowercased.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from tallywatch.llm.batches import (
    Ragged,
    to_binary_array,
    offsets_from_sizes,
    as_byte_view,
)

# 2**64 divided by the golden ratio: an odd multiplier that mixes each bit into the higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_IS_WORD_BYTE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
_LOWER_CASE = bytes(range(256)).lower()


def word_offsets(text_bytes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each word in a batch of texts."""
    in_word = np.frombuffer(text_bytes.values.tobytes().translate(_IS_WORD_BYTE), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bytes.bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_hashes(texts: pa.BinaryArray, pad_to: int = 0) -> Ragged:
    """Hash each text's words, padding to at least ``pad_to`` hashes unless it has no words."""
    text_bytes = as_byte_view(texts.cast(pa.binary()))
    starts, stops = word_offsets(text_bytes)
    word_bytes = np.frombuffer(
        text_bytes.values.tobytes().translate(_LOWER_CASE, _WHITESPACE_BYTES), np.uint8
    )
    words = to_binary_array(
        Ragged(word_bytes, offsets_from_sizes(stops - starts))
    ).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hash_lookup = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    hashes = Ragged(
        hash_lookup.take(words.indices.to_numpy()),
        np.searchsorted(starts, text_bytes.bounds),
    )

    pad_counts = np.where(hashes.sizes > 0, np.maximum(pad_to - hashes.sizes, 0), 0)
    if not pad_counts.any():
        return hashes
    pad_hash = np.uint64(xxhash.xxh3_64_intdigest(b""))
    padded = np.insert(
        hashes.values, np.repeat(hashes.bounds[1:], pad_counts), pad_hash
    )
    return Ragged(padded, offsets_from_sizes(hashes.sizes + pad_counts))


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + second


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_starts(words: Ragged, width: int) -> Ragged:
    """Return the start indices into ``words.values`` of each text's sliding windows."""
    window_counts = np.maximum(words.sizes - width + 1, 0)
    offsets = offsets_from_sizes(window_counts)
    shifts = np.repeat(words.bounds[:-1] - offsets[:-1], window_counts)
    return Ragged(np.arange(offsets[-1]) + shifts, offsets)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive hashes."""
    return reduce_windows(
        hashes, width, lambda left, right: chained(chained(left, right), left)
    )


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Return the hashes of each text's ``width``-word sliding windows, in order."""
    starts = window_starts(words, width)
    return Ragged(ngram_hashes(words.values, width)[starts.values], starts.bounds)


def shingle_sets(texts: pa.BinaryArray, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes.

    A non-blank text with fewer than ``width`` words forms one shingle.
    """
    shingles = window_hashes(word_hashes(texts, pad_to=width), width)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.bounds),
    )


def count_shared_shingles(sets: Ragged, row: int, other_rows: np.ndarray) -> np.ndarray:
    """Count the shingles ``row`` shares with each of ``other_rows``. The sets must be non-empty."""
    query_set = sets[row]
    other_sets = [sets[other_row] for other_row in other_rows]
    other_shingles = np.concatenate(other_sets)
    is_shared = (
        query_set.take(np.searchsorted(query_set, other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(
        is_shared,
        offsets_from_sizes([len(other) for other in other_sets])[:-1],
        dtype=np.int64,
    )
