"""Language-independent text statistics used as features for a quality model."""

import math
import string

import numpy as np
import pyarrow as pa

from tallywatch.llm.shingles import ngram_hashes, word_hashes

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]{}",
    "separators": "|/\\-_=+~^`",
    "symbols": "#*$%&<>@",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "other_bytes",
    "short_words",
    "long_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "log_words",
    "log_word_length",
)

_CHAR_TO_CLASS = {
    ord(character): class_index
    for class_index, characters in enumerate(CHARACTER_CLASSES.values())
    for character in characters
}
_BYTE_TO_CLASS = bytes(
    _CHAR_TO_CLASS.get(byte, len(CHARACTER_CLASSES)) for byte in range(256)
)


def extract_features(texts: pa.BinaryArray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Ratios are square-rooted to spread small values."""
    words = word_hashes(texts)
    rows = [
        _extract_text_features(text, words[i])
        for i, text in enumerate(texts.to_pylist())
    ]
    return np.array(rows, np.float32).reshape(len(texts), len(FEATURES))


def _extract_text_features(text: bytes, words: np.ndarray) -> list[float]:
    byte_classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(byte_classes, minlength=len(CHARACTER_CLASSES) + 1)
    word_lengths = np.fromiter(map(len, text.split()), np.int64, len(words))
    _, frequencies = np.unique(words, return_counts=True)
    trigrams = np.sort(ngram_hashes(words, 3))
    word_counts = [
        np.count_nonzero((word_lengths > 1) & (word_lengths <= 4)),
        np.count_nonzero(word_lengths > 20),
        np.count_nonzero(words[1:] == words[:-1]),
        frequencies.max(initial=1) - 1,
        len(words) - len(frequencies),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    ]
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratios = [
        *(class_counts / max(len(text), 1)).tolist(),
        *(count / max(len(words), 1) for count in word_counts),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    length_stats = [len(words), word_lengths.sum() / max(len(words), 1)]
    return [*map(math.sqrt, ratios), *map(math.log1p, length_stats)]
