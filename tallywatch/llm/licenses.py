"""Licence text and notice detection using the Dice coefficient of word bigrams."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import apply_to_texts
from tallywatch.llm.license_templates import Template, standard_templates

_SENTENCE_END = re.compile(rb"\n|[.!?](?=\s)")
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81].", re.DOTALL)
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)

# Floating-point tolerance, so that a passage exactly on a bound is not pruned.
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences in each document and add match and summary columns.

    A passage is any span of consecutive sentences or lines, up to the full text. It matches a
    template if the Dice coefficient of their word bigram multisets is at least ``threshold``.
    Case and punctuation are ignored. When matches overlap, the highest-scoring one is kept; ties
    are broken by longest match, then earliest position, then licence name.

    ``license_matches`` lists the matches best first, each with its ``license``, ``terms``, ``dice``
    and the byte offsets ``start`` and ``stop``. The ``license``, ``terms`` and ``dice`` columns
    hold the best match, or null if there is none. ``licenses`` holds the sorted distinct names.

    Null or empty texts have no matches, and long texts are not truncated. Rows are scanned
    independently without a shuffle, so ids and duplicate rows do not affect the result. Empty
    input returns no rows. Other columns are preserved, including nulls, unless they share a name
    with one of the five output columns.
    """
    spark = documents.sparkSession
    resolved_templates = standard_templates() if templates is None else templates
    scanner = spark.sparkContext.broadcast(
        LicenseScanner(resolved_templates, threshold)
    )
    scan_expr = apply_to_texts(
        spark,
        lambda texts: pa.array(
            map(scanner.value.scan, texts.to_pylist()), pa.list_(_MATCH_TYPE)
        ),
        "array<struct<license: string, terms: string, dice: double, start: long, stop: long>>",
    )
    matches = F.col("license_matches")
    return documents.withColumn("license_matches", scan_expr).withColumns(
        {name: F.get(matches, 0)[name] for name in ("license", "terms", "dice")}
        | {"licenses": F.sort_array(F.array_distinct(matches["license"]))}
    )


def normalised_words(text: bytes) -> list[bytes]:
    """Split into alphanumeric words, lowercasing ASCII and normalising "licence" to "license"."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _MULTIBYTE_PUNCTUATION.sub(b" ", text)
    return text.translate(_NORMALISATION_TABLE).replace(b"licence", b"license").split()


@dataclass(frozen=True)
class _CompiledTemplate:
    template: Template
    bigrams: Counter
    size: int
    required: frozenset[bytes]


class LicenseScanner:
    """Matches passages against templates, pruning with lossless length and overlap filters.

    With ``r = threshold / (2 - threshold)``, a passage of ``n`` bigrams can match only a template
    of ``n * r`` to ``n / r`` bigrams, and the overlap must be at least ``r`` times the template's
    bigram count.
    """

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold) - _EPSILON
        self._by_required: dict[frozenset[bytes], list[_CompiledTemplate]] = (
            defaultdict(list)
        )
        self._known: set[tuple[bytes, bytes]] = set()
        for template in templates:
            bigrams = Counter(pairwise(normalised_words(template.text.encode())))
            if not bigrams:
                raise ValueError(
                    f"a template of {template.license} has under two words"
                )
            required = frozenset(normalised_words(template.required.encode()))
            pattern = _CompiledTemplate(template, bigrams, bigrams.total(), required)
            self._by_required[required].append(pattern)
            self._known.update(bigrams)
        self._required_words = frozenset().union(*self._by_required)

    def scan(self, text: bytes) -> list[tuple[str, str, float, int, int]]:
        """Return each match's licence, terms, Dice coefficient and byte offsets, best first."""
        patterns = self._candidates(normalised_words(text))
        if not patterns:
            return []
        offsets = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        spans = [
            (pos, end, normalised_words(text[pos:end]))
            for pos, end in pairwise(offsets)
        ]
        starts, stops, sentences = zip(
            *(span for span in spans if span[2]), strict=True
        )

        ranked_matches = sorted(
            (
                -dice,
                -overlap,
                first,
                last,
                pattern.template.license,
                pattern.template.terms,
            )
            for first in range(len(sentences))
            for last, pattern, overlap, dice in self._matches_from(
                first, sentences, patterns
            )
        )
        matches, covered_indices = [], set()
        for neg_dice, _, first, last, name, terms in ranked_matches:
            if covered_indices.isdisjoint(range(first, last + 1)):
                covered_indices.update(range(first, last + 1))
                matches.append((name, terms, -neg_dice, starts[first], stops[last]))
        return matches

    def _candidates(self, words: list[bytes]) -> list[_CompiledTemplate]:
        """Filter templates by required words and overlap with the full text, and sort by size."""
        bigrams = Counter(filter(self._known.__contains__, pairwise(words)))
        if not bigrams:
            return []
        keywords = self._required_words.intersection(words)
        max_overlap = bigrams.total()
        patterns = [
            pattern
            for required, group in self._by_required.items()
            if required <= keywords
            for pattern in group
            if max_overlap >= (min_overlap := pattern.size * self._ratio)
            and _count_shared_bigrams(pattern, bigrams) >= min_overlap
        ]
        return sorted(patterns, key=_pattern_size)

    def _matches_from(
        self,
        first: int,
        sentences: Sequence[list[bytes]],
        patterns: list[_CompiledTemplate],
    ) -> Iterator[tuple[int, _CompiledTemplate, int, float]]:
        """Yield matches starting at sentence ``first``, extending until no template can match."""
        words: list[bytes] = []
        bigrams: Counter = Counter()
        max_size = patterns[-1].size
        for last in range(first, len(sentences)):
            new_bigrams = pairwise(words[-1:] + sentences[last])
            bigrams.update(filter(self._known.__contains__, new_bigrams))
            words += sentences[last]
            size = len(words) - 1
            max_overlap = bigrams.total()
            if max(size, max_size + size - max_overlap) * self._ratio > max_size:
                return
            if max_overlap < size * self._ratio:
                continue
            low = bisect_left(patterns, size * self._ratio, key=_pattern_size)
            high = bisect_right(patterns, size / self._ratio, key=_pattern_size)
            for pattern in patterns[low:high]:
                overlap = _count_shared_bigrams(pattern, bigrams)
                dice = 2 * overlap / (size + pattern.size)
                if dice >= self._threshold and pattern.required.issubset(words):
                    yield last, pattern, overlap, dice


def _count_shared_bigrams(pattern: _CompiledTemplate, bigrams: Counter) -> int:
    common = pattern.bigrams.keys() & bigrams.keys()
    return sum(min(pattern.bigrams[bigram], bigrams[bigram]) for bigram in common)


def _pattern_size(pattern: _CompiledTemplate) -> int:
    return pattern.size
