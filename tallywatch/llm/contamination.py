"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words selected by a fixed mask, so it is unaffected by substitutions at
skipped positions. Uses only built-in Spark functions; no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import (
    document_key,
    index_range,
    split_at_spaces,
    text_or_empty,
    join_document_results,
)
from tallywatch.llm.shuffles import bloom_filter_rows, materialise, without
from tallywatch.sources.folders import frees_scratch

# Space and a-z come first so that most characters are resolved without a Unicode lookup.
_NON_WORD_PATTERN = r"[^ a-z\p{L}\p{N}\p{M}]"


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned words have at most ``substitutions`` mismatches.

    Positions beyond the end of a text count as mismatches. Benchmark items too short to meet this
    rule must match in full, and items under ``min_item_words`` words are ignored as insufficient
    evidence. In a mask, 1 marks a hashed word and 0 a skipped word. The masks must be lossless:
    for any set of substitutions, at least one mask must fit in the window and avoid all of them.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        if any(
            mask[0] + mask[-1] != "11" or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError("a mask must start and end with 1 and fit into the window")
        if not any(
            "0" not in mask and len(mask) <= self.min_item_words for mask in self.masks
        ):
            raise ValueError("short items need a mask without gaps that fits into them")
        if self.lead + self.window > 63:
            raise ValueError(
                "the window is too wide to be compared as one 64-bit pattern"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks miss substitutions at {mismatches}")

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the hashed words in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in its window."""
        return self.window - min(map(len, self.masks))


@frees_scratch
def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_matched_words`` and the smallest matched ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized into lowercase
    alphanumeric words, so matching ignores case, punctuation and line breaks. Every overlap that
    satisfies ``rule`` is found; ``n_matched_words`` counts the document's matching words in them.

    Null, empty and blank texts never match on either side, and long texts are not truncated. Items
    with a null id still count as contamination. Duplicate items count once, duplicate rows get the
    same result, and a null ``doc_id`` is treated like any other. An empty benchmark flags no
    documents, and an empty corpus returns no rows. Other columns are preserved unless they share a
    name with one of the three output columns.
    """
    return join_document_results(
        documents,
        _find_overlaps(documents, benchmark, rule),
        lambda overlap: {
            "contaminated": overlap.isNotNull(),
            "n_matched_words": F.zeroifnull(overlap["words"]),
            "item_id": overlap["item_id"],
        },
    )


@frees_scratch
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag, preserving the input schema."""
    return without(documents, _find_overlaps(documents, benchmark, rule))


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per contaminated document.

    Corpus seeds are filtered map-side with a fixed-size broadcast Bloom filter, so only likely
    matches are shuffled. Each candidate includes just the context words needed to verify it.
    """
    index_df = materialise(_build_benchmark_index(benchmark, rule))
    hashed_df = documents.select(
        document_key().alias("document"), _padded_word_hashes(rule, 0)
    )
    candidates_df = (
        bloom_filter_rows(_with_seeds(hashed_df, rule), index_df, "seed")
        .select("document", "at", "seed", _seed_context(rule).alias("found"))
        .join(index_df, "seed")
    )
    match_bits = [
        F.shiftleft((F.col("found")[pos] == F.col("expected")[pos]).cast("long"), pos)
        for pos in range(rule.lead + rule.window)
    ]
    windows = [
        F.col("agreeing").bitwiseAND((2**rule.window - 1) << start)
        for start in range(rule.lead + 1)
    ]
    verified_bits = [
        F.when(F.bit_count(w) >= F.col("needed"), w).otherwise(0) for w in windows
    ]
    matched_positions = F.filter(
        F.sequence("at", F.col("at") + rule.lead + rule.window - 1),
        lambda pos: F.bit_get("verified", pos - F.col("at")) == 1,
    )
    return materialise(
        candidates_df.withColumn("agreeing", _bitwise_or(match_bits))
        .withColumn("verified", _bitwise_or(verified_bits))
        .groupBy("document", "at")
        .agg(
            F.bit_or("verified").alias("verified"),
            F.min(F.when(F.col("verified") != 0, F.col("item_id"))).alias("item_id"),
        )
        .select("document", "item_id", F.explode(matched_positions).alias("word"))
        .groupBy("document")
        .agg(F.count_distinct("word").alias("words"), F.min("item_id").alias("item_id"))
    )


def _build_benchmark_index(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Index each ``seed`` with its context (``expected``) and minimum match count (``needed``)."""
    n_words = F.size("words") - rule.lead - rule.window
    return (
        _with_seeds(benchmark.select("item_id", _padded_word_hashes(rule, 1)), rule)
        .filter(n_words >= rule.min_item_words)
        .groupBy(
            "seed",
            _seed_context(rule).alias("expected"),
            F.least(n_words, F.lit(rule.window - rule.substitutions)).alias("needed"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _padded_word_hashes(rule: OverlapRule, pad_value: int) -> Column:
    """Return padded word hashes. ``pad_value`` must differ between corpus and benchmark."""
    words = split_at_spaces(
        F.regexp_replace(F.lower(text_or_empty()), _NON_WORD_PATTERN, " ")
    )
    padding = F.lit(pad_value).cast("long")
    return F.concat(
        F.array_repeat(padding, rule.lead),
        F.transform(words, lambda word: F.xxhash64(word)),
        F.array_repeat(padding, rule.window),
    ).alias("words")


def _with_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode to one row per word and mask, adding the word position ``at`` and its ``seed``."""
    words, pos = F.col("words"), F.col("at")
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *[words[pos + (rule.lead + offset)] for offset in offsets],
        )
        for mask_index, offsets in enumerate(rule.offsets)
    ]
    starts = index_range(F.size(words) - rule.lead - rule.window)
    return df.withColumn("at", F.explode(starts)).withColumn(
        "seed", F.explode(F.array(*seeds))
    )


def _seed_context(rule: OverlapRule) -> Column:
    return F.slice("words", F.col("at") + 1, rule.lead + rule.window)


def _bitwise_or(bitmasks: list[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), bitmasks)
