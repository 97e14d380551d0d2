"""Rule-based document quality checks and host-level filtering by failure rate.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import (
    WHITESPACE_CHARS,
    bind,
    index_range,
    text_or_empty,
    split_words,
)
from tallywatch.llm.shuffles import materialise
from tallywatch.operators.joins import lookup_join
from tallywatch.sources.folders import frees_scratch

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 3

# The prior strength, a pseudo-count of documents, is clamped between 1 and this value.
_MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. The first two are the base rules."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_symbols_percent: int = 10
    max_dup_lines_percent: int = 30


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, defined by a mean and a pseudo-count of documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats_df: DataFrame) -> "BetaPrior":
        """Fit to per-host ``documents`` and ``failures`` by the method of moments (Kleinman, 1973).

        If the failure rates show no overdispersion, the maximum prior strength is used.
        """
        documents = F.col("documents").cast("double")
        failures = F.col("failures").cast("double")
        n_hosts, n_docs, n_failures, size_sq_sum, weighted_rate_sq_sum = (
            host_stats_df.agg(
                F.count("*"),
                F.sum(documents),
                F.sum(failures),
                F.sum(documents * documents),
                F.sum(failures * failures / documents),
            ).first()
        )
        if not n_hosts:
            return cls(0.0, _MAX_PRIOR_STRENGTH)
        mean = n_failures / n_docs
        variance = mean * (1 - mean)
        excess = weighted_rate_sq_sum - n_docs * mean**2 - variance * (n_hosts - 1)
        max_excess = variance * (n_docs - size_sq_sum / n_docs - (n_hosts - 1))
        if excess <= 0 or max_excess <= 0:
            return cls(mean, _MAX_PRIOR_STRENGTH)
        return cls(mean, min(max(max_excess / excess - 1, 1.0), _MAX_PRIOR_STRENGTH))

    def shrunk(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading ``www.``, or null if the URL is malformed."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


@frees_scratch
def judge_by_host(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    min_relative_pass_rate: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute document quality metrics, aggregate failures by host and join the results back.

    Each output row has the passthrough columns listed in ``carry``, plus:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, how many of
      those are in ``#*$%&|<>``; ``n_dup_lines``, the number of non-blank lines that duplicate an
      earlier line; and ``n_repeat_words``, the number of words covered by repeated trigrams.
    - ``base_failed`` if the text is too short or repetitive, and ``rule_failed`` if it fails the
      base rules or has too many symbols or duplicate lines.
    - ``host_failure_rate``, the host's fraction of ``rule_failed`` documents, shrunk towards the
      corpus rate so that a few bad pages do not exclude a small host.
    - ``host_kept`` if the host's pass rate is at least ``min_relative_pass_rate`` times the corpus
      pass rate, and ``kept`` if the host is kept and the document is not ``base_failed``.

    The text is scanned once and never shuffled. Null or empty texts have no words and fail, and
    long texts are not truncated. Null and empty hosts are grouped as one host. The host threshold
    is inclusive. Duplicate rows are all counted, null ids are preserved, and empty input returns
    no rows. Other columns are dropped, and output columns replace same-named ``carry`` columns.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics_df = materialise(
        documents.select(
            F.struct(*carry).alias("carried"),
            F.coalesce(host.cast("string"), F.lit("")).alias("host"),
            F.inline(
                F.transform(F.array(split_words(text_or_empty())), _compute_measures)
            ),
        )
    )
    base_failed = (F.col("n_words") < rules.min_words) | _exceeds_percent(
        "n_repeat_words", rules.max_repeat_words_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | _exceeds_percent("n_symbols", rules.max_symbols_percent, "word_chars")
        | _exceeds_percent("n_dup_lines", rules.max_dup_lines_percent, "n_lines")
    )
    host_stats_df = materialise(
        metrics_df.groupBy("host").agg(
            F.count("*").alias("documents"), F.count_if(rule_failed).alias("failures")
        )
    )
    prior = BetaPrior.fit(host_stats_df)
    failure_rate = prior.shrunk(F.col("failures"), F.col("documents"))
    host_kept = 1 - failure_rate >= min_relative_pass_rate * (1 - prior.mean)
    result_cols = {name: F.col(name) for name in MEASURES} | {
        "base_failed": base_failed,
        "kept": host_kept & ~base_failed,
        "rule_failed": rule_failed,
        "host": F.col("host"),
        "host_failure_rate": failure_rate,
        "host_kept": host_kept,
    }
    output_cols = {name: F.col("carried")[name] for name in carry} | result_cols
    return lookup_join(metrics_df, host_stats_df, ["host"]).select(
        *[column.alias(name) for name, column in output_cols.items()]
    )


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)


def _compute_measures(words: Column) -> Column:
    text = text_or_empty()
    without_symbols = F.regexp_replace(text, r"[#*$%&|<>]+", "")

    def build_metrics(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind(
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ),
        build_metrics,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting finds duplicates in O(n log n) for any text."""

    def build_ngram(pos: Column) -> Column:
        ngram_hash = F.xxhash64(
            *[words[pos + offset] for offset in range(_REPEAT_WINDOW)]
        )
        return F.struct(ngram_hash.alias("content"), pos.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, i + step)["content"] for step in (-1, 1)
            )
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(index_range(F.size(words) - _REPEAT_WINDOW + 1), build_ngram)
    return bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
