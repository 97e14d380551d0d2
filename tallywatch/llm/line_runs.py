"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Single lines and line pairs are too short for winnowing, so they are matched directly by hash.
Only built-in Spark functions are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import (
    WHITESPACE_CHARS,
    bind,
    document_key,
    index_range,
    temp_column_name,
    text_or_empty,
    join_document_results,
)
from tallywatch.llm.shuffles import find_duplicates_by_key, materialise, with_is_later
from tallywatch.sources.folders import frees_scratch

_LINE_WHITESPACE = " \t\x0b\x0c\r"


@frees_scratch
def remove_repeated_lines(
    documents: DataFrame, min_run: int = 3, window: int = 2, min_words: int = 3
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first occurrence.

    A duplicate run of at least ``min_run`` lines is always removed. A duplicate line or line pair
    is removed if it has at least ``min_words`` words, since shorter ones may match by chance. The
    defaults therefore remove every duplicate sequence of whole lines with three or more words.

    Lines are trimmed before comparison. Blank lines are ignored during matching and are removed
    only when inside a removed run. Adds the ``n_lines`` and ``n_removed_lines`` columns.

    Each n-gram of ``min_run - window + 1`` lines is hashed, and the minimum of every ``window``
    consecutive hashes becomes a fingerprint, so two copies of a run always share one. Each
    fingerprint match is expanded into all candidate runs of ``min_run`` lines that contain it, and
    each candidate is compared with its earliest occurrence. Overlapping candidates cover longer
    runs. There is no pairwise comparison, so a run with a million copies costs a million rows. A
    larger ``window`` shuffles fewer, less selective fingerprints without changing the result.

    Null text stays null and, like empty text, counts as one blank line. Long texts are not
    truncated. Occurrences are ordered by id, then by line; null ids sort last and a text hash
    breaks ties. Duplicate rows are treated as one document and get the same result. Empty input
    gives empty output. Other columns are preserved unless they clash with the two added columns.
    """
    return join_document_results(
        documents,
        _find_duplicate_lines(documents, min_run, window, min_words),
        lambda result: {
            "text": _remaining_text(result),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_removed_lines": F.zeroifnull(F.array_size(result["lines"])).cast("long"),
        },
    )


@frees_scratch
def drop_repeated_lines(
    documents: DataFrame, min_run: int = 3, window: int = 2, min_words: int = 3
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit the counts and drop rows that lose all words."""
    emptied_col = temp_column_name()

    def build_columns(result: Column) -> dict[str, Column]:
        remaining = _remaining_text(result)
        return {
            "text": remaining,
            emptied_col: result.isNotNull()
            & ~remaining.rlike(f"[^{WHITESPACE_CHARS}]"),
        }

    duplicates = _find_duplicate_lines(documents, min_run, window, min_words)
    cleaned = join_document_results(documents, duplicates, build_columns)
    return cleaned.filter(~F.col(emptied_col)).drop(emptied_col)


def _find_duplicate_lines(
    documents: DataFrame, min_run: int, window: int, min_words: int
) -> DataFrame:
    """Return the indices of the ``lines`` to remove for each ``document`` that has duplicates."""
    if not 1 <= window <= min_run:
        raise ValueError("the window must be between 1 and min_run")
    fingerprints = bind(
        _non_blank_lines(), lambda lines: _fingerprints(lines, min_run, window)
    )
    keyed = documents.select(document_key().alias("document"), "text")
    matches = find_duplicates_by_key(
        materialise(keyed.select("document", F.inline(fingerprints))), "fingerprint"
    )
    long_runs = matches.select(
        "document", F.inline(_candidate_runs(F.col("context"), min_run))
    )
    short_runs = find_duplicates_by_key(
        materialise(keyed.select("document", F.inline(_short_runs(min_words)))), "run"
    )
    runs = materialise(long_runs.unionByName(short_runs.drop("occurrences")))
    return materialise(
        with_is_later(runs, "run", F.struct("document", "first"))
        .filter("is_later")
        .groupBy("document")
        .agg(
            F.array_distinct(
                F.flatten(F.collect_set(F.sequence("first", "last")))
            ).alias("lines")
        )
    )


def _non_blank_lines() -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line."""
    lines = F.transform(
        _split_lines(),
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_LINE_WHITESPACE))).alias("hash"),
        ),
    )
    return F.filter(lines, lambda line: line["hash"] != F.xxhash64(F.lit("")))


def _fingerprints(lines: Column, min_run: int, window: int) -> Column:
    """Return each window minimum once, with the lines its candidate runs span as ``context``."""
    ngram_size = min_run - window + 1
    ngram_hashes = F.transform(
        index_range(F.size(lines) - ngram_size + 1),
        lambda index: F.xxhash64(F.slice(lines, index + 1, ngram_size)["hash"]),
    )

    def select_fingerprints(hashes: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            window_hashes = F.slice(hashes, start + 1, window)
            return (
                start
                + F.array_position(window_hashes, F.array_min(window_hashes)).cast(
                    "int"
                )
                - 1
            )

        def with_context(index: Column) -> Column:
            context_start = F.greatest(index - window + 1, F.lit(0))
            context = F.slice(lines, context_start + 1, index + min_run - context_start)
            return F.struct(
                hashes[index].alias("fingerprint"), context.alias("context")
            )

        min_indices = F.transform(
            index_range(F.size(hashes) - window + 1), window_argmin
        )
        return F.transform(F.array_distinct(min_indices), with_context)

    return bind(ngram_hashes, select_fingerprints)


def _candidate_runs(context: Column, min_run: int) -> Column:
    """Return the hash and first and last line numbers of each ``min_run``-line run in a context."""
    return F.transform(
        index_range(F.size(context) - min_run + 1),
        lambda index: F.struct(
            F.xxhash64(F.slice(context, index + 1, min_run)["hash"]).alias("run"),
            context[index]["number"].alias("first"),
            context[index + min_run - 1]["number"].alias("last"),
        ),
    )


def _short_runs(min_words: int) -> Column:
    """Like :func:`_candidate_runs`, for lines and line pairs with at least ``min_words`` words."""

    def count_words(line: Column) -> Column:
        # Limit the split, since counts above min_words are not needed.
        return F.size(
            F.split(
                F.btrim(line, F.lit(_LINE_WHITESPACE)),
                f"[{WHITESPACE_CHARS}]+",
                min_words,
            )
        )

    def build_runs(lines: Column, counts: Column) -> Column:
        singles = _candidate_runs(lines, 1)
        pairs = _candidate_runs(lines, 2)
        return F.concat(
            F.filter(singles, lambda run: counts[run["first"]] >= min_words),
            F.filter(
                pairs,
                lambda run: counts[run["first"]] + counts[run["last"]] >= min_words,
            ),
        )

    word_counts = F.transform(_split_lines(), count_words)
    return bind(
        _non_blank_lines(),
        lambda lines: bind(word_counts, lambda counts: build_runs(lines, counts)),
    )


def _remaining_text(result: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(index_range(F.size(lines)), result["lines"])
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(result.isNull(), F.col("text")).otherwise(
        bind(_split_lines(), join_remaining_lines)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")
