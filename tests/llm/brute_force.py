"""Brute-force reference implementations of the operators."""

import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import Rows, sort_distinct_rows


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None) -> set[tuple]:
    words = ascii_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_cluster_representatives(
    texts: Sequence[str | None], threshold: str
) -> list[int]:
    """Return the smallest index in each text's connected component, linked by Jaccard similarity."""
    shingle_sets, representatives = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    min_similarity = Fraction(threshold)
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted([representatives[i], representatives[j]])
            representatives = [low if rep == high else rep for rep in representatives]
    return representatives


def get_deduplicated_words(rows: Rows, window_size: int) -> dict[tuple, list[bytes]]:
    """Return each row's words after removing repeated windows and later near-duplicate paragraphs."""
    seen, removed, paragraphs = set(), set(), []
    for row in sort_distinct_rows(rows):
        words, start = ascii_words(row[1]), 0
        for i in range(len(words) - window_size + 1):
            if (window := tuple(words[i : i + window_size])) in seen:
                removed.update((row, pos) for pos in range(i, i + window_size))
            seen.add(window)
        for line in (row[1] or "").split("\n"):
            word_count = len(ascii_words(line))
            if word_count >= window_size:
                paragraphs.append(
                    (line, [(row, pos) for pos in range(start, start + word_count)])
                )
            start += word_count
    for i, rep in enumerate(
        find_cluster_representatives([line for line, _ in paragraphs], "0.8")
    ):
        removed.update(paragraphs[i][1] if rep != i else ())
    return {
        row: [
            word
            for pos, word in enumerate(ascii_words(row[1]))
            if (row, pos) not in removed
        ]
        for row in rows
    }


def repeated_lines(rows: Rows, min_run: int) -> dict[tuple, set[int]]:
    seen = set()
    removed = {row: set() for row in rows}
    for row in sort_distinct_rows(rows):
        lines = [line.encode().strip() for line in (row[1] or "").split("\n")]
        nonblank_line_nos = [line_no for line_no, line in enumerate(lines) if line]
        for i in range(len(nonblank_line_nos) - min_run + 1):
            run = nonblank_line_nos[i : i + min_run]
            if (content := tuple(lines[line_no] for line_no in run)) in seen:
                removed[row].update(range(run[0], run[-1] + 1))
            seen.add(content)
    return removed


def benchmark_overlap(text: str | None, items: Rows) -> tuple[bool, int, int | None]:
    """Find overlaps by checking every 13-word window at every alignment of each benchmark item."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
        matches_by_offset: dict[int, list[int]] = {}
        for pos, word in enumerate(words if len(item_words) >= 8 else ()):
            for item_pos in (
                item_pos
                for item_pos, item_word in enumerate(item_words)
                if item_word == word
            ):
                matches_by_offset.setdefault(pos - item_pos, []).append(pos)
        for positions in matches_by_offset.values():
            for start in positions:
                window_matches = [pos for pos in positions if start <= pos < start + 13]
                if len(window_matches) >= min(11, len(item_words)):
                    matched_positions.update(window_matches)
                    item_ids.add(item_id)
    return (
        bool(matched_positions),
        len(matched_positions),
        min(item_ids - {None}, default=None),
    )
