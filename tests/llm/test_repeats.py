"""Tests for passage-level and line-level deduplication."""

import random
from itertools import islice
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
import xxhash

from tallywatch.llm import short_lines
from tallywatch.llm.line_runs import drop_repeated_lines, remove_repeated_lines
from tallywatch.llm.passages import remove_repeated_passages
from tallywatch.llm.shingles import word_hashes
from tallywatch.llm.sketches import MinHash
from tests.comparing import assert_same_rows
from tests.llm.brute_force import ascii_words, repeated_lines, get_deduplicated_words
from tests.llm.corpora import (
    collect_results,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    words,
)


def test_removes_repeated_passages_and_keeps_first_occurrence(spark, as_if_large):
    paragraph = generate_text("paragraph", 90)
    passage = generate_text("passage", 50)
    short = generate_text("short", 49)
    rng, pool = random.Random(1), words("pool", 400)
    excerpts = [
        " ".join(
            [
                f"before{n}",
                *pool[(start := rng.randrange(350)) : start + rng.randint(20, 90)],
            ]
        )
        for n in range(25)
    ]
    rows = [
        *make_edge_case_rows(),
        (
            1,
            f"title\n{paragraph}\n{generate_text(1, 200)} {passage} {generate_text(2, 200)} {short}",
        ),
        (2, f"title\n\n{replace_words(paragraph, [45])}\nend"),
        (3, f"Kept,  and {passage.upper()} kept."),
        (4, f"other {short} other"),
        (5, "start " + passage.replace(" ", "\n", 3) + "\nfinish"),
        (6, "ha " * 120),
        (None, passage),
        *enumerate(excerpts, start=100),
    ]
    result = remove_repeated_passages(documents(spark, rows, clashing=True))
    actual = collect_results(
        result, ["n_removed_paragraphs", "n_removed_words", "has_repeats"]
    )

    expected_words = get_deduplicated_words(rows, 50)
    assert_same_rows(
        [
            (doc_id, ascii_words(text), n_removed)
            for doc_id, text, _, n_removed, _ in actual
        ],
        [
            (
                row[0],
                expected_words[row],
                len(ascii_words(row[1])) - len(expected_words[row]),
            )
            for row in rows
        ],
    )
    assert all(row[:2] in rows for row in actual if not row[-1])
    by_id = {doc_id: values for doc_id, *values in actual}
    assert by_id[2] == ["title\n\nend", 1, 90, True]
    assert by_id[3] == ["Kept,  and kept.", 0, 50, True]
    assert by_id[5] == ["start\nfinish", 0, 50, True]
    assert not by_id[1][-1] and not by_id[4][-1]


def test_removes_near_duplicate_short_lines_and_keeps_surrounding_text(
    spark, as_if_large
):
    def wrap_text(text: str, words_per_line: list[int]) -> str:
        word_iter = iter(text.split())
        return "\n".join(
            " ".join(islice(word_iter, length)) for length in words_per_line
        )

    page = generate_text("page", 96)
    verse = generate_text("verse", 180)
    items = generate_text("items", 90)
    unique_text = wrap_text(generate_text("own", 120), [1] * 120)
    originals = [
        (1, wrap_text(page, [25, 48, 2, 21])),
        (2, f"{generate_text('intro', 31)}\n{wrap_text(verse, [9] * 20)}"),
        (3, wrap_text(items, [1] * 90)),
        (4, wrap_text(replace_words(page, range(5, 96, 12), "y"), [25, 48, 2, 21])),
        (5, wrap_text(generate_text("short", 49), [7] * 7)),
        (6, "new\n" + wrap_text(generate_text("short", 49), [7] * 7)),
    ]
    near_duplicates = [
        (7, wrap_text(replace_words(page, [25, 46]), [25, 48, 2, 21])),
        (
            8,
            f"my own title\n{wrap_text(replace_words(verse, [22, 67, 112, 157]), [9] * 20)}\nmy end",
        ),
        (9, f"{wrap_text(replace_words(items, [45]), [1] * 90)}\n{unique_text}"),
    ]
    result = remove_repeated_passages(documents(spark, [*originals, *near_duplicates]))
    assert_same_rows(
        result.select("doc_id", "text").collect(),
        [*originals, (7, ""), (8, "my own title\nmy end"), (9, unique_text)],
    )


def test_hashes_each_distinct_word_in_slice_once(monkeypatch):
    digest = xxhash.xxh3_64_intdigest
    digest_spy = MagicMock(wraps=digest)
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", digest_spy)
    texts = ["skipped", "", "Ab\x0bab\t" * 50 + "É\xa0", "ab", " \r\n", "c\x0cAB", ""]
    actual = word_hashes(pa.array([text.encode() for text in texts])[1:], pad_to=3)
    rows = [[], ["ab"] * 100 + ["É\xa0"], ["ab", "", ""], [], ["c", "ab", ""], []]
    assert actual.to_arrow().to_pylist() == [
        [digest(word.encode()) for word in row] for row in rows
    ]
    assert digest_spy.call_count == 4


def test_overlapping_units_do_not_count_as_a_collision():
    page = generate_text("items", 90).replace(" ", "\n").encode()
    texts = pa.array([page, b"", page, page + b"\n" + page])
    original, empty, duplicate, doubled = short_lines._sketched_units(
        50, MinHash(), texts
    ).to_pylist()

    def get_counted_keys(units: list[dict]) -> list[int]:
        return sorted(
            key for unit in units for key in unit["buckets"][: unit["n_counted"]]
        )

    assert (empty, duplicate) == ([], original)
    assert get_counted_keys(original) == sorted(
        {key for unit in original for key in unit["buckets"]}
    )
    assert all(
        get_counted_keys(doubled).count(key) > 1 for key in original[0]["buckets"]
    )


@pytest.mark.parametrize(("min_run", "window"), [(3, 2), (1, 1), (5, 4)])
def test_winnowing_finds_every_repeated_run(spark, as_if_large, min_run, window):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", " a\r", "", "d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        (None, texts[-1] + "\nown"),
        (70, "same\n" * 3000),
    ]
    removed_indices = repeated_lines(rows, min_run)

    def make_expected_row(row: tuple) -> tuple:
        doc_lines = (row[1] or "").split("\n")
        remaining_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices[row]
        )
        return (
            row[0],
            row[1] and remaining_text,
            len(doc_lines),
            len(removed_indices[row]),
        )

    result = remove_repeated_lines(
        documents(spark, rows, clashing=True), min_run, window
    )
    assert_same_rows(
        collect_results(result, ["n_lines", "n_removed_lines"]),
        map(make_expected_row, rows),
    )


def test_extends_repeated_run_in_both_directions_and_keeps_short_runs(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\n\na\n b\n\nc\nd\ne\ny"), (3, "a\nb\nx\nd\ne")]
    result = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result.collect(), [rows[0], (2, "x\n\ny"), rows[2]])


@pytest.mark.parametrize("operator", [remove_repeated_lines, drop_repeated_lines])
def test_removes_short_repeated_runs_with_at_least_three_words(
    spark, as_if_large, operator
):
    # Synthetic page fragments.
    footer = "All rights reserved."
    page = f"{generate_text(1, 200)}\n\n{generate_text(2, 200)}"
    cases = [
        (f"Yes.\n{footer}\nRead more\nHome", f"Yes.\n{footer}\nRead more\nHome"),
        (f"one\n\t{footer} \r\ntwo", "one\ntwo"),
        ("three\nRead more\n\nHome\nfour", "three\nfour"),
        ("Yes.\nfive\n Read more ", "Yes.\nfive\n Read more "),
        ("said\tit  twice\nsix\nsaid\tit  twice", "said\tit  twice\nsix"),
        (page, page),
        (page, ""),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    keeps_emptied_docs = operator is remove_repeated_lines
    assert_same_rows(
        operator(documents(spark, rows)).select("doc_id", "text").collect(),
        [
            (n, expected)
            for n, (_, expected) in enumerate(cases)
            if expected or keeps_emptied_docs
        ],
    )
