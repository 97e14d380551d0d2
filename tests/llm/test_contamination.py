"""Tests that benchmark passages are detected with up to two substitutions and no false positives."""

import random
from itertools import combinations

import pytest

from tallywatch.llm.contamination import OverlapRule, mark_contaminated
from tests.comparing import assert_same_rows
from tests.llm.brute_force import benchmark_overlap
from tests.llm.corpora import (
    collect_results,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


def test_overlaps_match_brute_force_reference(spark, as_if_large):
    question = generate_text("question", 40)
    window = generate_text("window", 13)
    min_length_text = generate_text("short", 8)
    too_short_text = generate_text("tiny", 7)
    null_id_text = generate_text("unnamed", 20)
    items = [
        (5, question),
        (4, question),
        (6, window),
        (7, min_length_text),
        (8, too_short_text),
        (None, null_id_text),
    ]
    items += [(9, None), (10, ""), items[0]]
    rng = random.Random(4)
    two_substitution_variants = [
        replace_words(window, positions) for positions in combinations(range(13), 2)
    ]
    random_variants = [
        replace_words(question, rng.sample(range(40), count)) for count in range(20)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *two_substitution_variants,
                *(
                    f"{generate_text(1, 30)} {variant} end"
                    for variant in random_variants
                ),
            ],
            start=100,
        ),
        (1, question.upper().replace(" ", ",\n")),
        (2, replace_words(window, [2, 6, 10])),
        (3, f"see {min_length_text}!"),
        (4, replace_words(min_length_text, [0])),
        (5, too_short_text),
        (6, null_id_text),
        (6, null_id_text),
        (None, question),
    ]
    result = mark_contaminated(
        documents(spark, rows, clashing=True), benchmark(spark, items)
    )
    actual = collect_results(result, ["contaminated", "n_matched_words", "item_id"])
    assert_same_rows(
        actual, [(*row, *benchmark_overlap(row[1], items)) for row in rows]
    )

    by_id = {doc_id: rest for doc_id, _, *rest in actual}
    assert all(
        by_id[100 + i] == [True, 11, 6] for i in range(len(two_substitution_variants))
    )
    assert [by_id[1], by_id[3], by_id[6]] == [
        [True, 40, 4],
        [True, 8, 7],
        [True, 20, None],
    ]
    assert all(by_id[doc_id] == [False, 0, None] for doc_id in (2, 4, 5))


def test_empty_benchmark_flags_no_documents(spark):
    result = mark_contaminated(
        documents(spark, [(1, "some text")]), benchmark(spark, [])
    )
    assert result.collect() == [(1, "some text", False, 0, None)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(substitutions=3)
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=OverlapRule.masks[:2])
