"""Tests for detecting license texts and notices, including lossless size-based pruning."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tallywatch.llm import license_templates as standard
from tallywatch.llm.licenses import LicenseScanner, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_results,
    documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(standard.standard_templates(), 0.8)


@pytest.mark.parametrize(
    ("passage", "expected"),
    [
        ("Released under the MIT Licence.", ["MIT"]),
        ("LICENSED UNDER THE “APACHE LICENSE”, VERSION 2.0.", ["Apache-2.0"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "Released under the GNU Lesser General Public License, version 2.1.",
            ["LGPL-2.1"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("The photo is licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        (standard.MIT_TEXT.replace("Software", "Work").replace("\n", "\n# "), ["MIT"]),
        (standard.BSD_CONDITIONS + standard.BSD_DISCLAIMER, ["BSD-2-Clause"]),
        (
            standard.ISC_TEXT + "\nAll rights reserved.",
            ["ISC", "LicenseRef-all-rights-reserved"],
        ),
        ("This work is licensed under the Example License.", []),
        (
            "A student at MIT was released under the terms of a long and rather unusual deal.",
            [],
        ),
    ],
)
def test_detects_license_embedded_in_text(scanner, passage, expected):
    text = f"{generate_text(1, 300)}. {passage}\n{generate_text(2, 300)}"
    assert [match[0] for match in scanner.scan(text.encode())] == expected


def test_best_score_matches_brute_force():
    rng = random.Random(6)

    def make_sentence(max_words: int) -> str:
        return " ".join(rng.choices("abcd", k=rng.randint(2, max_words)))

    def dice_coefficient(*texts: str) -> float:
        left, right = (Counter(pairwise(text.split())) for text in texts)
        return 2 * (left & right).total() / (left.total() + right.total())

    templates = [
        standard.Template(f"T{n}", "made up", make_sentence(25)) for n in range(6)
    ]
    pruning_scanner = LicenseScanner(templates, 0.7)
    for _ in range(200):
        lines = [make_sentence(8) for _ in range(6)]
        passages = [
            " ".join(lines[start:stop]) for start, stop in combinations(range(7), 2)
        ]
        best_score = max(
            dice_coefficient(passage, template.text)
            for passage in passages
            for template in templates
        )
        scores = [match[2] for match in pruning_scanner.scan("\n".join(lines).encode())]
        assert scores[:1] == ([best_score] if best_score >= 0.7 else [])


def test_detects_notice_at_end_of_long_text_and_none_in_edge_case_rows(spark):
    body = generate_text("long", 40_000) + "\n"
    notice = "Released under the MIT License."
    licensed_rows = [(None, body + notice)] * 2
    result = scan_licenses(
        documents(spark, [*make_edge_case_rows(), *licensed_rows], clashing=True)
    )
    match = ("MIT", "permissive", 1.0, len(body), len(body + notice))
    assert_same_rows(
        collect_results(
            result, ["license", "terms", "dice", "licenses", "license_matches"]
        ),
        [(*row, None, None, None, [], []) for row in make_edge_case_rows()]
        + [(*row, *match[:3], ["MIT"], [match]) for row in licensed_rows],
    )
