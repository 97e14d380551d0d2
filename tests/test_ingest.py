"""Tests for transaction file ingestion. The malformed lines are synthetic."""

import re
from decimal import Decimal

import pytest
from tallywatch.session import settings
from tallywatch.sources.text_files import read_lines
from tests.builders import (
    HEADER,
    csv_line,
    make_file_lines,
    make_dataframe,
    make_transaction,
)


def line(step="1", kind="PAYMENT", amount="1.00", sender="C1", flag="0") -> str:
    return f"{step},{kind},{amount},{sender},0,0,M1,0,0,0,{flag}"


def make_lines_df(spark, lines: list[str]):
    return make_dataframe(spark, make_file_lines("a.csv", lines), "transaction_lines")


INVALID_LINE_CASES = [
    ("", "field_count", None),
    (line() + ",", "field_count", None),
    (line().replace(",", ";"), "field_count", None),
    (line(sender='"C1'), "quoting", None),
    (line(sender='C"1'), "quoting", None),
    (line(sender='"C"1'), "quoting", None),
    (line(sender=' "C1"'), "quoting", None),
    ('1,"open', "quoting", None),
    (HEADER, "bad_number", "step"),
    (line(step="17.5"), "bad_number", "step"),
    (line(step="2147483648"), "bad_number", "step"),
    (line(step="\t1"), "bad_number", "step"),
    (line(step="１"), "bad_number", "step"),
    (line(step=" "), "bad_number", "step"),
    (line(amount='""'), "bad_number", "amount"),
    (line(amount='"1,234.50"'), "bad_number", "amount"),
    (line(amount="."), "bad_number", "amount"),
    (line(amount="NaN"), "bad_number", "amount"),
    (line(amount="1e16"), "bad_number", "amount"),
    (line(amount="1e999999999"), "bad_number", "amount"),
    (line(amount="1e2147483647"), "bad_number", "amount"),
    (line(amount="1e99999999999"), "bad_number", "amount"),
    (line(amount="9999999999999999.995"), "bad_number", "amount"),
    (line(flag="0\r"), "bad_number", "isflaggedfraud"),
    (line(kind="x" * 21, amount="?"), "too_long", "type"),
    (line(amount="?", sender="x" * 51), "bad_number", "amount"),
    (line(sender='"' + 'x""' * 30_000 + '"'), "too_long", "nameorig"),
]

VALID_VALUE_CASES = [
    (line(step=" +0042 "), "step", 42),
    (line(step="-2147483648"), "step", -(2**31)),
    (line(step='"7"'), "step", 7),
    (line(step=""), "step", None),
    (line(kind=""), "type", None),
    (line(kind='""'), "type", ""),
    (line(kind="😀" * 20), "type", "😀" * 20),
    (line(sender=" C1 "), "nameorig", " C1 "),
    (line(sender='"C1, ""joint"""'), "nameorig", 'C1, "joint"'),
    (line(sender='"' + '""' * 50 + '"'), "nameorig", '"' * 50),
    (line(amount=".5"), "amount", Decimal("0.50")),
    (line(amount="5."), "amount", Decimal("5.00")),
    (line(amount="-0.005"), "amount", Decimal("-0.01")),
    (line(amount="1.25E+2"), "amount", Decimal("125.00")),
    (line(amount="0e99"), "amount", Decimal(0)),
    (line(amount="1e-999999999"), "amount", Decimal(0)),
    (line(amount="9999999999999999.994"), "amount", Decimal("9999999999999999.99")),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, as_if_large, tmp_path, line_end
):
    csv_lines = [HEADER] + [
        csv_line(make_transaction(step=i)) if i % 50 else "" for i in range(400)
    ]
    (tmp_path / "big.csv").write_bytes(line_end.join(csv_lines).encode())
    (tmp_path / "small.csv").write_text(HEADER)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    assert sorted(
        (path.rsplit("/")[-1], line_number, text) for path, line_number, text in rows
    ) == [
        *[
            ("big.csv", line_number, text)
            for line_number, text in enumerate(csv_lines, start=1)
        ],
        ("small.csv", 1, HEADER),
    ]
