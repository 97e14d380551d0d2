"""Tests for cleaning, views and exports against hand-calculated results."""

import csv
from pathlib import Path

import pandas as pd
import pytest

from tallywatch.functions.measures import percentage
from tallywatch.models.features import filter_valid_examples
from tallywatch.operators.cleaning import clean
from tallywatch.plans import evaluation, reporting
from tallywatch.schema import CLEAN_TRANSACTIONS_SCHEMA, RAW_COLUMNS, build_schema
from tallywatch.sources.tables import read_history
from tests.builders import make_dataframe, make_transaction

COLUMNS = [*RAW_COLUMNS[:7], "isfraud"]
ROWS = [
    (1, "PAYMENT", 25, "C1", 100, 75, "M1", 0),
    (1, "TRANSFER", 200, "C2", 200, 0, "C9", 1),
    (7, "CASH_OUT", 200, "C3", 50, -150, "C9", 1),
    (8, "CASH_IN", 40, "C1", 0, 40, "C8", 0),
    (8, "DEBIT", 1, "C4", 4, 3, "B1", 0),
    (25, "CASH_IN", 30, "C4", -10, 20, "m2", 0),
    (25, "TRANSFER", None, "C5", None, 10, "C8", 1),
    (26, None, 5, "C6", 10, 5, None, 0),
    (-1, "PAYMENT", 10, None, 20, 10, "M1", None),
]


@pytest.fixture
def raw(spark):
    return make_dataframe(
        spark,
        [make_transaction(**dict(zip(COLUMNS, row, strict=True))) for row in ROWS],
    )


def read_csv_parts(directory: Path) -> list[list[list[str]]]:
    """Return the records of each part file, parsed with the standard CSV reader."""
    parts = []
    for path in sorted(directory.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def test_features_use_balances_floored_at_zero(raw):
    assert clean(raw).select(
        "balance_delta", "balance_change_ratio", "is_merchant"
    ).collect() == [
        (-25, -0.25, True),
        (-200, -1.0, True),
        (-50, -1.0, True),
        (40, 0.0, True),
        (-1, -0.25, False),
        (20, 0.0, False),
        (10, 0.0, True),
        (-5, -0.5, None),
        (-10, -0.5, True),
    ]
    assert filter_valid_examples(raw).collect() == raw.collect()[:6]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(read_history(spark, awkward_dir))
    assert (
        clean(cleaned_df).schema.simpleString()
        == CLEAN_TRANSACTIONS_SCHEMA.simpleString()
    )
    assert clean(cleaned_df).collect() == cleaned_df.collect()


def test_percentage_rounds_ties_like_pandas(spark):
    cases = pd.DataFrame(
        [(part, total) for total in (32, 800, 4000) for part in range(total)],
        columns=["a", "b"],
    )
    actual = spark.createDataFrame(cases).select(percentage("a", "b")).collect()
    assert [rate for (rate,) in actual] == (cases.a / cases.b * 100).round(2).tolist()


def test_export_is_overwritten_and_sorted_across_part_files(
    spark, as_if_large, sample_dir, awkward_dir, tmp_path
):
    reporting.report_by_sender(spark, sample_dir, str(tmp_path))
    rows = reporting.report_by_sender(spark, awkward_dir, str(tmp_path)).collect()
    parts = read_csv_parts(tmp_path / "fraud_by_sender")
    assert len(parts) > 1
    assert {header[-1] for header, *_ in parts} == {"fraud_rate(%)"}
    senders = [record[0] for _, *records in parts for record in records]
    assert senders == sorted((row.nameorig for row in rows), key=str.encode)


def test_exports_labelled_confusion_matrix_per_model(spark, awkward_dir, tmp_path):
    rows = evaluation.confusion_matrix(spark, awkward_dir, str(tmp_path)).collect()
    partition_dirs = list((tmp_path / "confusion_matrix").glob("model_name=*"))
    assert len(partition_dirs) == len({row.model_name for row in rows})
    quiet_model_rows = sorted(row[1:] for row in rows if row.model_name == "quiet")
    assert quiet_model_rows[1] == ("Actual_1", 0, 0)
    assert read_csv_parts(tmp_path / "confusion_matrix" / "model_name=quiet") == [
        [["", "Pred_0", "Pred_1"], *[list(map(str, row)) for row in quiet_model_rows]]
    ]
