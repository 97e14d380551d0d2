"""Builders for small test inputs. All names, amounts and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallywatch.schema import BALANCE_COLUMNS, MONEY, RAW_COLUMNS, TABLE_SCHEMAS

HEADER = ",".join(RAW_COLUMNS)
MAX_AMOUNT = "9999999999999999.99"

_DEFAULT_TRANSACTION = dict(
    zip(RAW_COLUMNS, (1, "PAYMENT", 10, "C1", 100, 90, "M1", 0, 0, 0, 0), strict=True)
)

_STEPS = [
    None,
    -(2**31),
    -24,
    -23,
    -1,
    0,
    1,
    2,
    23,
    24,
    25,
    26,
    47,
    48,
    49,
    200,
    2**31 - 1,
]
_TYPES = ["TRANSFER", "CASH_OUT"] * 5 + [
    "PAYMENT",
    "CASH_IN",
    None,
    "",
    "transfer",
    "DÉBIT ",
]
_AMOUNTS = [
    None,
    0,
    "0.01",
    "-5.5",
    1,
    1,
    1,
    2,
    2,
    2,
    "9.99",
    10,
    100,
    1000,
    MAX_AMOUNT,
]
_BALANCES = [None, 0, 0, -3, 1, 2, 11, 100, "250.75", MAX_AMOUNT, "-" + MAX_AMOUNT]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " C1",
    "c1",
    "Ç1",
    'C2, "joint"',
    "#M",
    "a\\",
    "two\nlines",
    "ｚ",
    "😀",
]
_NAMES = _EDGE_CASE_NAMES + [f"C{number}" for number in range(12)] + ["Chub"] * 12
_SCORES = [
    None,
    -1.0,
    1.5,
    float("nan"),
    -0.0,
    0.0,
    1.0,
    0.5,
    0.07,
    0.29,
    0.58,
    1e-300,
    1 - 1e-16,
]


def make_transaction(**overrides) -> dict:
    return {**_DEFAULT_TRANSACTION, **overrides}


def transfer(sender: str, receiver: str, step: int = 1, **overrides) -> dict:
    return make_transaction(
        type="TRANSFER", nameorig=sender, namedest=receiver, step=step, **overrides
    )


def make_file_lines(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def csv_line(row: dict) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(row[name]) for name in RAW_COLUMNS)


def make_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "raw_transactions"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_table(folder: Path, table: str, rows: list[dict], part: int = 0) -> None:
    """Write one Parquet part file to the table's directory."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path / f"part-{part}.parquet")


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates, extreme values and a hot account."""
    rng = random.Random(seed)
    # Daylight saving time starts in New York during the feed's first night.
    start = datetime(2025, 3, 8, 22)

    def make_payment() -> dict:
        return {
            "step": rng.choice(_STEPS),
            "type": rng.choice(_TYPES),
            "amount": rng.choice(_AMOUNTS),
            "nameorig": rng.choice(_NAMES),
            "namedest": rng.choice(_NAMES),
            "isfraud": rng.choice([None, 0, 0, 0, 0, 0, 0, 0, 1]),
            "isflaggedfraud": rng.choice([None, 0, 0, 1, 2]),
            **{name: rng.choice(_BALANCES) for name in BALANCE_COLUMNS},
        }

    def make_message(txn_id: int) -> dict:
        event_time = start + timedelta(
            minutes=10 * rng.randrange(50), microseconds=rng.choice([0, 0, 1])
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 1, 1, 30]), microseconds=rng.choice([0, 1])
        )
        occurred_at = None if rng.random() < 0.05 else event_time
        return {
            "txn_id": txn_id,
            "occurred_at": occurred_at,
            "sent_at": event_time + delay,
            **make_payment(),
        }

    def make_review(review_id: int) -> dict:
        return {
            "review_id": review_id,
            "txn_id": rng.randrange(540, 610),
            "reviewed_at": start + timedelta(days=rng.choice([0, 3, 9])),
            "verdict": rng.choice([None, 0, 1, 1]),
            "note": rng.choice([None, "first line\nsecond line"]),
        }

    def make_score_record() -> dict:
        model = rng.choice(["main"] * 4 + ["Main ", "", "modèle/2", "quiet"])
        score = rng.choice(_SCORES) if rng.random() < 0.5 else rng.random() ** 3
        row = {
            **make_payment(),
            "txn_id": rng.randrange(250),
            "model_name": model,
            "score": score,
        }
        return {**row, "isfraud": 0} if model == "quiet" else row

    def add_duplicates(rows: list[dict], first_row_copies: int = 0) -> list[dict]:
        with_duplicates = (
            rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * first_row_copies
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_valid_lines(count: int) -> list[str]:
        return [csv_line(make_payment()).replace("\n", " ") for _ in range(count)]

    malformed_lines = [
        "",
        HEADER,
        '1,"PAYMENT',
        csv_line(make_transaction(nameorig="x" * 51, amount="1e16")),
    ]
    rules = [
        (None, None, 0),
        ("TRANSFER", 1, 10),
        ("TRANSFER", 1, 10),
        ("CASH_OUT", "9.99", None),
        ("CASH_OUT", 100, 2),
        ("", None, None),
        ("CHEQUE", None, None),
        (None, 1000, MAX_AMOUNT),
    ]
    selections = [
        ("type", ""),
        ("nameorig", "c1"),
        ("namedest", None),
        ("Type", "PAYMENT"),
        (None, ""),
    ]
    return {
        "raw_transactions": add_duplicates(
            [make_payment() for _ in range(500)], first_row_copies=100
        ),
        "transaction_feed": add_duplicates(
            [make_message(txn_id) for txn_id in range(600)], first_row_copies=100
        ),
        "label_reviews": add_duplicates(
            [make_review(review_id) for review_id in range(150)]
        ),
        "score_log": add_duplicates([make_score_record() for _ in range(700)]),
        "transaction_lines": make_file_lines("large.csv", make_valid_lines(150) * 2)
        + make_file_lines("small.csv", make_valid_lines(3))
        + make_file_lines("only header.csv", [])
        + make_file_lines("damaged.csv", make_valid_lines(20) + malformed_lines),
        "drill_selections": [
            {"selection_id": selection_id, "picked_field": field, "picked_value": value}
            for selection_id, (field, value) in enumerate(
                selections + [("namedest", "Chub")] * 5
            )
        ],
        "control_rules": [
            {
                "rule_id": rule_id,
                "type": txn_type,
                "min_amount": min_amount,
                "max_amount": max_amount,
            }
            for rule_id, (txn_type, min_amount, max_amount) in enumerate(rules)
        ],
        "alarm_costs": [
            {"cost_id": cost_id, "type": txn_type, "cost": cost}
            for cost_id, (txn_type, cost) in enumerate(
                [(None, 1), ("TRANSFER", 0), ("", None)]
            )
        ],
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    money_columns = [
        column.name for column in TABLE_SCHEMAS[table] if column.dataType == MONEY
    ]
    typed_rows = [
        {
            **row,
            **{
                name: Decimal(row[name])
                for name in money_columns
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(TABLE_SCHEMAS[table]))
