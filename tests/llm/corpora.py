"""Small corpora. Every text here, the odd and damaged ones included, is made up for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' output and intermediate columns, plus one containing a dot.
CONFLICTING_COLUMNS = """
    document place first found id text_hash key position word words count head rare value lines
    line start seed at digest bucket pivot component features trusted draw fold host carried
    failures score predicted kept n_shingles n_tokens n_words n_lines item_id license ids a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "  Padded,   with\ttabs\r\nand line ends \n",
    "It's we'll I'M 'tis don't.'s 3.14, 1,000; (a)b \"c\"",
    "a<|endoftext|>b <|startoftext|> <|endoftext|>. <|ENDOFTEXT|> <|end oftext|>",
    "no\xa0break \xa0 wide　 space \n  next\x85 line \x1c sep᠎ x​ y",
    "ΟΔΟΣ İstanbul Straße é ́mark ǅ ﬁn café à ß.",
    "日本語のテキスト。 😀👍🏽 ٣٤ Ⅷ ½ \x00 �",
    "#*$%&|<> " + "x" * 3000 + " " + "é" * 700,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, positions: Iterable[int], prefix: object = "x") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    tokens = text.split(" ")
    for pos in positions:
        tokens[pos] = f"{prefix}{pos}"
    return " ".join(tokens)


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, blanks, unusual characters, long text, tied or null IDs and duplicates."""
    long_text = "\n".join(
        generate_text(("long", line_no), 100) for line_no in range(300)
    )
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], start=9000))
    duplicate_row = (
        9100,
        "\n".join(generate_text(("twice", line_no), 60) for line_no in range(4)),
    )
    same_id_rows = [
        (9101, generate_text("tied", 70)),
        (9101, generate_text("also tied", 70)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text("no id", 70)),
        (None, None),
        (-5, ""),
    ]


def documents(
    spark: SparkSession, rows: Rows, clashing: bool = False, **columns
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    With ``clashing``, add ``CONFLICTING_COLUMNS``, each holding its own name or null.
    """
    table = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    for name in CONFLICTING_COLUMNS if clashing else ():
        columns[name] = [name if i % 2 else None for i in range(len(rows))]
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table)).repartition(3)


def collect_results(result: DataFrame, added_columns: Sequence[str]) -> list[tuple]:
    """Collect ``doc_id``, ``text`` and ``added_columns``, asserting the other columns are intact."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in added_columns
    ]
    assert sorted(result.columns) == sorted(
        ["doc_id", "text", *passthrough_columns, *added_columns]
    )
    rows = result.collect()
    assert all(
        row[name] in (name, None) for row in rows for name in passthrough_columns
    )
    return [
        tuple(row[name] for name in ("doc_id", "text", *added_columns)) for row in rows
    ]


def sort_distinct_rows(rows: Rows) -> list[tuple]:
    """The distinct rows, earliest first. The tests give tied ids texts that share nothing."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
