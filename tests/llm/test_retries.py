"""Tests that results stay correct when tasks fail after producing output and are retried."""

import pytest
from pyspark import TaskContext

from tallywatch.llm import shuffles
from tallywatch.llm.line_runs import drop_repeated_lines
from tallywatch.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text


@pytest.fixture(autouse=True)
def lose_first_attempts(monkeypatch) -> None:
    """Fail each materialization task's first attempt after it passes all rows to its writer."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this loss is made up for the test")

    materialize = shuffles.materialize
    monkeypatch.setattr(
        shuffles,
        "materialize",
        lambda df: materialize(df.mapInArrow(fail_first_attempt, df.schema)),
    )


def test_manifest_excludes_token_files_from_failed_attempts(
    spark, tmp_path, byte_file, byte_ids
):
    rows = [(n, generate_text(n, 20)) for n in range(30)]
    write_token_files(documents(spark, rows), byte_file, str(tmp_path))

    manifest_files = {
        row.file for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
    }
    assert len(list(tmp_path.glob("segments/*.dac"))) == 2 * len(manifest_files)
    actual = (
        read_token_files(spark, str(tmp_path))
        .select("start", "doc_id", "ids")
        .collect()
    )
    assert [row[1:] for row in sorted(actual)] == [
        (n, [*byte_ids(text), 0]) for n, text in rows
    ]


def test_task_retries_do_not_affect_line_deduplication(spark):
    shared, unique = (
        "\n".join(generate_text((name, line), 5) for line in range(3)) for name in "ab"
    )
    rows = [(1, shared), (2, f"{unique}\n{shared}")]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)).collect(),
        [(1, shared), (2, unique)],
    )
