"""Tests for batch tables, streaming sources and scratch data in the shared directory."""

import json
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tallywatch.schema import INTEGER, STRING, build_schema
from tallywatch.sources import folders
from tallywatch.sources.batch_tables import AppendTable, TotalsTable, UpsertTable
from tallywatch.sources.tables import create_literal_dataframe, stream_table
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows

NAME_VALUE_SCHEMA = build_schema(name=STRING, value=INTEGER)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_dataframe(spark, rows, NAME_VALUE_SCHEMA)


def test_batch_writes_are_idempotent_and_atomic(spark, pairs, tmp_path):
    table = AppendTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    table.write(1, pairs(("a", 1)))
    table.write(1, pairs(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        failing_col = F.when(F.col("id") > 0, F.raise_error("stopped")).otherwise(0)
        table.write(
            2,
            spark.range(2)
            .select(F.lit("x"), failing_col)
            .toDF(*NAME_VALUE_SCHEMA.names),
        )
    assert table.read().collect() == [("a", 1)]

    reopened = AppendTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    reopened.write(2, pairs(("a", 2)))
    assert_same_rows(reopened.read().collect(), [("a", 1), ("a", 2)])


def get_input_folders(df) -> set[Path]:
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, pairs, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"], parts_per_bucket=2
    )
    expected = {}
    for batch, names in enumerate(
        [["a", None], ["a", "b"], [None], ["c"], ["b"], [""]]
    ):
        table.write(batch, pairs(*[(name, batch) for name in names]))
        expected.update(dict.fromkeys(names, batch))
        assert_same_rows(table.read().collect(), expected.items())
    table.write(0, pairs(("a", 0)))

    keys_df = pairs((None, 0), ("a", 0), ("unknown", 0)).select("name")
    assert_same_rows(table.read_keys(keys_df).collect(), [(None, 2), ("a", 1)])
    assert len(get_input_folders(table.read())) == 2


def test_totals_table_applies_each_batch_once_and_drops_zero_totals(
    spark, pairs, tmp_path
):
    table = TotalsTable(
        spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"], parts_per_bucket=1
    )
    table.write(1, pairs(("a", 1), (None, 2), ("b", None), ("d", 3)))
    for _ in range(2):
        table.write(2, pairs(("a", -5), (None, None), ("b", None), ("c", 7), ("d", -3)))
        assert_same_rows(
            table.read().collect(), [("a", -4), (None, 2), ("b", None), ("c", 7)]
        )


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, pairs, tmp_path):
    def open_table() -> TotalsTable:
        return TotalsTable(
            spark,
            str(tmp_path),
            NAME_VALUE_SCHEMA,
            ["name"],
            None,
            8000,
            parts_per_bucket=2,
        )

    open_table().write(
        0, spark.range(3000, numPartitions=1).selectExpr("string(id) name", "1 value")
    )
    table = open_table()
    existing_dirs = set(tmp_path.glob("*/bucket=*"))
    (target_bucket,) = get_input_folders(
        table.read_keys(pairs(("7", 0)).select("name"))
    )
    other_buckets = get_input_folders(table.read()) - {target_bucket}
    assert len(other_buckets) > 2

    for batch in range(1, 11):
        table.write(batch, pairs(("7", 1)))
    assert table.read().filter("value > 1").collect() == [("7", 11)]
    assert table.read().count() == 3000
    assert len(get_input_folders(table.read()) - other_buckets) <= 2
    new_dirs = set(tmp_path.glob("*/bucket=*")) - existing_dirs
    assert {path.name for path in new_dirs} == {target_bucket.name} and len(
        new_dirs
    ) <= 6
    assert all(path.exists() for path in existing_dirs)


def test_finds_latest_commit_without_directory_listing(
    spark, pairs, tmp_path, monkeypatch
):
    AppendTable(spark, str(tmp_path), NAME_VALUE_SCHEMA).write(1, pairs())
    first_commit = json.loads((tmp_path / "commits" / "0000000001.json").read_text())
    for number in range(2, 1001):
        commit = json.dumps({**first_commit, "number": number, "batch": [number]})
        (tmp_path / "commits" / f"{number:010d}.json").write_text(commit)
    monkeypatch.setattr(folders, "exists", MagicMock(wraps=folders.exists))
    assert AppendTable(spark, str(tmp_path), NAME_VALUE_SCHEMA).last_batch() == 1000
    assert folders.exists.call_count <= 20


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "transaction_feed")


def test_materialized_tables_stay_in_shared_directory_until_released(
    spark, pairs, tmp_path
):
    materialized_df = folders.materialize(pairs(("a", 1)))
    file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    folders.release_materialized(materialized_df)
    assert not file.exists()

    pairs(("a", 1)).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    folders.release_materialized(external_df)
    assert external_df.count() == 1


def test_frees_scratch_keeps_only_data_referenced_by_result(pairs):
    scratch_dirs = []

    @folders.frees_scratch
    def run_step(should_fail: bool):
        first_df = folders.materialize(pairs(("a", 1)))
        second_df = folders.materialize(first_df.withColumn("value", F.lit(2)))
        scratch_dirs[:] = [*get_input_folders(first_df), *get_input_folders(second_df)]
        if should_fail:
            raise RuntimeError("stopped")
        return second_df.select("value")

    assert run_step(should_fail=False).collect() == [(2,)]
    assert [path.exists() for path in scratch_dirs] == [False, True]
    with pytest.raises(RuntimeError):
        run_step(should_fail=True)
    assert [path.exists() for path in scratch_dirs] == [False, False]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(session)
