"""Tests that merge and streaming results are independent of batch boundaries and restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tallywatch.operators import joins
from tallywatch.plans import live, upkeep
from tallywatch.sources.batch_tables import AppendTable
from tallywatch.sources.tables import stream_table
from tallywatch.streaming import ingest, reports
from tests.brute_force import pairwise_auc
from tests.builders import (
    HEADER,
    make_edge_case_tables,
    csv_line,
    make_transaction,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql

STREAMING_TABLES = (
    "transaction_feed",
    "label_reviews",
    "score_log",
    "transaction_lines",
)
NOON = datetime(2025, 2, 1, 12)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def deliveries(data_dir: Path, num_parts: int) -> Iterator[int]:
    """Write the streaming tables in parts, out of event-time order, keeping CSV files intact."""
    tables = make_edge_case_tables()
    for name in tables.keys() - STREAMING_TABLES:
        write_table(data_dir, name, tables[name])
    file_names = sorted({row["file_name"] for row in tables["transaction_lines"]})
    for part in range(num_parts):
        for name in STREAMING_TABLES[:-1]:
            write_table(data_dir, name, tables[name][part::num_parts], part)
        new_files = file_names[part::num_parts]
        lines = [
            row for row in tables["transaction_lines"] if row["file_name"] in new_files
        ]
        write_table(data_dir, "transaction_lines", lines, part)
        yield part


@contextmanager
def stop_after_writes(count: int) -> Iterator[None]:
    """Crash the job after `count` batch writes, before it can record its progress."""
    original_write = AppendTable.write
    written_batches = []

    def write_then_crash(table, batch, df):
        original_write(table, batch, df)
        written_batches.append(batch)
        if len(written_batches) == count:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(AppendTable, "write", write_then_crash)
        yield
    assert len(written_batches) == count


def make_message(txn_id: int, minute: float = 0, **overrides) -> dict:
    event_time = NOON + timedelta(minutes=minute)
    return make_transaction(
        txn_id=txn_id, occurred_at=event_time, sent_at=event_time, **overrides
    )


def make_job_runner(spark, job: Callable, data_dir: Path, *job_args) -> Callable:
    return lambda: job(spark, str(data_dir), str(data_dir / "output"), *job_args)


def test_append_stream_restores_state_on_restart(spark, tmp_path):
    job = live.stream_clean_ingest
    run = make_job_runner(spark, job, tmp_path)
    for _ in deliveries(tmp_path, 3):
        result = run()
    assert not result.isEmpty()
    assert_matches_sql(result, get_reference_sql(job), str(tmp_path))


@pytest.mark.parametrize(
    ("job", "writes"),
    [
        (live.stream_file_ingest, 2),
        (live.stream_file_ingest, 3),
        (live.stream_fraud_by_step, 1),
        (live.stream_rule_alerts, 1),
        (live.stream_sender_bursts, 1),
        (live.stream_sender_bursts, 2),
        (live.stream_transfer_cashout, 1),
        (live.stream_transfer_cashout, 2),
        (live.stream_restated_loss, 1),
        (live.stream_restated_loss, 2),
        (live.stream_model_monitor, 1),
    ],
)
def test_stream_recovers_from_mid_batch_crash(spark, tmp_path, job, writes):
    run = make_job_runner(spark, job, tmp_path)
    for part in deliveries(tmp_path, 3):
        if part == 1:
            with stop_after_writes(writes):
                run()
        else:
            run()
    result = run()
    assert not result.isEmpty()
    assert_matches_sql(result, get_reference_sql(job), str(tmp_path))


@pytest.mark.parametrize("job", [upkeep.user_summary_upsert, upkeep.label_merge])
def test_merge_includes_late_rows_and_recovers_from_crash(spark, tmp_path, job):
    run = make_job_runner(spark, job, tmp_path)
    for part in deliveries(tmp_path, 3):
        if part == 1:
            # Each job crashes between a batch's two writes. More input arrives before the restart.
            with stop_after_writes(3 if job is upkeep.user_summary_upsert else 2):
                run()
        else:
            assert_matches_sql(run(), get_reference_sql(job), str(tmp_path))
    assert_matches_sql(run(), get_reference_sql(job), str(tmp_path))


def test_merges_different_input_of_same_size(spark, tmp_path):
    def run(name: str, sender: str, txn_id: int, verdict: int) -> list[list]:
        data_dir = tmp_path / name
        review_time = NOON + timedelta(hours=txn_id)
        review = {
            "review_id": txn_id,
            "txn_id": 1,
            "reviewed_at": review_time,
            "verdict": verdict,
        }
        write_table(data_dir, "raw_transactions", [make_transaction(nameorig=sender)])
        write_table(
            data_dir,
            "transaction_feed",
            [make_message(txn_id, amount=500, isfraud=verdict)],
        )
        write_table(data_dir, "label_reviews", [review])
        summary_df = upkeep.user_summary_upsert(
            spark, str(data_dir), str(tmp_path / "output")
        )
        labels_df = upkeep.label_merge(spark, str(data_dir), str(tmp_path / "output"))
        return [
            sorted(summary_df.select("nameorig", "total_txn", "fraud_loss").collect()),
            sorted(labels_df.select("txn_id", "isfraud", "review_id").collect()),
        ]

    assert run("first", "A", 1, 0) == [[("A", 1, 0), ("C1", 1, 0)], [(1, 0, 1)]]
    assert run("other", "B", 2, 1) == [
        [("B", 1, 0), ("C1", 2, 500)],
        [(1, 1, 2), (2, 1, None)],
    ]
    assert run("first", "A", 1, 0) == [
        [("A", 1, 0), ("C1", 2, 500)],
        [(1, 1, 2), (2, 1, None)],
    ]


def test_backlog_is_loaded_in_chunks_without_splitting_files(
    spark, awkward_dir, tmp_path
):
    loader = ingest.FileLoader(spark, str(tmp_path), part_bytes=6000)
    lines = stream_table(spark, awkward_dir, "transaction_lines", batch_bytes=None)
    with stop_after_writes(5):
        loader.from_lines(lines).catch_up()
    file_log = loader.from_lines(lines).catch_up()
    assert_matches_sql(file_log, live.STREAM_FILE_INGEST_SQL, awkward_dir)
    part_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    file_locations = (
        loader.clean.read().select("file_name", part_dir).distinct().collect()
    )
    assert sorted(name for name, _ in file_locations) == ["large.csv", "small.csv"]
    assert len({Path(file).parents[1] for file in file_log.inputFiles()}) > 1


def test_cashout_pairs_for_hot_key_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "PAIR_BLOCK_ROWS", 10)
    transfers = [
        make_message(txn_id, type="TRANSFER", namedest="mule") for txn_id in range(100)
    ]
    cashouts = [
        make_message(txn_id, 1, type="CASH_OUT", nameorig="mule")
        for txn_id in range(100, 200)
    ]
    write_table(tmp_path, "transaction_feed", transfers + cashouts)
    alerts = make_job_runner(spark, live.stream_transfer_cashout, tmp_path)()
    assert alerts.count() == alerts.distinct().count() == 100 * 100
    max_task_rows = (
        alerts.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
    )
    assert max_task_rows < 4000


def test_late_payment_merges_two_bursts(spark, tmp_path):
    run = make_job_runner(spark, live.stream_sender_bursts, tmp_path)
    minutes = [0, 1, 2, 3, 4, 24, 25, 26, 27, 28, 38.001]
    write_table(
        tmp_path,
        "transaction_feed",
        [make_message(*pair) for pair in enumerate(minutes)],
    )
    assert [burst.total_txn for burst in run().collect()] == [5, 5]
    write_table(
        tmp_path, "transaction_feed", [make_message(99, 14), make_message(0, 0)], part=1
    )
    assert run().collect() == [("C1", NOON, NOON + timedelta(minutes=28), 11, 110)]


def test_stream_scoring_detects_fraud(spark, sample_dir):
    scores = live.stream_scoring(spark, sample_dir).toPandas()
    assert pairwise_auc(scores[scores.complete]) > 0.9


def test_csv_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    loader = ingest.FileLoader(spark, str(tmp_path / "output"))
    fraud_line = csv_line(make_transaction(isfraud=1, oldbalanceorg=-1))
    # The second file's last line is intentionally malformed.
    for name, lines in {
        "a.csv": [fraud_line, fraud_line],
        "b.csv": [fraud_line, "1,2"],
    }.items():
        (landing_dir / name).write_text("\n".join([HEADER, *lines]))
        file_log = loader.from_folder(str(landing_dir)).catch_up()
    assert_same_rows(
        file_log.drop("file_name").collect(),
        [("loaded", 2, 0, 2, 20), ("rejected", 2, 1, 0, 0)],
    )
    loaded_df = loader.clean.read().select("line_no", "oldbalanceorg")
    assert_same_rows(loaded_df.collect(), [(2, 0), (3, 0)])
    assert loader.quarantine.read().select("line_no", "reason").collect() == [
        (3, "field_count")
    ]


def test_active_stream_updates_report(spark, tmp_path):
    write_table(tmp_path, "transaction_feed", [make_message(1)])
    feed = stream_table(spark, str(tmp_path), "transaction_feed")
    job = reports.build_hourly_fraud_job(feed, str(tmp_path / "output"))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and job.result().first().total_txn == 1
    finally:
        query.stop()
