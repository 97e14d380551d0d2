"""Streaming ingestion of transactions from messages or files into a clean table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.measures import fraud_loss, total
from tallywatch.operators import ingest
from tallywatch.operators.cleaning import clean
from tallywatch.operators.joins import lookup_join
from tallywatch.schema import (
    CLEAN_TRANSACTIONS_SCHEMA,
    LINE_KEY_SCHEMA,
    LONG,
    MONEY_TOTAL,
    RAW_COLUMNS,
    STRING,
    build_schema,
)
from tallywatch.sources.batch_tables import AppendTable, BatchId, KeyedTable
from tallywatch.sources.folders import frees_scratch, materialize
from tallywatch.sources.tables import BATCH_BYTES
from tallywatch.sources.text_files import number_lines, stream_text
from tallywatch.streaming.job import (
    StreamJob,
    build_append_job,
    deduplicate_transactions,
    build_foreach_batch_job,
)

_FILE_LOG_SCHEMA = build_schema(
    file_name=STRING,
    status=STRING,
    data_lines=LONG,
    bad_lines=LONG,
    loaded_rows=LONG,
    fraud_loss=MONEY_TOTAL,
)


def build_clean_feed_job(feed: DataFrame, folder: str) -> StreamJob:
    """Append each transaction of the feed to ``transactions_clean``, cleaned and exactly once."""
    transactions = deduplicate_transactions(feed, "occurred_at", *RAW_COLUMNS)
    return build_append_job(clean(transactions), folder, "transactions_clean")


class FileLoader:
    """Loads transaction files as they arrive, accepting or rejecting each file as a whole.

    Accepted rows go to ``clean``, the bad lines of rejected files to ``quarantine``, and one row
    per file to ``file_log``. Files whose names are already in the log are skipped.

    A backlog is processed in parts of about ``part_bytes`` and is never cached. Each part contains
    whole files and is committed separately. An interrupted load must be resumed with the same
    ``part_bytes``.
    """

    def __init__(self, spark: SparkSession, folder: str, part_bytes: int = BATCH_BYTES):
        self.spark = spark
        self.folder = folder
        self.part_bytes = part_bytes
        self.clean = AppendTable(
            spark,
            f"{folder}/transactions_clean",
            build_schema(LINE_KEY_SCHEMA, CLEAN_TRANSACTIONS_SCHEMA),
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", ingest.BAD_LINES)
        self.file_log = KeyedTable(
            spark, f"{folder}/file_log", _FILE_LOG_SCHEMA, ["file_name"]
        )

    def from_lines(self, lines: DataFrame) -> StreamJob:
        """Load from a stream of numbered lines. Each file must arrive within one micro-batch."""
        return self._job(lines, self._load)

    def from_folder(self, landing_dir: str, **options: str) -> StreamJob:
        """Load CSV files as they are moved into ``landing_dir``."""
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in options
            else {"maxBytesPerTrigger": self.part_bytes}
        )
        text_stream = stream_text(self.spark, landing_dir, **{**rate_limit, **options})
        return self._job(
            text_stream,
            lambda batch_id, batch_df: self._load_part(
                batch_id, number_lines(batch_df)
            ),
        )

    def _job(
        self, stream: DataFrame, load_batch: Callable[[int, DataFrame], None]
    ) -> StreamJob:
        return build_foreach_batch_job(
            stream, load_batch, self.folder, self.file_log.read, cache=False
        )

    def _load(self, batch_id: int, lines: DataFrame) -> None:
        total_bytes = lines.agg(total(F.octet_length("line_text") + 1)).first()[0]
        num_parts = math.ceil(total_bytes / self.part_bytes)
        partitioned = lines.withColumn(
            "part", F.pmod(F.xxhash64("file_name"), F.lit(num_parts))
        )
        staged = materialize(partitioned, ["part"]) if num_parts > 1 else partitioned
        for part in range(num_parts):
            self._load_part(
                (batch_id, part), staged.filter(F.col("part") == part).drop("part")
            )

    @frees_scratch
    def _load_part(self, batch_id: BatchId, lines: DataFrame) -> None:
        # The log is written last, so retrying an interrupted part does not skip its files.
        processed_files = self.file_log.read_buckets(lines).select("file_name")
        lines = lookup_join(lines, processed_files, ["file_name"], "left_anti")
        self.quarantine.write(batch_id, ingest.bad_lines(lines))
        bad_lines = self.quarantine.read_latest()
        self.clean.write(
            batch_id,
            clean(ingest.accepted_rows(lines, ingest.rejected_files(bad_lines))),
        )
        self.file_log.write(
            batch_id, _build_file_log(lines, bad_lines, self.clean.read_latest())
        )


def _build_file_log(
    lines: DataFrame, bad_lines: DataFrame, loaded_rows: DataFrame
) -> DataFrame:
    received = lines.select("file_name", ingest.is_data_line().alias("is_data"))
    quarantined = bad_lines.select("file_name", F.lit(True).alias("is_bad"))
    loaded = loaded_rows.select(
        "file_name", F.lit(True).alias("is_loaded"), "amount", "isfraud"
    )
    return (
        received.unionByName(quarantined, allowMissingColumns=True)
        .unionByName(loaded, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.when(F.bool_or("is_bad"), "rejected").otherwise("loaded").alias("status"),
            F.count_if("is_data").alias("data_lines"),
            F.count_if("is_bad").alias("bad_lines"),
            F.count_if("is_loaded").alias("loaded_rows"),
            fraud_loss().alias("fraud_loss"),
        )
    )
