"""Read input tables with their declared schemas and build small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.schema import TABLE_SCHEMAS

BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history. It has no primary key, and duplicate rows are preserved."""
    return read_table(spark, data_dir, "raw_transactions")


def read_feed(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Read ``txn_id`` and the given columns from the live feed, deduplicating transactions.

    Redelivered messages are exact duplicates, so only the requested columns need to be shuffled.
    """
    return (
        read_table(spark, data_dir, "transaction_feed")
        .select("txn_id", *columns)
        .distinct()
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream that processes each file once.

    A backlog is processed in micro-batches of about ``batch_bytes``, or in one batch if it is None.
    """
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    # A glob lets the source accept a single file as well as a folder, but treats a missing table
    # as empty. Do a batch read first so that a missing table raises an error.
    schema = read_table(spark, data_dir, table_name).schema
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
