"""Helpers for comparing DataFrames against reference SQL run in DuckDB."""

import math
import sys
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallywatch.schema import TABLE_SCHEMAS
from tallywatch.sources import folders

_DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return the ``<JOB_NAME>_SQL`` reference query from the job's module, if there is one."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)


@folders.frees_scratch
def run_tidily(job: Callable[..., DataFrame], *arguments, **options) -> DataFrame:
    """Run a job and assert that it leaves no scratch data other than what its result reads."""
    result = job(*arguments, **options)
    created_folders = folders._scratch_folders.get().items()
    remaining_folders = {
        Path(folder).name
        for folder, spark in created_folders
        if folders.exists(spark, folder)
    }
    assert remaining_folders <= folders._get_input_folder_names(
        result
    ), f"{job.__name__} left scratch data behind"
    return result


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        assert df.dtypes == [
            (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, duckdb_types, strict=True)
        ]
        assert_same_rows(df.collect(), result.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, comparing floats with a tolerance and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _order(row: tuple) -> list[tuple]:
    return [(value is None, 0 if value is None else value) for value in row]
