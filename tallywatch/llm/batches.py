"""Utilities for running NumPy and Arrow code on size-bounded slices within Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallywatch.llm.corpus import text_or_empty
from tallywatch.sources.folders import create_application_folder, write_file

# Target bytes of text for a worker to process at a time. Longer documents are never split.
SLICE_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def signed(self) -> "Ragged":
        """Reinterpret the values as signed integers, since Spark has no unsigned types."""
        return Ragged(self.values.view(f"<i{self.values.itemsize}"), self.bounds)

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(pa.array(self.values), self.bounds)


def offsets_from_sizes(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_byte_view(strings: pa.BinaryArray) -> Ragged:
    """Return a view of a binary array's bytes. The array must not contain nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(rows: Ragged) -> pa.BinaryArray:
    """Convert each row to a binary value without copying its data."""
    offsets = (rows.bounds * rows.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def iter_slices(
    texts: pa.BinaryArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices containing about ``target_bytes`` of text each."""
    slice_ids = as_byte_view(texts).bounds[:-1] // target_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def rebatch_by_group(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a stream on group boundaries, yielding each batch with its group offsets.

    Each group's rows must be contiguous and numbered from 0 in the ``position`` column.
    """
    buffered: list[pa.RecordBatch] = []
    nbytes = 0
    for batch in batches:
        starts = (
            np.flatnonzero(batch["position"].to_numpy() == 0)
            if nbytes >= SLICE_BYTES
            else ()
        )
        if len(starts):
            yield _concat_with_offsets([*buffered, batch.slice(0, starts[0])])
            buffered = []
            nbytes = 0
            batch = batch.slice(starts[0])
        if batch.num_rows:
            buffered.append(batch)
            nbytes += batch.get_total_buffer_size()
    if buffered:
        yield _concat_with_offsets(buffered)


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes for the Python workers, treating null as empty."""
    return text_or_empty().cast("binary")


def apply_to_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the text bytes and ``extra_cols``."""
    _ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        texts = texts.cast(pa.binary())
        results = [
            func(texts[rows], *(arr[rows] for arr in extra_arrays))
            for rows in iter_slices(texts)
        ]
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return F.arrow_udf(apply_in_slices, result_type)(text_bytes(), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def _concat_with_offsets(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray]:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    positions = batch["position"].to_numpy()
    if np.any((positions != 0) & (np.diff(positions, prepend=-1) != 1)):
        raise ValueError("the rows of a group arrived out of order")
    return batch, np.append(np.flatnonzero(positions == 0), len(positions))


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be preinstalled."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if sc.applicationId in _shipped_app_ids or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        zip_path = f"{create_application_folder(spark, 'code')}/{package.name}-code.zip"
        write_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
