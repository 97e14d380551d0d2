"""Parquet tables with exactly-once batch writes.

Each write goes to its own numbered folder and becomes visible once the matching commit file
exists. Readers therefore never see a partial batch, and an interrupted write can be retried. The
latest commit describes the whole table, so the table's root folder is never listed. Concurrent
writers are not supported.
"""

import json
import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.sources import folders
from tallywatch.sources.tables import create_literal_dataframe

BUCKET_BYTES = 128 * 2**20
PARTS_PER_BUCKET = 12

# Batch IDs must be strictly increasing. A tuple identifies a step within a batch.
BatchId = int | tuple[int, ...]


@dataclass
class _Commit:
    """Table state at a commit. Each bucket lists parts, oldest first, as [folder number, bytes]."""

    number: int = 0
    batch: list[int] = field(default_factory=list)
    latest_paths: list[str] = field(default_factory=list)
    buckets: list[list[list[int]]] = field(default_factory=lambda: [[]])


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known_commits = 0

    def write(self, batch_id: BatchId | None, df: DataFrame) -> None:
        """Append a batch unless its ID or a later one is committed. A None ID always appends."""
        state = self._latest()
        if batch_id is not None:
            normalized_id = [batch_id] if isinstance(batch_id, int) else list(batch_id)
            if normalized_id <= state.batch:
                return
            state.batch = normalized_id
        self._add(state, df.to(self.schema))

    def last_batch(self) -> int | None:
        return next(iter(self._latest().batch), None)

    def read(self) -> DataFrame:
        return self._read(map(_folder_name, range(1, self._latest().number + 1)))

    def read_latest(self) -> DataFrame:
        """Return the rows from the most recent write."""
        return self._read(self._latest().latest_paths)

    def _add(self, state: _Commit, df: DataFrame) -> None:
        folder = _folder_name(state.number + 1)
        df.write.parquet(f"{self.path}/{folder}", mode="overwrite")
        state.latest_paths = [folder]
        self._commit(state)

    def _commit(self, state: _Commit) -> None:
        state.number += 1
        content = json.dumps(asdict(state)).encode()
        folders.write_file(self.spark, self._commit_file(state.number), content)

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, relying on contiguous commit numbers."""

        def is_missing(number: int) -> bool:
            return not folders.exists(self.spark, self._commit_file(number))

        latest, step = self._known_commits, 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        self._known_commits = latest
        if not latest:
            return _Commit()
        return _Commit(
            **json.loads(folders.read_file(self.spark, self._commit_file(latest)))
        )

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/commits/{_folder_name(number)}.json"

    def _read(self, paths: Iterable[str]) -> DataFrame:
        full_paths = [f"{self.path}/{path}" for path in paths]
        if not full_paths:
            return create_literal_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*full_paths)


class KeyedTable(AppendTable):
    """A table hash-bucketed by ``key``, or by the subset of key columns in ``bucket_by``.

    A batch reads, writes and compacts only the buckets containing its keys. When a bucket exceeds
    ``parts_per_bucket`` parts, its newer, smaller parts are compacted. When the average bucket size
    exceeds ``bucket_bytes``, the table is rehashed into more buckets, which happens each time it
    doubles in size. Null is a valid key. This class keeps all rows; subclasses merge by key.

    Parts that this instance wrote and later compacted are deleted several commits later, when no
    reader should need them. Parts from earlier runs are left to the folder's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        parts_per_bucket: int = PARTS_PER_BUCKET,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.bucket_bytes = bucket_bytes
        self.parts_per_bucket = parts_per_bucket
        self._own_paths: set[str] = set()
        self._superseded: deque[tuple[int, str]] = deque()

    def read(self) -> DataFrame:
        return self._current(dict(enumerate(self._latest().buckets)))

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that ``keys_df`` hashes to. It must have the ``bucket_by`` columns."""
        return self._current(self._buckets_of(keys_df))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read only the rows matching ``keys_df``. Not suitable for hot keys with many rows."""
        return self._current(self._buckets_of(keys_df), keys_df)

    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple parts (no-op here). Newer parts have a higher ``sequence``."""
        return df

    def _current(
        self, buckets: dict[int, list], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._read(_part_paths(buckets))
        needs_merge = any(len(parts) > 1 for parts in buckets.values())
        if needs_merge:
            folder = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3))
            df = df.withColumn("sequence", folder.cast("long"))
        if keys_df is not None:
            lookup_df = keys_df.toDF(*[f"wanted_{name}" for name in keys_df.columns])
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"wanted_{name}"))
                for name in keys_df.columns
            ]
            df = df.join(lookup_df, join_conditions, "left_semi")
        return (self._merged(df) if needs_merge else df).select(*self.schema.names)

    def _buckets_of(self, keys_df: DataFrame) -> dict[int, list]:
        buckets = self._latest().buckets
        if len(buckets) == 1:
            return dict(enumerate(buckets))
        bucket_ids = keys_df.select(self._bucket(len(buckets))).distinct().collect()
        return {bucket_id: buckets[bucket_id] for (bucket_id,) in bucket_ids}

    def _bucket(self, num_buckets: int) -> Column:
        bucket_cols = [
            F.col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(num_buckets))

    def _add(self, state: _Commit, df: DataFrame) -> None:
        state.latest_paths = self._file(state, df)
        self._commit(state)

        total_bytes = sum(size for parts in state.buckets for _, size in parts)
        if total_bytes > self.bucket_bytes * len(state.buckets):
            parts_to_rewrite = dict(enumerate(state.buckets))
            state.buckets = [
                [] for _ in range(math.ceil(2 * total_bytes / self.bucket_bytes))
            ]
        else:
            parts_to_rewrite = {
                bucket_id: _pop_parts_to_compact(parts)
                for bucket_id, parts in enumerate(state.buckets)
                if len(parts) > self.parts_per_bucket
            }
        if parts_to_rewrite:
            self._file(state, self._current(parts_to_rewrite))
            self._commit(state)
            self._retire(state.number, _part_paths(parts_to_rewrite))

    def _file(self, state: _Commit, df: DataFrame) -> list[str]:
        """Write one new part to each affected bucket and return the part paths."""
        commit_number = state.number + 1
        num_buckets = len(state.buckets)
        folder = f"{self.path}/{_folder_name(commit_number)}"
        bucketed_df = df.withColumn("bucket", self._bucket(num_buckets))
        rebalanced_df = (
            bucketed_df.hint("rebalance", "bucket") if num_buckets > 1 else bucketed_df
        )
        rebalanced_df.write.partitionBy("bucket").parquet(folder, mode="overwrite")
        sizes = folders.get_entry_sizes(self.spark, folder, "bucket=")
        for name, size in sizes.items():
            state.buckets[int(name.partition("=")[2])].append([commit_number, size])
        paths = [f"{_folder_name(commit_number)}/{name}" for name in sizes]
        self._own_paths.update(paths)
        return paths

    def _retire(self, commit_number: int, paths: list[str]) -> None:
        self._superseded.extend(
            (commit_number, path) for path in paths if path in self._own_paths
        )
        self._own_paths.difference_update(paths)
        while (
            self._superseded
            and self._superseded[0][0] + self.parts_per_bucket < commit_number
        ):
            folders.remove_owned_folder(
                self.spark, f"{self.path}/{self._superseded.popleft()[1]}"
            )


class TotalsTable(KeyedTable):
    """A keyed table that sums its measure columns by key across batches.

    Keys whose measures all sum to zero are dropped during the merge.
    """

    def _merged(self, df: DataFrame) -> DataFrame:
        measures = [column for column in self.schema if column.name not in self.key]
        sums = [
            F.sum(column.name).cast(column.dataType).alias(column.name)
            for column in measures
        ]
        is_zero = F.array(*[F.col(column.name).eqNullSafe(0) for column in measures])
        return df.groupBy(*self.key).agg(*sums).filter(F.array_contains(is_zero, False))


class UpsertTable(KeyedTable):
    """A keyed table that upserts each batch, keeping the latest row per key."""

    def _merged(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("sequence"))
        )
        return df.withColumn("age", row_num).filter(F.col("age") == 1)


def _folder_name(number: int) -> str:
    return f"{number:010d}"


def _part_paths(buckets: dict[int, list]) -> list[str]:
    return [
        f"{_folder_name(commit_number)}/bucket={bucket_id}"
        for bucket_id, parts in buckets.items()
        for commit_number, _ in parts
    ]


def _pop_parts_to_compact(parts: list) -> list:
    """Pop the two newest parts, then older ones while each is at most twice the bytes popped."""
    selected_parts = [parts.pop(), parts.pop()]
    while parts and parts[-1][1] <= 2 * sum(size for _, size in selected_parts):
        selected_parts.append(parts.pop())
    return selected_parts
