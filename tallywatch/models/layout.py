"""Deterministic partitioning of training data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywatch.sources.folders import checkpoint_dataframe

_MAX_ROWS_PER_TASK = 2_000_000


def repartition_for_training(
    df: DataFrame,
    row_count: int,
    single_task_rows: int,
    key_cols: Sequence[str],
    kept: Sequence[str],
    max_tasks: float = math.inf,
) -> DataFrame:
    """Return the ``kept`` columns, repartitioned for the hundreds of passes that a fit makes.

    MLlib seeds its sampling per partition, so the partitioning depends only on the data, not on
    file layout, session settings or core count. Rows are hash-partitioned and sorted by
    ``key_cols``, which must form a unique key. The result is checkpointed to truncate its lineage,
    so that tasks do not carry the query plan in every pass.
    """
    partitioned = df.repartition(
        task_count(row_count, single_task_rows, max_tasks), *key_cols
    )
    return checkpoint_dataframe(
        partitioned.sortWithinPartitions(*key_cols).select(*kept)
    )


def task_count(
    row_count: int, single_task_rows: int, max_tasks: float = math.inf
) -> int:
    """Choose a task count, using square-root scaling to balance per-task and per-row costs.

    The result exceeds ``max_tasks`` only if a task would otherwise hold too many rows.
    """
    balanced_count = min(math.sqrt(row_count / single_task_rows), max_tasks)
    return math.ceil(max(balanced_count, row_count / _MAX_ROWS_PER_TASK, 1))
