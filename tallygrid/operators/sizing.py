"""Scale shuffle partitions with row count to keep per-task memory bounded.

Spark sizes a shuffle by the session's partition count and by compressed bytes. Narrow rows use
about 20 times that size once sorted or hashed, so these helpers size shuffles by row count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.tallygrid.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def task_count(*inputs: DataFrame) -> int | None:
    """Return a task count that bounds rows per task and is at least the default parallelism.

    Return None if all rows fit in one task, leaving shuffle sizing to Spark. This runs a count on
    each of `inputs`, so they should be cheap to read.
    """
    spark = inputs[0].sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    required_tasks = ceil(sum(df.count() for df in inputs) / rows_per_task)
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], tasks: int | None
) -> DataFrame:
    """Hash-partition into `tasks` partitions, if set, ahead of a join, aggregation or window."""
    return df.repartition(tasks, *key_cols) if tasks else df


def repartitioned_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    """Join two large tables with few rows per join key, in at least `tasks` tasks if set."""
    return repartition_by_key(left, key_cols, tasks).join(
        repartition_by_key(right, key_cols, tasks), list(key_cols), how
    )
