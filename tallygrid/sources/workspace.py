"""Materialize intermediate results so they survive executor loss.

All data is written to the shared folder configured in `spark.checkpoint.dir`.
"""

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallygrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tallygrid/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by materializing it as Parquet in the shared folder.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which joins
    multiply on each iteration until computing it stalls the planner. A Parquet scan reports its
    actual size.
    """
    folder = new_scratch_path(df.sparkSession, "pass")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and collect bounded-size aggregate metrics in the same pass.

    Metrics are read from the completed query execution. An `Observation` would do the same, but
    on Spark 4.1 it leaves the session unserializable, which breaks the caller's MLlib models.
    """
    observed = df.observe(
        "noted", *(metric.alias(name) for name, metric in metrics.items())
    )
    df = checkpoint(observed)
    return df, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("noted").json()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Yields results in the order of `actions`, each as soon as it and all earlier ones are ready.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            pool.shutdown(cancel_futures=True)
