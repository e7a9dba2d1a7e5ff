"""Retrying a task that fails partway through does not affect output rows or metrics."""

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.workspace import checkpoint_with_metrics
from tests.support import assert_same_rows

SIZE = 60_000


def flaky_ids(spark):
    """Return all IDs below SIZE. Each task's first attempt yields one batch and then fails."""

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")

    return spark.range(SIZE, numPartitions=2).mapInArrow(fail_once, "id bigint")


def test_task_retry_does_not_affect_checkpoint_or_metrics(spark):
    df, metrics = checkpoint_with_metrics(
        flaky_ids(spark), n=count("*"), last=F.max("id")
    )
    assert metrics == {"n": SIZE, "last": SIZE - 1}
    assert_same_rows(df, spark.range(SIZE))


def test_task_retry_does_not_affect_stored_table(spark, root):
    store = Store(spark, root)
    table = StoredTable("ids", "id bigint")
    store.commit(store.stage(table, flaky_ids(spark)))
    assert_same_rows(store.read(table), spark.range(SIZE))
