"""Stored monthly counts, updated incrementally from change batches without a full recount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallygrid.sources.store import Store
from tallygrid.upkeep.layers import LayeredTable
from tallygrid.upkeep.ledger import stage_moves, stage_initial_ledger

COUNTS = LayeredTable(
    "counts",
    "proc_id bigint, month_start date, n bigint",
    "year(month_start)",
    keys=["proc_id", "month_start"],
    combine={"n": "sum(n)"},
    keep="n != 0",
)


def initialize_counts(tx: DataFrame, root: str) -> None:
    """Store the monthly counts and initial ledger for `tx`, unless `root` is initialized."""
    store = Store(tx.sparkSession, root)
    if not store.version:
        ledger = stage_initial_ledger(store, tx)
        counts = (
            store.read_staged(ledger).groupBy(*COUNTS.keys).agg(count("*").alias("n"))
        )
        store.commit(ledger, store.stage(COUNTS, counts))


def apply_change_batch(changes: DataFrame, root: str) -> None:
    """Apply one batch of changes to the stored counts, skipping it if already processed.

    Only the affected counts are written. A count that drops to 0 is removed.
    """
    store = Store(changes.sparkSession, root)
    COUNTS.compact_if_due(store)
    if staged := stage_moves(store, changes):
        moves, deltas = staged
        store.commit(
            moves, COUNTS.stage_layer(store, deltas.withColumnRenamed("delta", "n"))
        )


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored counts per `proc_id` and `month_start`."""
    return COUNTS.read(Store(spark, root))
