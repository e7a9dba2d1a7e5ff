"""Net corrections to the monthly counts, computed from a stream of transaction changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.sources.store import StagedWrite, Store
from tallygrid.streaming.batches import idempotent_batch_writer
from tallygrid.upkeep.counts_table import COUNTS, initialize_counts
from tallygrid.upkeep.layers import LayeredTable
from tallygrid.upkeep.ledger import stage_moves

CORRECTIONS = LayeredTable(
    "corrections",
    "proc_id bigint, month_start date, delta bigint",
    COUNTS.divided_by,
    keys=COUNTS.keys,
    combine={"delta": "sum(delta)"},
    keep="delta != 0",
)


def maintain_corrections(
    changes: DataFrame, tx: DataFrame, root: str
) -> DataStreamWriter:
    """Maintain one row for each count that differs from the initial snapshot `tx`.

    Changes may be duplicated or out of order. `tx` is read once, before the first run, and each
    batch writes only the corrections it affects.
    """
    initialize_counts(tx, root)

    def stage_batch(store: Store, batch_df: DataFrame) -> list[StagedWrite]:
        CORRECTIONS.compact_if_due(store)
        if staged := stage_moves(store, batch_df):
            ledger_write, deltas = staged
            return [ledger_write, CORRECTIONS.stage_layer(store, deltas)]
        return []

    return idempotent_batch_writer(changes, root, stage_batch)


def read_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Read the corrections as of the last committed batch, with before and after counts."""
    store = Store(spark, root)
    corrections = CORRECTIONS.read(store).alias("fix")
    counts = COUNTS.read(store)
    join_condition = [corrections[key].eqNullSafe(counts[key]) for key in COUNTS.keys]
    return corrections.join(counts, join_condition, "left").selectExpr(
        "fix.proc_id",
        "fix.month_start",
        "coalesce(n, 0) AS n_before",
        "coalesce(n, 0) + delta AS n_after",
        "delta",
    )
