"""Ledger of each transaction's procedure and month, so a change can decrement the right count.

`PLACES` holds the initial snapshot and is written once. Each batch adds a partition to `MOVES`,
with one row per applied change; this history makes duplicate and out-of-order changes safe. All
partitions are bucketed and sorted by `tx_id`, so only the incoming batch is shuffled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct

from tallygrid.operators.changes import get_latest_changes
from tallygrid.operators.counts import filter_active_dated
from tallygrid.sources.buckets import bucket_count, read_bucketed
from tallygrid.sources.store import DEFAULT_PARTITION, StagedWrite, Store, StoredTable
from tallygrid.sources.workspace import checkpoint_with_metrics

PLACES = StoredTable(
    "places", "tx_id bigint, change_id bigint, proc_id bigint, month_start date"
)

# A null month means that the transaction is not counted.
MOVES = StoredTable(
    "moves", f"{PLACES.schema}, old_proc_id bigint, old_month_start date"
)

MOVES_PER_COMPACTION = 8

# A replayed batch older than this is no longer skipped, but reprocessing it has no effect.
REMEMBERED_BATCHES = 32


def stage_initial_ledger(store: Store, tx: DataFrame) -> StagedWrite:
    """Stage the procedure and month of each active, dated transaction."""
    num_buckets = bucket_count(store.spark)
    entries = filter_active_dated(tx).selectExpr(
        "tx_id", "proc_id", "trunc(day, 'month') AS month_start"
    )
    staged = store.stage_bucketed(PLACES, entries, "tx_id", num_buckets)
    return replace(staged, notes={"buckets": num_buckets, "finished_batches": []})


def stage_moves(
    store: Store, changes: DataFrame
) -> tuple[StagedWrite, DataFrame] | None:
    """Stage a batch's moves and compute their net `delta` per `proc_id` and `month_start`.

    A batch is identified by a content fingerprint: the count and hash of its latest changes per
    transaction. Returns None if the batch is empty or recorded as already processed.
    """
    batch, metrics = checkpoint_with_metrics(
        get_latest_changes(changes, "tx_id", ["proc_id", "ts", "active"]),
        content=expr("count(*) || ':' || hex(bit_xor(xxhash64(change_id)))"),
        first=F.min("tx_id"),
        last=F.max("tx_id"),
    )
    finished_batches = store.progress["finished_batches"]
    if metrics["first"] is None or metrics["content"] in finished_batches:
        return None
    if len(store.folders(MOVES)) >= MOVES_PER_COMPACTION:
        _compact_moves(store)

    staged = _stage_moves_partition(
        store, get_new_moves(store, batch, metrics["first"], metrics["last"]), ()
    )
    finished_batches = [*finished_batches, metrics["content"]][-REMEMBERED_BATCHES:]
    unpivot_expr = "stack(2, proc_id, month_start, 1, old_proc_id, old_month_start, -1)"
    deltas = (
        store.read_staged(staged)
        .selectExpr(f"{unpivot_expr} AS (proc_id, month_start, delta)")
        .filter("month_start IS NOT NULL")
        .groupBy("proc_id", "month_start")
        .agg(F.sum("delta").alias("delta"))
    )
    return replace(staged, notes={"finished_batches": finished_batches}), deltas.filter(
        "delta != 0"
    )


def get_new_moves(
    store: Store, batch: DataFrame, min_tx_id: int, max_tx_id: int
) -> DataFrame:
    """Return a move for each change in `batch` that is newer than the ledger's state.

    `batch` is the output of `get_latest_changes`. The sorted files are scanned only between its
    minimum and maximum `tx_id`.
    """
    num_buckets = store.progress["buckets"]
    partitions = [
        *(
            (MOVES, partition)
            for partition in sorted(store.folders(MOVES), reverse=True)
        ),
        (PLACES, DEFAULT_PARTITION),
    ]
    joined = batch.repartition(num_buckets, "tx_id")
    state_cols = []
    for table, partition in partitions:
        state_cols.append(f"in_{partition}")
        stored = read_bucketed(
            store.spark,
            store.path(table, partition),
            table.schema,
            "tx_id",
            num_buckets,
        )
        stored = stored.filter(col("tx_id").between(min_tx_id, max_tx_id))
        state = struct("change_id", "proc_id", "month_start").alias(state_cols[-1])
        joined = joined.join(
            stored.select("tx_id", state).hint("merge"), "tx_id", "left"
        )
    return (
        joined.withColumn(
            "old", coalesce(*state_cols)
        )  # Columns are ordered newest first.
        .filter("coalesce(change_id > old.change_id, true)")
        .selectExpr(
            "tx_id",
            "change_id",
            "proc_id",
            "IF(active AND NOT deleted, trunc(ts, 'month'), NULL) AS month_start",
            "old.proc_id AS old_proc_id",
            "old.month_start AS old_month_start",
        )
    )


def _stage_moves_partition(
    store: Store, moves: DataFrame, replacing: tuple | None
) -> StagedWrite:
    partition = f"{store.version + 1:010d}"
    return store.stage_bucketed(
        MOVES, moves, "tx_id", store.progress["buckets"], partition, replacing
    )


def _compact_moves(store: Store) -> None:
    """Compact `MOVES` into one partition, keeping only the latest move per transaction."""
    latest_values = (
        max_by(name, "change_id").alias(name) for name in ("proc_id", "month_start")
    )
    moves = (
        store.read(MOVES)
        .groupBy("tx_id")
        .agg(F.max("change_id").alias("change_id"), *latest_values)
    )
    store.commit(_stage_moves_partition(store, moves, None))
