"""The stored transaction table, partitioned by the month of `ts`."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.months import DateRange
from tallygrid.operators.changes import get_latest_changes
from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.tables import ddl
from tallygrid.upkeep.writes import stage_upsert

UNDATED = "undated"
DELETED = "deleted"

# A partition label is the year-month prefix of an ISO date, such as 2024-02.
_LABEL_LENGTH = 7

TRANSACTIONS = StoredTable(
    "transactions",
    ddl("proc_tx"),
    f"coalesce(left(string(date(ts)), {_LABEL_LENGTH}), '{UNDATED}')",
)

# The same table with the two columns added by merges; they read as null from files that lack them.
# A deleted transaction leaves a tombstone in a dedicated partition, so that an older change that
# arrives out of order cannot restore it.
MERGED = StoredTable(
    TRANSACTIONS.name,
    f"{TRANSACTIONS.schema}, last_change_id bigint, deleted boolean",
    f"IF(deleted, '{DELETED}', {TRANSACTIONS.divided_by})",
)


def store_transactions(tx: DataFrame, root: str) -> None:
    """Write all of `tx`, partitioned by month."""
    store = Store(tx.sparkSession, root)
    store.commit(store.stage(TRANSACTIONS, tx))


def reload_month(tx: DataFrame, root: str, year: int, month: int) -> None:
    """Overwrite one month's partition with its rows from `tx`, leaving other months unchanged.

    If changes have been merged into the table, `tx` must reflect them too.
    """
    store = Store(tx.sparkSession, root)
    dates = DateRange(
        date(year, month, 1), date(year, month, monthrange(year, month)[1])
    )
    partition = dates.start.isoformat()[:_LABEL_LENGTH]
    store.commit(store.stage(TRANSACTIONS, tx.filter(dates.holds("ts")), [partition]))


def merge_changes(changes: DataFrame, root: str) -> None:
    """Merge a full or partial change log, rewriting each changed row's old and new partitions.

    A change is applied only if it is newer than the row's `last_change_id`. The row's
    `recorded_at` is set to the time of the change.
    """
    store = Store(changes.sparkSession, root)
    value_cols = ["proc_id", "ts", "active"]
    incoming = get_latest_changes(
        changes, "tx_id", [*value_cols, "changed_at"]
    ).selectExpr(
        "tx_id",
        *value_cols,
        "changed_at AS recorded_at",
        "change_id AS last_change_id",
        "deleted",
    )
    is_newer = "coalesce(new.last_change_id > old.last_change_id, true)"
    store.commit(
        stage_upsert(store, MERGED, incoming, ["tx_id"], is_newer, "last_change_id")
    )


def read_transactions(
    spark: SparkSession, root: str, dates: DateRange | None = None
) -> DataFrame:
    """Read the stored transactions with their `last_change_id`, pruned to `dates` if given."""
    store = Store(spark, root)
    partitions = store.folders(MERGED).keys() - {DELETED}
    if dates is None:
        return store.read(MERGED, partitions).drop("deleted")
    first_month = dates.start.isoformat()[:_LABEL_LENGTH]
    last_month = dates.end.isoformat()[:_LABEL_LENGTH]
    selected_partitions = {p for p in partitions if first_month <= p <= last_month}
    return (
        store.read(MERGED, selected_partitions)
        .filter(dates.holds("ts"))
        .drop("deleted")
    )
