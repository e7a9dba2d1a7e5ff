"""Change data capture (CDC): apply change logs and find restatements of published figures.

For each row, the change with the highest `change_id` takes effect: `D` deletes the row and any
other `op` upserts the full row. Duplicate and out-of-order events therefore don't affect the result.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallygrid.functions.cells import NOT_YET_ENABLED
from tallygrid.functions.months import (
    ascending,
    timestamp_ntz_literal,
    month_index,
    month_start,
)
from tallygrid.operators.catalog import shown_procs
from tallygrid.operators.counts import checkpoint_with_span, filter_active_dated
from tallygrid.operators.sizing import repartitioned_join, task_count
from tallygrid.operators.skew import Lookup, range_partitioned_window
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint


def get_latest_changes(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest change per `key`: its `change_id`, a `deleted` flag and its values.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row map-side.
    """
    return changes.groupBy(key).agg(
        F.max("change_id").alias("change_id"),
        expr("max_by(op = 'D', change_id) AS deleted"),
        *(expr(f"max_by({column}, change_id) AS {column}") for column in value_columns),
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes in a change log to `df`."""
    value_columns = [column for column in df.columns if column != key]
    latest_changes = Lookup.of(get_latest_changes(changes, key, value_columns), key)
    upserts = latest_changes.rows.filter("NOT deleted").select(key, *value_columns)
    return _join_changes(df, latest_changes, "left_anti").unionByName(upserts)


def _join_changes(df: DataFrame, latest_changes: Lookup, how: str) -> DataFrame:
    """Join `df` with the `change_id` from `get_latest_changes`, keeping partition sizes bounded."""
    change_ids = latest_changes.side.select(*latest_changes.key, "change_id")
    if latest_changes.fits:
        return df.join(change_ids, latest_changes.key, how)
    return repartitioned_join(
        df, change_ids, latest_changes.key, how, task_count(df, change_ids)
    )


def filter_recorded_before(tables: Tables, cutoff: datetime) -> Tables:
    """Return the tables with only the transactions recorded before `cutoff`."""
    recorded_tx = tables.read("proc_tx").filter(
        col("recorded_at") < timestamp_ntz_literal(cutoff)
    )
    return tables.replacing(proc_tx=recorded_tx)


def apply_change_logs(tables: Tables, until: datetime | None = None) -> Tables:
    """Return the tables with both change logs applied, optionally as a point-in-time snapshot.

    If `until` is set, only transactions recorded and changes made before it are included.
    """
    before_cutoff = (
        lit(True) if until is None else col("changed_at") < timestamp_ntz_literal(until)
    )
    tables = tables if until is None else filter_recorded_before(tables, until)
    tx = tables.read("proc_tx", "tx_id", "proc_id", "ts", "active")
    tx_log = tables.read("proc_tx_changes")
    proc_log = tables.read("proc_changes")
    return tables.replacing(
        proc_tx=apply_changes(tx, tx_log.filter(before_cutoff), "tx_id"),
        procs=apply_changes(
            tables.read("procs"), proc_log.filter(before_cutoff), "proc_id"
        ),
    )


def proc_versions(procs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each procedure: every version with its validity interval.

    The original catalogue row comes first, then the changes in log order. A delete closes the
    previous version without creating a new one.
    """
    events = procs.unionByName(changes.distinct(), allowMissingColumns=True)
    creates_version = "op IS DISTINCT FROM 'D'"
    ordered = range_partitioned_window(
        events,
        by=["proc_id"],
        order=["change_id"],
        sums={"version": f"int({creates_version})"},
        leads={"valid_to": "changed_at"},
    )
    return ordered.filter(creates_version).selectExpr(
        "proc_id",
        "int(version) AS version",
        "change_id",
        *(column for column in procs.columns if column != "proc_id"),
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def find_restatements(tables: Tables) -> DataFrame:
    """Find the cells in published months whose text differs after applying both change logs.

    One scan counts each cell both before and after the changes. Empty cells are generated only
    for the months in which a catalogue change alters whether a procedure is shown or live.
    """
    counts, span = checkpoint_with_span(
        _count_before_and_after(tables), expr("IF(old_n > 0, month, NULL)")
    )
    updated_procs = apply_changes(
        tables.read("procs"), tables.read("proc_changes"), "proc_id"
    )
    old_shown = shown_procs(tables).selectExpr("proc_id", "live_from AS old_from")
    new_shown = shown_procs(tables.replacing(procs=updated_procs))
    new_shown = new_shown.selectExpr("proc_id", "live_from AS new_from")
    procs = checkpoint(old_shown.join(new_shown, "proc_id", "full"))

    shown_in_both = "old_from IS NOT NULL AND new_from IS NOT NULL"
    first = (
        f"greatest(IF({shown_in_both}, least(old_from, new_from), NULL), {span.first})"
    )
    last = f"least(IF({shown_in_both}, greatest(old_from, new_from) - 1, NULL), {span.last})"
    reclassified = procs.select(
        "proc_id", explode(ascending(first, last)).alias("month")
    )

    def format_cell(prefix: str) -> Column:
        return expr(f"""
            CASE WHEN month < {prefix}_from THEN '{NOT_YET_ENABLED}'
                 WHEN month >= {prefix}_from THEN string(coalesce({prefix}_n, 0))
            END AS {prefix}_cell""")

    published = counts.filter(f"month BETWEEN {span.first} AND {span.last}")
    n_partitions = task_count(counts, reclassified)
    cells = repartitioned_join(
        published, reclassified, ["proc_id", "month"], "full", n_partitions
    )
    return (
        repartitioned_join(cells, procs, ["proc_id"], "inner", n_partitions)
        .select(
            "proc_id",
            month_start("month").alias("month_start"),
            format_cell("old"),
            format_cell("new"),
        )
        .filter("old_cell IS DISTINCT FROM new_cell")
    )


def _count_before_and_after(tables: Tables) -> DataFrame:
    """Count active transactions per `proc_id` and `month` index, before and after the changes."""
    value_columns = ["proc_id", "ts", "active"]
    latest_changes = Lookup.of(
        get_latest_changes(tables.read("proc_tx_changes"), "tx_id", value_columns),
        "tx_id",
    )
    tx = filter_active_dated(tables.read("proc_tx", "tx_id", *value_columns))
    existing = _join_changes(tx, latest_changes, "left").selectExpr(
        "proc_id", "day", "1 AS old_n", "int(change_id IS NULL) AS new_n"
    )
    upserts = filter_active_dated(latest_changes.rows.filter("NOT deleted")).selectExpr(
        "proc_id", "day", "0 AS old_n", "1 AS new_n"
    )
    return (
        existing.unionByName(upserts)
        .groupBy("proc_id", month_index("day").alias("month"))
        .agg(F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n"))
    )
