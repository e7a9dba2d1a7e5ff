"""Point-in-time block counts and the causes of later restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tallygrid.functions.months import month_index, month_start
from tallygrid.operators.catalog import classify_proc_visibility, with_visibility_status
from tallygrid.operators.changes import apply_changes, get_latest_changes
from tallygrid.operators.counts import filter_active_dated
from tallygrid.operators.sizing import repartitioned_join, task_count
from tallygrid.operators.skew import Lookup, range_partitioned_window
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint

_TX_VALUES = ["proc_id", "ts", "active"]


def build_block_history(tables: Tables) -> DataFrame:
    """Return monthly block counts under both point-in-time and current procedure versions.

    Each transaction uses its procedure's version with the highest `change_id` as of the transaction
    time. This as-of join is a running maximum over a per-procedure timeline of versions and
    transactions. Transactions before a procedure's first change are pre-aggregated by month.
    """
    change_log = tables.read("proc_changes")
    proc_records = tables.read("procs").unionByName(
        change_log.distinct(), allowMissingColumns=True
    )
    versions = with_visibility_status(proc_records, tables).selectExpr(
        "proc_id",
        "changed_at AS at",
        """struct(change_id,
                  IF(verdict = 'SHOWN' AND op IS DISTINCT FROM 'D', block_id, NULL) AS block_id,
                  live_from) AS version""",
    )
    current_versions = versions.groupBy("proc_id").agg(
        F.min("at").alias("since"), F.max("version").alias("now")
    )

    tx = tables.read("proc_tx", "tx_id", *_TX_VALUES)
    tx = filter_active_dated(apply_changes(tx, tables.read("proc_tx_changes"), "tx_id"))
    tx_counts = (
        Lookup.of(current_versions, "proc_id")
        .join(tx, "inner", spread_by=["tx_id"])
        .withColumns(
            {"at": expr("IF(ts >= since, ts, NULL)"), "month": month_index("day")}
        )
        .groupBy("proc_id", "at", "month", "now.block_id", "now.live_from")
        .agg(count("*").alias("n"))
    )
    # Version rows have a null month, so they sort before transactions with the same timestamp.
    timeline = checkpoint(tx_counts.unionByName(versions, allowMissingColumns=True))
    timeline = range_partitioned_window(
        timeline, ["proc_id"], ["at", "month", "version"], maxima={"then": "version"}
    )
    unpivot_sql = (
        "stack(2, `then`.block_id, `then`.live_from, n, 0L, block_id, live_from, 0L, n)"
    )
    return (
        timeline.selectExpr(
            "month", f"{unpivot_sql} AS (block_id, live_from, n_then, n_now)"
        )
        .filter("block_id IS NOT NULL AND month >= live_from")
        .groupBy("block_id", month_start("month").alias("month_start"))
        .agg(F.sum("n_then").alias("n_then"), F.sum("n_now").alias("n_now"))
    )


def restatement_causes(tables: Tables) -> DataFrame:
    """Count the transactions that the two change logs add or remove, per block, year and `cause`.

    Transactions are pre-aggregated by state transition before joining the old and new catalogues.
    """
    updated_procs = apply_changes(
        tables.read("procs"), tables.read("proc_changes"), "proc_id"
    )
    transitions = checkpoint(_count_tx_transitions(tables))
    salt_columns = transitions.columns
    for side, snapshot in {
        "old": tables,
        "new": tables.replacing(procs=updated_procs),
    }.items():
        catalog = classify_proc_visibility(snapshot).selectExpr(
            f"proc_id AS {side}_proc_id",
            f"struct(block_id, active, verdict, live_from) AS {side}",
        )
        block_year_sql = f"""
            IF({side}.verdict = 'SHOWN' AND {side}_month >= {side}.live_from,
               struct({side}.block_id AS block_id, int({side}_month div 12) AS year), NULL)"""
        transitions = Lookup.of(catalog, f"{side}_proc_id").join(
            transitions, "left", salt_columns
        )
        transitions = transitions.withColumn(f"{side}_place", expr(block_year_sql))

    cause_sql = """
        CASE WHEN tx_cause IS NOT NULL THEN tx_cause
             WHEN (old.active IS TRUE) != (new.active IS TRUE) THEN 'PROC_STATUS'
             WHEN old.block_id IS DISTINCT FROM new.block_id THEN 'PROC_MOVED'
             ELSE 'ENABLEMENT'
        END AS cause"""
    return (
        transitions.filter("old_place IS DISTINCT FROM new_place")
        .selectExpr(
            cause_sql,
            "stack(2, new_place, n, 0L, old_place, 0L, n) AS (place, n_in, n_out)",
        )
        .filter("place IS NOT NULL")
        .groupBy("place.block_id", "place.year", "cause")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
        .withColumn("delta", col("n_in") - col("n_out"))
    )


def _count_tx_transitions(tables: Tables) -> DataFrame:
    """Count transactions by `tx_cause` and old and new procedure and month (null if inactive)."""
    active_month = month_index("IF(active, ts, NULL)").alias("month")
    state = struct("proc_id", expr("active IS TRUE AS active"), active_month)
    snapshot = tables.read("proc_tx", "tx_id", *_TX_VALUES).select(
        "tx_id", state.alias("old")
    )
    change_log = tables.read("proc_tx_changes")
    latest_changes = get_latest_changes(change_log, "tx_id", _TX_VALUES)
    changes = latest_changes.select("tx_id", "deleted", state.alias("set"))
    joined = repartitioned_join(
        snapshot, changes, ["tx_id"], "full", task_count(snapshot, change_log)
    )
    cause = expr("""
        CASE WHEN old IS NULL THEN 'TX_ADDED'
             WHEN new IS NULL THEN 'TX_DELETED'
             WHEN old.active != new.active THEN 'TX_FLAG'
             WHEN old != new THEN 'TX_CORRECTED'
        END AS tx_cause""")
    group_keys = (
        expr(f"{s}.{v} AS {s}_{v}")
        for s in ("old", "new")
        for v in ("proc_id", "month")
    )
    return (
        joined.selectExpr(
            "old", "IF(deleted IS NULL, old, IF(deleted, NULL, set)) AS new"
        )
        .groupBy(cause, *group_keys)
        .agg(count("*").alias("n"))
    )
