"""Audits of the data that the report excludes, hides, merges or double-counts."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    last_day,
    lit,
    struct,
    when,
)

from tallygrid.functions.cells import CELL_COLUMNS
from tallygrid.functions.months import month_index, month_start
from tallygrid.operators.catalog import (
    DISPLAY_KEY,
    exclusion_reason,
    build_shown_procs_lookup,
    build_visibility_lookup,
)
from tallygrid.operators.counts import filter_active_dated
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.report import report_rows
from tallygrid.operators.skew import Lookup
from tallygrid.sources.tables import Tables


def reconcile_transactions(tables: Tables) -> DataFrame:
    """Count all transactions by month and outcome: COUNTED, or the exclusion reason."""
    tx = tables.activity.select("proc_id", "active", month_index("ts").alias("month"))
    outcome = when(col("active"), coalesce(exclusion_reason(), lit("COUNTED")))
    return (
        build_visibility_lookup(tables)
        .tally(tx, "left")
        .groupBy("month", outcome.otherwise("INACTIVE_TX").alias("outcome"))
        .agg(F.sum("n").alias("n"))
        .select(month_start("month").alias("month_start"), "outcome", "n")
    )


def find_early_activity(tables: Tables) -> DataFrame:
    """Find procedures used before their enablement date, and how much of that use `ST` hides."""
    tx = filter_active_dated(tables.activity).select("proc_id", "day", "ts")
    monthly_counts = (
        build_shown_procs_lookup(tables, "enabled_on")
        .tally(tx, least=["ts"])
        .filter("day < enabled_on")
        .groupBy("proc_id", "enabled_on", last_day("day").alias("month_end"))
        .agg(F.sum("n").alias("n"), F.min("ts").alias("ts"))
    )
    return monthly_counts.groupBy("proc_id", "enabled_on").agg(
        F.min("ts").alias("first_ts"),
        expr("datediff(enabled_on, date(min(ts))) AS days_early"),
        expr("sum(IF(month_end < enabled_on, n, 0)) AS n_hidden"),
        expr("count_if(month_end < enabled_on) AS hidden_months"),
        expr("sum(IF(month_end < enabled_on, 0, n)) AS n_counted"),
    )


def find_display_key_collisions(grid: StatusGrid) -> DataFrame:
    """Find display keys shared by several procedures, with their actual and displayed totals."""
    keyed = grid.catalog.withColumn("display_key", struct(*DISPLAY_KEY))
    key_counts = keyed.groupBy("display_key").agg(
        count("*").alias("n_procs"), F.min("proc_id").alias("first_proc_id")
    )
    collisions = Lookup.of(key_counts.filter("n_procs > 1"), "display_key")
    colliding_procs = collisions.join(keyed, "inner", spread_by=["proc_id"])
    report = report_rows(
        replace(grid, catalog=colliding_procs).years, per=["first_proc_id"]
    )
    displayed_sql = " + ".join(
        f"coalesce(try_cast({cell} AS bigint), 0)" for cell in CELL_COLUMNS
    )
    totals = report.groupBy("first_proc_id").agg(
        F.sum("total").alias("total"), expr(f"sum({displayed_sql}) AS displayed_total")
    )
    return collisions.rows.join(totals, "first_proc_id", "left").selectExpr(
        "display_key.*",
        "n_procs",
        "first_proc_id",
        "coalesce(total, 0) AS total",
        "coalesce(displayed_total, 0) AS displayed_total",
    )


def find_duplicate_submissions(tx: DataFrame) -> DataFrame:
    """Find active transactions with the same `proc_id` and `ts` as one with a smaller `tx_id`.

    Midnight timestamps are treated as date-only values and never count as duplicates.
    """
    dedup_key = ["proc_id", "ts"]
    active_tx = tx.filter("active").select("tx_id", *dedup_key)
    candidates = active_tx.filter("proc_id IS NOT NULL AND ts > date(ts)")
    groups = candidates.groupBy(*dedup_key).agg(
        F.min("tx_id").alias("original_tx_id"), count("*").alias("group_size")
    )
    return (
        Lookup.of(groups.filter("group_size > 1"), *dedup_key)
        .join(active_tx, "inner", spread_by=["tx_id"])
        .filter("tx_id > original_tx_id")
        .select("tx_id", *dedup_key, "original_tx_id", "group_size")
    )


def count_arrivals(tables: Tables) -> DataFrame:
    """Count the report's transactions as `n` by block, `month` index and arrival lag in months."""
    month = month_index("day")
    tx = filter_active_dated(tables.read("proc_tx")).select(
        "proc_id",
        month.alias("month"),
        greatest(month_index("recorded_at") - month, lit(0)).alias("lag_months"),
    )
    return (
        build_shown_procs_lookup(tables, "block_id", "live_from")
        .tally(tx)
        .filter("month >= live_from")
        .groupBy("block_id", "month", "lag_months")
        .agg(F.sum("n").alias("n"))
    )


def build_arrival_triangle(tables: Tables) -> DataFrame:
    """Return the cumulative count and share of each block's monthly transactions by arrival lag."""
    month_window = Window.partitionBy("block_id", "month")
    n_known = F.sum("n").over(month_window.orderBy("lag_months"))
    return count_arrivals(tables).select(
        "block_id",
        month_start("month").alias("month_start"),
        "lag_months",
        "n",
        n_known.alias("n_known"),
        (n_known / F.sum("n").over(month_window)).alias("share_known"),
    )
