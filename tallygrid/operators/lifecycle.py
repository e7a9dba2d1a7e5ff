"""Procedure adoption and inactivity metrics.

Idle cells are derived arithmetically from used cells and never materialised. Windows run over a
procedure's months or days, so partition size is bounded by the date range, not transaction volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, row_number

from tallygrid.functions.months import month_index, month_start, year_of
from tallygrid.functions.frames import ROWS_THROUGH_CURRENT
from tallygrid.operators.catalog import build_shown_procs_lookup
from tallygrid.operators.counts import checkpoint_with_span, filter_active_dated
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.rollups import aggregate_block_months
from tallygrid.sources.tables import Tables


def _month_window(partition_key: str) -> WindowSpec:
    return Window.partitionBy(partition_key).orderBy("month")


def transitions(grid: StatusGrid) -> DataFrame:
    """Count month-to-month state transitions between ST, IDLE and USED, per block and year."""
    used_last_month = lag("month").over(_month_window("proc_id")) == col("month") - 1
    usage_flags = grid.used.select(
        "block_id",
        "month",
        lit(1).alias("used"),
        expr("int(month = live_from) AS used_at_once"),
        used_last_month.cast("int").alias("used_again"),
    )
    block_months = aggregate_block_months(grid, usage_flags).withColumn(
        "used_before", lag("used").over(_month_window("block_id"))
    )
    monthly_transitions = block_months.filter(f"month > {grid.span.first}").selectExpr(
        "block_id",
        "month",
        """stack(7,
            'ST', 'ST', n_st,
            'ST', 'IDLE', n_opened - used_at_once,
            'ST', 'USED', used_at_once,
            'USED', 'USED', used_again,
            'USED', 'IDLE', used_before - used_again,
            'IDLE', 'USED', used - used_again - used_at_once,
            'IDLE', 'IDLE', n_live - n_opened - used_before - (used - used_again - used_at_once)
        ) AS (from_state, to_state, n)""",
    )
    yearly_transitions = (
        monthly_transitions.filter("n > 0")
        .groupBy("block_id", year_of("month").alias("year"), "from_state", "to_state")
        .agg(F.sum("n").alias("n"))
    )
    from_state_total = F.sum("n").over(
        Window.partitionBy("block_id", "year", "from_state")
    )
    return yearly_transitions.withColumn("share", col("n") / from_state_total)


def find_inactivity_gaps(grid: StatusGrid, min_months: int = 3) -> DataFrame:
    """Find gaps of at least `min_months` consecutive live months without transactions."""
    first_month = grid.span.first
    last_month = grid.span.last
    start_sentinels = grid.catalog.selectExpr(
        "proc_id",
        f"greatest(live_from, {first_month}) - 1 AS month",
        "false AS used_before",
    )
    boundaries = grid.used.selectExpr(
        "proc_id", "month", "true AS used_before"
    ).unionByName(start_sentinels)
    gaps = boundaries.withColumn(
        "next_use", lead("month", 1, last_month + 1).over(_month_window("proc_id"))
    )
    return gaps.select(
        "proc_id",
        month_start("month + 1").alias("first_month"),
        month_start("next_use - 1").alias("last_month"),
        expr("next_use - month - 1 AS n_months"),
        expr(f"next_use > {last_month} AS ongoing"),
        "used_before",
    ).filter(f"n_months >= {max(min_months, 1)}")


def compute_time_to_first_use(tables: Tables) -> DataFrame:
    """Compute days to first and tenth use for each procedure enabled within the history span."""
    procs_lookup = build_shown_procs_lookup(tables, "block_id", "enabled_on")
    tx = filter_active_dated(tables.activity).select("proc_id", "day", "ts")
    cumulative_window = (
        Window.partitionBy("proc_id").orderBy("day").rowsBetween(*ROWS_THROUGH_CURRENT)
    )
    # Group transactions that don't count as a use under a null id to preserve the history span.
    daily_counts = (
        procs_lookup.tally(tx, "left", least=["ts"])
        .groupBy(expr("IF(day >= enabled_on, proc_id, NULL) AS proc_id"), "day")
        .agg(F.sum("n").alias("n"), F.min("ts").alias("ts"))
        .withColumn("so_far", F.sum("n").over(cumulative_window))
    )
    usage = daily_counts.groupBy("proc_id").agg(
        F.sum("n").alias("n_uses"),
        F.min("ts").alias("first_ts"),
        expr("min(IF(so_far >= 10, day, NULL)) AS tenth_day"),
        F.max("day").alias("last_day"),
    )
    usage, span = checkpoint_with_span(
        usage, month_index("first_ts"), month_index("last_day")
    )
    enabled_procs = procs_lookup.rows.filter(
        month_index("enabled_on").between(span.first, span.last)
    )
    return enabled_procs.join(usage, "proc_id", "left").selectExpr(
        "proc_id",
        "block_id",
        "enabled_on",
        "coalesce(n_uses, 0) AS n_uses",
        "first_ts",
        "datediff(date(first_ts), enabled_on) AS days_to_first",
        "datediff(tenth_day, enabled_on) AS days_to_tenth",
    )


def compute_cohort_adoption(grid: StatusGrid) -> DataFrame:
    """Compute usage by months since enablement for each yearly cohort within the history span."""
    enabled_in_span = f"live_from BETWEEN {grid.span.first} AND {grid.span.last}"
    cohort_months = (
        grid.catalog.filter(enabled_in_span)
        .groupBy("live_from")
        .agg(count("*").alias("n_procs"))
        .selectExpr("*", f"explode(sequence(live_from, {grid.span.last})) AS month")
    )
    cohort_usage = (
        grid.used.filter(enabled_in_span)
        .withColumn("nth", row_number().over(_month_window("proc_id")))
        .groupBy("live_from", "month")
        .agg(F.sum("n").alias("n_tx"), expr("count_if(nth = 1) AS n_starting"))
    )
    return (
        cohort_months.join(cohort_usage, ["live_from", "month"], "left")
        .withColumn("n_started", F.sum("n_starting").over(_month_window("live_from")))
        .withColumn("age_months", expr("month - live_from"))
        .groupBy(year_of("live_from").alias("cohort_year"), "age_months")
        .agg(
            F.sum("n_procs").alias("n_procs"),
            expr("coalesce(sum(n_started), 0) AS n_started"),
            expr("coalesce(sum(n_tx), 0) AS n_tx"),
        )
        .selectExpr("*", "n_tx / n_procs AS mean_tx")
    )
