"""Block-level rollups and subtotals of the status report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from tallygrid.functions.cells import MONTHS, NOT_YET_ENABLED, sum_sql
from tallygrid.functions.months import month_start, year_of
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.report import REPORT_VALUES


def aggregate_block_months(grid: StatusGrid, measures: DataFrame) -> DataFrame:
    """Aggregate to one row per non-empty block and `month`, without building the dense grid.

    `measures` has `block_id`, `month` and columns to sum. The result adds counts of procedures
    enabled in the month (`n_opened`), live (`n_live`) and not yet enabled (`n_st`).
    """
    first, last = grid.span.first, grid.span.last
    # Clamp enablements outside the span to the month just before or just after it.
    enablements = grid.catalog.selectExpr(
        "block_id",
        f"least(greatest(live_from, {first - 1}), {last + 1}) AS month",
        "1 AS n_opened",
    )
    blocks = grid.catalog.select("block_id").distinct()
    month_spine = blocks.withColumn("month", explode(grid.span.month_array()))
    combined = measures.unionByName(enablements, True).unionByName(month_spine, True)
    measure_cols = [
        column for column in combined.columns if column not in month_spine.columns
    ]
    monthly = combined.groupBy("block_id", "month").agg(
        *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in measure_cols)
    )
    block_window = Window.partitionBy("block_id")
    n_live = F.sum("n_opened").over(block_window.orderBy("month"))
    n_st = F.sum("n_opened").over(block_window) - n_live
    with_counts = monthly.withColumns({"n_live": n_live, "n_st": n_st})
    return with_counts.filter(f"month BETWEEN {first} AND {last}")


def block_coverage(grid: StatusGrid) -> DataFrame:
    """Count the procedures that are not yet enabled, idle and in use, per block and month."""
    months = aggregate_block_months(
        grid, grid.used.selectExpr("block_id", "month", "1 AS n_used")
    )
    return months.withColumn("month_start", month_start("month")).selectExpr(
        "block_id",
        "month_start",
        "n_st",
        "n_live - n_used AS n_idle",
        "n_used",
        "n_opened",
        "try_divide(n_used, n_live) AS used_share",
    )


def block_report(grid: StatusGrid, blocks: DataFrame) -> DataFrame:
    """Build the block-level status report. A month is `ST` only if all the block's procedures are."""
    months = aggregate_block_months(grid, grid.used.select("block_id", "month", "n"))
    cell_sql = f"IF(n_live = 0, '{NOT_YET_ENABLED}', string(n))"
    years = months.groupBy("block_id", year_of("month").alias("year")).agg(
        *(
            expr(f"max(IF(pmod(month, 12) + 1 = {m}, {cell_sql}, NULL)) AS m{m}")
            for m in MONTHS
        ),
        F.sum("n").alias("total"),
    )
    return years.join(blocks, "block_id").selectExpr(
        "block_id", "block_order", "block_name", "year", *REPORT_VALUES
    )


def subtotals(grid: StatusGrid) -> DataFrame:
    """Sum totals, live cells and used procedures by procedure, block-year, block, year and overall.

    A procedure has one block and one row per year, so distinct procedure counts can be summed from
    the two finest grouping levels without a distinct aggregation.
    """
    years = grid.years.selectExpr(
        "block_id",
        "stack(2, proc_id, NULL, NULL, year) AS (proc_id, year)",
        f"{sum_sql()} AS total",
        "greatest(least(last_in_range, 12) - greatest(first_live, 1) + 1, 0) AS live_cells",
    )
    base_totals = years.groupBy("block_id", "proc_id", "year").agg(
        F.sum("total").alias("total"),
        F.sum("live_cells").alias("live_cells"),
        expr("count_if(total > 0) AS used_years"),
    )
    levels = base_totals.selectExpr(
        "*",
        "explode(IF(year IS NULL, array('proc', 'block', 'all'), array('block_year', 'year')))"
        " AS level",
    )
    return levels.groupBy(
        "level",
        expr("IF(level IN ('year', 'all'), NULL, block_id) AS block_id"),
        expr("IF(level = 'proc', proc_id, NULL) AS proc_id"),
        "year",
    ).agg(
        F.sum("total").alias("total"),
        F.sum("live_cells").alias("live_cells"),
        expr("sum(IF(year IS NULL, least(used_years, 1), used_years)) AS used_procs"),
    )
