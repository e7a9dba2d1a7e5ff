"""Reports by fiscal quarter, ISO week and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, when

from tallygrid.functions.cells import NOT_YET_ENABLED, cell_sql, sum_sql
from tallygrid.functions.months import ascending, month_index, month_start
from tallygrid.operators.catalog import build_shown_procs_lookup, shown_procs
from tallygrid.operators.counts import checkpoint_with_span, filter_active_dated
from tallygrid.operators.grid import StatusGrid
from tallygrid.sources.tables import Tables

_MAX_WEEKS = 53


def build_fiscal_grid(tables: Tables, first_month: int) -> StatusGrid:
    """Build the full-history grid by fiscal year, labelled by the calendar year in which it ends.

    Dates are shifted forward so that `first_month` becomes January, aligning fiscal years with
    calendar years.
    """
    if not 1 <= first_month <= 12:
        raise ValueError(f"first_month must be from 1 to 12, not {first_month}")
    month_offset = (13 - first_month) % 12
    return StatusGrid.counting(
        filter_active_dated(tables.activity).withColumn(
            "day", add_months("day", month_offset)
        ),
        shown_procs(tables).withColumn("live_from", col("live_from") + month_offset),
    )


def fiscal_quarter_report(tables: Tables, first_month: int = 10) -> DataFrame:
    """Return quarter cells and a total per procedure and fiscal year starting in `first_month`."""
    year_rows = build_fiscal_grid(tables, first_month).years
    quarter_exprs = [f"{cell_sql(3 * q - 2, 3 * q)} AS q{q}" for q in range(1, 5)]
    return year_rows.selectExpr(
        "proc_id", "year AS fiscal_year", *quarter_exprs, f"{sum_sql()} AS total"
    )


def weekly_report(tables: Tables) -> DataFrame:
    """Return an array of weekly cells and a total per procedure and ISO year."""
    weekly_counts_sql = ", ".join(
        f"count_if(week = {week})" for week in range(1, _MAX_WEEKS + 1)
    )
    counts = (
        filter_active_dated(tables.activity)
        .selectExpr(
            "*", "extract(YEAROFWEEK FROM day) AS iso_year", "weekofyear(day) AS week"
        )
        .groupBy("proc_id", "iso_year")
        .agg(
            expr(f"array({weekly_counts_sql}) AS counts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    counts, span = checkpoint_with_span(
        counts, _week_index("first_ts"), _week_index("last_ts")
    )

    iso_years = ascending(span.first // _MAX_WEEKS, span.last // _MAX_WEEKS)
    procs = shown_procs(tables).select(
        "proc_id", _week_index("enabled_on").alias("live_from")
    )
    year_rows = procs.hint("rebalance").withColumn("iso_year", explode(iso_years))

    # Split each year's weeks into four segments: before the range, ST, live, and after the range.
    # 28 December always falls in the last week of its ISO year.
    first_week_sql = f"iso_year * {_MAX_WEEKS}"
    segments = year_rows.join(counts, ["proc_id", "iso_year"], "left").selectExpr(
        "*",
        "weekofyear(make_date(iso_year, 12, 28)) AS year_end",
        f"greatest({span.first} - {first_week_sql}, 0) AS range_start",
        f"least({span.last} - {first_week_sql} + 1, year_end) AS range_end",
        f"least(greatest(live_from - {first_week_sql}, range_start), range_end) AS live_start",
        "slice(counts, live_start + 1, range_end - live_start) AS live",
    )
    return segments.selectExpr(
        "proc_id",
        "iso_year",
        f"""concat(array_repeat(string(NULL), range_start),
                   array_repeat('{NOT_YET_ENABLED}', live_start - range_start),
                   coalesce(CAST(live AS array<string>), array_repeat('0', range_end - live_start)),
                   array_repeat(string(NULL), year_end - range_end)) AS weeks""",
        "coalesce(aggregate(array_remove(live, 0L), 0L, (total, n) -> total + n), 0) AS total",
    )


def _week_index(date_column: str) -> Column:
    """Return an increasing ISO week index that reserves 53 weeks for every year."""
    return expr(
        f"extract(YEAROFWEEK FROM {date_column}) * {_MAX_WEEKS} + weekofyear({date_column}) - 1"
    )


def build_daily_series(tables: Tables) -> DataFrame:
    """Build a zero-filled daily series of counted transactions for each active block.

    Includes rolling 7-day and month-to-date sums.
    """
    procs_lookup = build_shown_procs_lookup(tables, "block_id", "live_from")
    tx = filter_active_dated(tables.activity).select("proc_id", "day")
    # Group uncounted transactions under a null block_id to preserve the history span.
    counted_block_id = when(month_index("day") >= col("live_from"), col("block_id"))
    daily_counts = (
        procs_lookup.tally(tx, "left")
        .groupBy(counted_block_id.alias("block_id"), "day")
        .agg(F.sum("n").alias("n"))
    )
    daily_counts, span = checkpoint_with_span(daily_counts, month_index("day"))

    date_spine = (
        tables.read("proc_blocks")
        .filter("active")
        .select("block_id", explode(span.month_array()).alias("month"))
        .withColumn("first", month_start("month"))
        .selectExpr("*", "explode(sequence(0, day(last_day(first)) - 1)) AS offset")
        .selectExpr("block_id", "month", "date_add(first, offset) AS day")
    )
    seven_day_window = Window.partitionBy("block_id").orderBy("day").rowsBetween(-6, 0)
    month_to_date_window = Window.partitionBy("block_id", "month").orderBy("day")
    return (
        date_spine.join(daily_counts, ["block_id", "day"], "left")
        .fillna({"n": 0})
        .select(
            "block_id",
            "day",
            "n",
            F.sum("n").over(seven_day_window).alias("n_7_days"),
            F.sum("n").over(month_to_date_window).alias("month_to_date"),
        )
    )
