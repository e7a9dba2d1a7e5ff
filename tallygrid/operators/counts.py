"""Transaction counts. Every operator here scans the transaction table once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from tallygrid.functions.cells import MONTHS
from tallygrid.functions.months import (
    EMPTY_MONTH_SPAN,
    DateRange,
    MonthSpan,
    month_index,
    month_start,
)
from tallygrid.operators.skew import Lookup
from tallygrid.sources.workspace import checkpoint_with_metrics


def filter_active_dated(tx: DataFrame) -> DataFrame:
    """Filter to active transactions with a timestamp and add their `day`.

    Computing `day` is the most expensive step per row. The fallback is never used, but it makes
    `day` non-nullable, so Spark doesn't recompute it for the null checks that joins add.
    """
    dated = tx.filter("active AND ts IS NOT NULL")
    return dated.selectExpr("*", "coalesce(date(ts), DATE '1970-01-01') AS day")


def count_by_year(
    df: DataFrame, keys: Sequence[str] = ("proc_id",), weight: str = "1L"
) -> DataFrame:
    """Return one row per key and `year` of `day`, with the monthly counts `n1`..`n12`.

    `weight` is a SQL expression for the number of transactions a row represents. Counting and
    pivoting share one aggregation, so there is a single shuffle, after map-side aggregation has
    reduced each hot key to one row per year in each task.
    """
    dated = df.selectExpr("*", "year(day) AS year", "month(day) AS month")
    return dated.groupBy(*keys, "year").agg(
        *(
            expr(f"sum(IF(month = {month}, {weight}, 0L)) AS n{month}")
            for month in MONTHS
        )
    )


def checkpoint_with_span(
    df: DataFrame, first_month: Column, last_month: Column | None = None
) -> tuple[DataFrame, MonthSpan]:
    """Checkpoint a summary of the transactions and compute its month span in the same pass.

    This lets full-history jobs find their range without a second scan. `first_month` and
    `last_month` are the earliest and the latest month index that each row covers.
    """
    df, metrics = checkpoint_with_metrics(
        df,
        first=F.min(first_month),
        last=F.max(first_month if last_month is None else last_month),
    )
    return df, EMPTY_MONTH_SPAN if metrics["first"] is None else MonthSpan(**metrics)


def used_month_bounds() -> tuple[Column, Column]:
    """Return the indexes of the first and the last nonzero month in a row of `count_by_year`."""

    def first_nonzero_month(months: Sequence[int]) -> Column:
        cases = " ".join(f"WHEN n{month} > 0 THEN {month - 1}" for month in months)
        return expr(f"year * 12 + CASE {cases} END")

    return first_nonzero_month(MONTHS), first_nonzero_month(MONTHS[::-1])


def get_history_span(tx: DataFrame) -> MonthSpan:
    """Return the month span from the earliest to the latest active transaction of any procedure."""
    bounds = filter_active_dated(tx).selectExpr("min(ts) AS first", "max(ts) AS last")
    [(first, last)] = bounds.select(month_index("first"), month_index("last")).collect()
    return EMPTY_MONTH_SPAN if first is None else MonthSpan(first, last)


def nullify_unselected_proc_ids(tx: DataFrame, selected_procs: DataFrame) -> DataFrame:
    """Set `proc_id` to null for unselected procedures, if the selection can be broadcast.

    Their transactions still extend the history span, but map-side aggregation reduces them to one
    row per year in each task, so a narrow report shuffles very little data.
    """
    selected_ids = Lookup.of(
        selected_procs.selectExpr("proc_id AS selected_id"), "selected_id"
    )
    if not selected_ids.fits:
        return tx
    joined = tx.join(selected_ids.side, expr("proc_id = selected_id"), "left")
    return joined.drop("proc_id").withColumnRenamed("selected_id", "proc_id")


def count_by_month(tx: DataFrame, *measures: Column) -> DataFrame:
    """Count active transactions per `proc_id` (null included) and month, with any `measures`."""
    return (
        filter_active_dated(tx)
        .groupBy("proc_id", trunc("day", "month").alias("month_start"))
        .agg(count("*").alias("n"), *measures)
    )


def combine_summary_with_partial_months(
    monthly_counts: DataFrame, tx: DataFrame, dates: DateRange | None
) -> DataFrame:
    """Use `count_by_month` output to build `n`-weighted rows equivalent to `tx` within `dates`.

    Only the months that the range partially covers, at most two, are read from raw transactions.
    """
    summary_rows = monthly_counts.selectExpr(
        "proc_id", "CAST(month_start AS timestamp_ntz) AS ts", "true AS active", "n"
    )
    if dates is None:
        return summary_rows
    raw_rows = tx.selectExpr("proc_id", "ts", "active", "1L AS n")
    if dates.whole_months is None:
        return raw_rows
    in_whole_month = dates.whole_months.holds("ts")
    return summary_rows.filter(in_whole_month).unionByName(
        raw_rows.filter(~in_whole_month)
    )


def count_in_range(tx: DataFrame, dates: DateRange) -> DataFrame:
    """Count by procedure, year and month within the exact date range, ignoring catalogue rules."""
    return count_by_month(tx.filter(dates.holds("ts"))).selectExpr(
        "proc_id", "year(month_start) AS year", "month(month_start) AS month", "n"
    )


def build_month_calendar(tx: DataFrame) -> DataFrame:
    """Return every month of the history, without gaps, with its number of active transactions."""
    monthly_counts = (
        filter_active_dated(tx).groupBy(month_index("day").alias("index")).count()
    )
    monthly_counts, span = checkpoint_with_span(monthly_counts, col("index"))
    months = tx.sparkSession.range(span.first, span.last + 1).selectExpr(
        "int(id) AS index"
    )
    return (
        months.join(monthly_counts, "index", "left")
        .withColumn("month_start", month_start("index"))
        .selectExpr(
            "month_start",
            "last_day(month_start) AS month_end",
            "year(month_start) AS year",
            "month(month_start) AS month",
            f"index - {span.first} + 1 AS month_no",
            "coalesce(count, 0) AS n",
        )
    )
