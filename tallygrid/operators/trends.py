"""Per-procedure trends: running sums, year-over-year change and outlier detection.

These operators look back at most a year, so the prior year is attached to each year row with a lag
before months are unpivoted. The window sorts only one row per procedure and year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode, expr, lag

from tallygrid.functions.cells import COUNT_ARRAY, MONTHS, sum_sql
from tallygrid.functions.frames import ROWS_BEFORE_CURRENT
from tallygrid.functions.months import ascending
from tallygrid.operators.grid import StatusGrid

# Element k is the sum of the year's first k months.
_YEAR_TO_DATE_SQL = f"array(0L, {', '.join(sum_sql(1, month) for month in MONTHS)})"


def _with_prior_year(grid: StatusGrid, array_sql: str) -> DataFrame:
    """Return year rows with `array_sql` as `this_year` and its one-year lag as `prior_year`."""
    years = grid.years.selectExpr(
        "proc_id",
        "year",
        "first_live",
        "least(last_in_range, 12) AS last_live",
        f"{array_sql} AS this_year",
    )
    prior_year = lag("this_year").over(Window.partitionBy("proc_id").orderBy("year"))
    return years.filter("first_live <= last_live").withColumn("prior_year", prior_year)


def _explode_months_with_history(min_prior_months: int) -> Column:
    """Explode a year into one row per `month` preceded by at least `min_prior_months` live months."""
    return explode(
        ascending(f"greatest(first_live + {min_prior_months}, 1)", "last_live")
    ).alias("month")


def running_sums(grid: StatusGrid) -> DataFrame:
    """Compute year-to-date, trailing 12-month (if all are live) and lifetime sums per live cell."""
    prior_years_window = (
        Window.partitionBy("proc_id").orderBy("year").rowsBetween(*ROWS_BEFORE_CURRENT)
    )
    years = _with_prior_year(grid, _YEAR_TO_DATE_SQL).withColumn(
        "earlier_years", expr("sum(this_year[12])").over(prior_years_window)
    )
    return years.select("*", _explode_months_with_history(0)).selectExpr(
        "proc_id",
        "make_date(year, month, 1) AS month_start",
        "this_year[month] - this_year[month - 1] AS n",
        "this_year[month] AS year_to_date",
        """CASE WHEN month - 11 >= first_live
                THEN this_year[month] + coalesce(prior_year[12] - prior_year[month], 0)
           END AS trailing_12""",
        "this_year[month] + coalesce(earlier_years, 0) AS lifetime",
    )


def year_over_year(grid: StatusGrid) -> DataFrame:
    """Compute year-over-year change using only the months that are live in both years."""
    skipped_months = expr("greatest(first_live + 11, 0)")
    years = _with_prior_year(grid, _YEAR_TO_DATE_SQL).withColumn(
        "skipped", skipped_months
    )
    comparison = years.filter("skipped < last_live").selectExpr(
        "proc_id",
        "year",
        "last_live - skipped AS n_months",
        "this_year[last_live] - this_year[skipped] AS n",
        "prior_year[last_live] - prior_year[skipped] AS n_prior",
    )
    return comparison.selectExpr(
        "*", "n - n_prior AS change", "try_divide(n - n_prior, n_prior) AS growth"
    )


def detect_outliers(grid: StatusGrid, threshold: float = 5.0) -> DataFrame:
    """Return cells more than `threshold` MADs from the median of the previous twelve months.

    Using the median absolute deviation (MAD), floored at 1, stops earlier spikes masking new ones.
    """
    years = _with_prior_year(grid, COUNT_ARRAY).selectExpr(
        "*", "concat(prior_year, this_year) AS two_years"
    )
    # Exploding a one-element array keeps filter pushdown from re-evaluating the expression.
    candidates = years.select("*", _explode_months_with_history(12)).selectExpr(
        "proc_id",
        "make_date(year, month, 1) AS month_start",
        "two_years[month + 11] AS n",
        "explode(array(sort_array(slice(two_years, month, 12)))) AS recent",
    )
    deviations_sql = ", ".join(f"abs(recent[{i}] - baseline)" for i in range(12))
    return (
        candidates.selectExpr("*", "(recent[5] + recent[6]) / 2 AS baseline")
        .filter(f"abs(n - baseline) > {threshold}")
        .selectExpr(
            "*", f"explode(array(sort_array(array({deviations_sql})))) AS deviations"
        )
        .selectExpr(
            "* EXCEPT (recent, deviations)",
            "(deviations[5] + deviations[6]) / 2 AS spread",
        )
        .selectExpr("*", "(n - baseline) / greatest(spread, 1) AS score")
        .filter(f"abs(score) > {threshold}")
        .selectExpr("*", "IF(score > 0, 'HIGH', 'LOW') AS direction")
    )
