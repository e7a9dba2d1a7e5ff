"""Twelve-month forecasts of each procedure's counts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallygrid.functions.cells import COUNT_COLUMNS, sum_sql
from tallygrid.functions.months import date_to_month_index, month_start
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.periods import build_fiscal_grid
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint

# Half-life, in months, of the exponential weights used to estimate the level.
HALF_LIFE = 4

# Shrinkage priors, as the transactions per calendar month at which an estimate gets half the
# weight: the smoothed pattern against a flat year, and a single month against the smoothed pattern.
SMOOTH_PRIOR = 0.5
MONTH_PRIOR = 20

# A count above SPIKE_FACTOR * (expected count + the series' typical nonzero monthly count) is
# treated as a spike and replaced by the expected count.
SPIKE_FACTOR = 3


def forecast_year(tables: Tables, first_month: date) -> DataFrame:
    """Forecast the twelve months from `first_month`, for procedures live a year before it.

    forecast = recent level * seasonal pattern * growth, all estimated from earlier live months:

    - The pattern is fitted per procedure over full years, then shrunk towards a smoothed pattern
      and a flat year, so that noise in sparse data isn't mistaken for seasonality.
    - The level is an exponentially weighted, seasonally adjusted Poisson estimate.
    - Growth is last year's like-for-like growth over all procedures.

    All three are robust to one-off spikes, which are detected relative to their own series. The
    result is the median of a Poisson count with that mean, which minimises absolute error.
    `actual` is null for months beyond the history.
    """
    # Start the fiscal year at `first_month` so that the forecast covers exactly one grid year.
    grid = build_fiscal_grid(tables, first_month.month)
    year = first_month.year + (first_month.month > 1)

    summary = checkpoint(_summarise_history(grid, year))
    growth = _estimate_growth(summary)
    fitted = _with_level(_with_seasonal_pattern(summary))
    # Exploding `pattern` itself would add a filter on it, into which Spark inlines the whole fit.
    return fitted.selectExpr("*", "explode(sequence(0, 11)) AS m").select(
        "proc_id",
        month_start(f"{date_to_month_index(first_month)} + m").alias("month_start"),
        expr(f"IF({year * 12} + m <= {grid.span.last}, actuals[m], NULL) AS actual"),
        expr(f"double(floor({growth}D * level * pattern[m] + 1 / 3)) AS forecast"),
    )


def _summarise_history(grid: StatusGrid, year: int) -> DataFrame:
    """Aggregate each procedure's fully live years before `year`, and `year` itself, into a row."""

    def aggregate_by_month(aggregate: str, year_filter: str) -> Column:
        terms = (
            f"{aggregate}(IF(year {year_filter}, {column}, 0))"
            for column in COUNT_COLUMNS
        )
        return expr(f"array({', '.join(terms)})")

    total_without_peak = f"{sum_sql()} - greatest({', '.join(COUNT_COLUMNS)})"
    nonzero_months = " + ".join(f"int({column} > 0)" for column in COUNT_COLUMNS)
    typical_count = "try_divide(aggregate(sums, -array_max(peaks), (total, n) -> total + n), used - 1)"
    return (
        grid.years.filter(f"first_live <= 1 AND year <= {year}")
        .groupBy("proc_id")
        .agg(
            expr(f"count_if(year < {year}) AS years"),
            expr(
                f"sum(IF(year = {year - 1}, {total_without_peak}, NULL)) AS last_total"
            ),
            expr(f"sum(IF(year = {year - 2}, {total_without_peak}, 0)) AS prior_total"),
            expr(f"sum(IF(year < {year}, {nonzero_months}, 0)) AS used"),
            aggregate_by_month("sum", f"< {year}").alias("sums"),
            aggregate_by_month("max", f"< {year}").alias("peaks"),
            aggregate_by_month("sum", f"= {year - 1}").alias("recent"),
            aggregate_by_month("sum", f"= {year}").alias("actuals"),
        )
        .filter("last_total IS NOT NULL")
        .withColumn("typical", expr(f"coalesce({typical_count}, array_max(peaks))"))
    )


def _estimate_growth(summary: DataFrame) -> float:
    """Estimate last year's year-over-year growth factor from procedures live in both years.

    Each year's peak month is excluded. Procedures are weighted by the square root of their volume
    so that none dominates, and a pseudo-observation of average weight acts as a no-growth prior.
    The estimate is scale-invariant.
    """
    # Sum as decimals so that the result doesn't depend on row order.
    terms = [
        f"{year}_total / sqrt(last_total + prior_total)" for year in ("last", "prior")
    ]
    sum_exprs = [f"sum(CAST({term} AS decimal(28, 9)))" for term in terms]
    comparable = summary.filter("years > 1 AND last_total + prior_total > 0")
    [(last_total, prior_total, n_procs)] = comparable.selectExpr(
        *sum_exprs, "count(*)"
    ).collect()
    if not n_procs:
        return 1.0
    pseudocount = (last_total + prior_total) / (2 * n_procs)
    return float((last_total + pseudocount) / (prior_total + pseudocount))


def _replace_spike_sql(count: str, expected: str) -> str:
    return f"IF({count} > {SPIKE_FACTOR} * ({expected} + typical), {expected}, {count})"


def _build_monthly_array(term_sql: Callable[[int], str]) -> Column:
    """Build an array of twelve unrolled terms. Spark compiles these but interprets `transform`."""
    return expr(f"array({', '.join(map(term_sql, range(12)))})")


def _with_seasonal_pattern(summary: DataFrame) -> DataFrame:
    """Add `pattern`: twelve factors around 1, ignoring spikes relative to a month's other years."""

    def month_total_sql(m: int) -> str:
        non_peak = f"(sums[{m}] - peaks[{m}])"
        return f"{non_peak} + {_replace_spike_sql(f'peaks[{m}]', f'{non_peak} * per_other_year')}"

    def seasonal_factor_sql(m: int) -> str:
        moving_avg = f"(seasons[{(m - 1) % 12}] + 2 * seasons[{m}] + seasons[{(m + 1) % 12}]) * 0.25D"
        smoothed = f"({moving_avg} + {SMOOTH_PRIOR}D) / (mean + {SMOOTH_PRIOR}D)"
        return f"(seasons[{m}] + {MONTH_PRIOR} * {smoothed}) / (mean + {MONTH_PRIOR})"

    return (
        summary.withColumn("per_other_year", expr("try_divide(1, years - 1)"))
        .withColumn("seasons", _build_monthly_array(month_total_sql))
        .withColumn(
            "mean", expr("aggregate(seasons, 0D, (total, n) -> total + n) / 12")
        )
        .withColumn("pattern", _build_monthly_array(seasonal_factor_sql))
    )


def _with_level(summary: DataFrame) -> DataFrame:
    """Add `level`. The spike baseline is the third-highest recent month, to keep level shifts."""

    def weighted_sum(term_sql: Callable[[int], str]) -> Column:
        weights = {m: 0.5 ** ((11 - m) / HALF_LIFE) for m in range(12)}
        return expr(
            " + ".join(f"{weight}D * {term_sql(m)}" for m, weight in weights.items())
        )

    baseline = expr(
        "sort_array(zip_with(recent, pattern, (n, factor) -> n / factor), false)[2]"
    )
    counts = weighted_sum(
        lambda m: _replace_spike_sql(f"recent[{m}]", f"usual * pattern[{m}]")
    )
    exposure = weighted_sum(lambda m: f"pattern[{m}]")
    return summary.withColumn("usual", baseline).withColumn("level", counts / exposure)
