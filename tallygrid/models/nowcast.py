"""Estimate the final counts of recent months, allowing for late-arriving transactions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallygrid.functions.months import date_to_month_index, month_start
from tallygrid.operators.audits import count_arrivals
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint

# A month above this multiple of its block's median is treated as a bulk load. It is down-weighted
# to the size of a median month so that it doesn't dominate the estimated delays.
BULK_FACTOR = 5


def nowcast(tables: Tables, as_of_month: date, open_months: int = 3) -> DataFrame:
    """Estimate each block's final counts for the last `open_months` at the start of `as_of_month`.

    Uses the chain-ladder method: `n_known` is multiplied by the growth observed in older months
    after they reached the same age. Delays are pooled over all blocks, since few blocks have
    enough late rows of their own. `n_final` is the observed total and does not affect `estimate`.
    """
    cutoff = date_to_month_index(as_of_month)
    triangle = checkpoint(count_arrivals(tables)).selectExpr(
        "*", f"{cutoff} - 1 - month AS age", f"month + lag_months < {cutoff} AS known"
    )
    development_factors = _compute_development_factors(
        triangle.filter("known"), open_months
    )
    return (
        triangle.filter(f"age BETWEEN 0 AND {open_months - 1}")
        .groupBy("block_id", "month", "age")
        .agg(expr("sum(IF(known, n, 0)) AS n_known"), F.sum("n").alias("n_final"))
        .filter("n_known > 0")
        .select(
            "block_id",
            month_start("month").alias("month_start"),
            "n_known",
            "n_final",
            (col("n_known") * lit(development_factors)[col("age")]).alias("estimate"),
        )
    )


def _compute_development_factors(arrivals: DataFrame, n_ages: int) -> list[float]:
    """Return the cumulative development factor for each age below `n_ages`.

    In the step to age k, a month adds its rows of lag k to the base of rows with a smaller lag.
    Each row belongs to that base from its own lag until its month's current age, so two sums per
    age are sufficient, and the collected result is bounded by the calendar length.
    """
    month_window = Window.partitionBy("block_id", "month")
    arrivals = arrivals.withColumns(
        {
            "size": F.sum("n").over(month_window),
            "first_lag": F.min("lag_months").over(month_window),
        }
    )
    median = F.median(when(col("lag_months") == col("first_lag"), col("size")))
    median = median.over(Window.partitionBy("block_id"))
    weight = when(col("size") > BULK_FACTOR * median, median / col("size")).otherwise(1)
    # Sum as decimals so that the result doesn't depend on row order.
    step_totals = (
        arrivals.withColumn("n", (col("n") * weight).cast("decimal(28, 9)"))
        .selectExpr(
            "stack(2, lag_months, n, NULL, age, NULL, n) AS (step, arriving, leaving)"
        )
        .groupBy("step")
        .sum("arriving", "leaving")
        .fillna(0)
    )
    factors, base = [1.0] * n_ages, 0
    for step, arriving, leaving in sorted(step_totals.collect()):
        if base:
            for age in range(min(step, n_ages)):
                factors[age] *= 1 + float(arriving / base)
        base += arriving - leaving
    return factors
