"""A monthly demand index adjusted for catalogue growth."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.functions.months import month_start
from tallygrid.operators.grid import StatusGrid


def demand_index(grid: StatusGrid, sweeps: int = 20) -> DataFrame:
    """Fit `count = procedure level * month factor` to the live cells, with factors averaging 1.

    Levels and factors are rescaled alternately (iterative proportional fitting). Procedures that go
    live in the same month form a cohort with the same live months, and the fit only uses the sum of
    their levels. One Spark aggregation therefore reduces the grid to three numbers per month, and
    the iterations run on the driver instead of each scanning the data.
    """
    first_month = grid.span.first
    last_month = grid.span.last
    cohort_month_sql = f"greatest(live_from, {first_month})"
    counts_df = grid.used.selectExpr(
        f"stack(2, month, n, 0L, {cohort_month_sql}, 0L, n) AS (month, n, intake_n)"
    )
    cohorts_df = grid.catalog.selectExpr(
        f"{cohort_month_sql} AS month", "1L AS intake_procs"
    )
    marginals_df = (
        counts_df.unionByName(
            cohorts_df.filter(f"month <= {last_month}"), allowMissingColumns=True
        )
        .groupBy("month")
        .sum("n", "intake_n", "intake_procs")
        .fillna(0)
    )
    marginals = np.zeros((len(grid.span), 3), dtype=np.int64)
    for month, *sums in marginals_df.collect():
        marginals[month - first_month] = sums
    monthly_counts, cohort_counts, cohort_sizes = marginals.T

    live_procs = cohort_sizes.cumsum()
    has_live_procs = live_procs > 0
    factors = _fit_factors(
        monthly_counts[has_live_procs], cohort_counts[has_live_procs], sweeps
    )
    index_table = pa.table(
        {
            "month": (first_month + np.flatnonzero(has_live_procs)).astype(np.int32),
            "live_procs": live_procs[has_live_procs],
            "n": monthly_counts[has_live_procs],
            "demand_index": _safe_divide(factors * len(factors), factors.sum()),
        }
    )
    return grid.catalog.sparkSession.createDataFrame(index_table).select(
        month_start("month").alias("month_start"), "live_procs", "n", "demand_index"
    )


def _fit_factors(
    monthly_counts: np.ndarray, cohort_counts: np.ndarray, sweeps: int
) -> np.ndarray:
    """Fit month factors from each month's count and each monthly cohort's lifetime count."""
    factors = np.ones(len(monthly_counts))
    for _ in range(sweeps):
        levels = _safe_divide(cohort_counts, factors[::-1].cumsum()[::-1])
        factors = _safe_divide(monthly_counts, levels.cumsum())
    return factors


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator != 0
    )
