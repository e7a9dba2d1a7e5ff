"""Change point detection for each procedure's level of use, by binary segmentation."""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallygrid.functions.cells import COUNT_ARRAY
from tallygrid.functions.months import month_start
from tallygrid.operators.grid import StatusGrid

# Pickle this module's functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segment_by_level(
    grid: StatusGrid, min_months: int = 12, min_gain: int = 30
) -> DataFrame:
    """Split each procedure's live months into segments with a stable level of use.

    A split into a and b months with total counts S and T has the gain
    (S*b - T*a)^2 / (a*b*(S+T)), the chi-square statistic for two Poisson rates. The best split is
    applied recursively while its gain exceeds `min_gain` and both sides have at least `min_months`.

    Each procedure's series is one array, bounded by the calendar length. Tasks segment the series
    in batches with NumPy, so the recursion needs no further pass over the data.
    """
    years = grid.years.selectExpr(
        "*",
        "greatest(first_live, 1) AS first",
        "least(last_in_range, 12) - first + 1 AS months",
    )
    live_counts_sql = f"struct(year, slice({COUNT_ARRAY}, first, months) AS counts)"
    series = (
        years.filter("months > 0")
        .groupBy("proc_id", expr("greatest(live_from, range_first) AS start"))
        .agg(
            expr(
                f"flatten(sort_array(collect_list({live_counts_sql})).counts) AS counts"
            )
        )
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_segment_batch(batch, min_months, min_gain) for batch in batches)

    return series.mapInArrow(
        segment_partition, "proc_id bigint, month bigint, months bigint, n bigint"
    ).select(
        "proc_id",
        month_start("int(month)").alias("first_month"),
        expr("int(months) AS n_months"),
        "n",
        expr("n / months AS mean_n"),
    )


def _segment_batch(
    batch: pa.RecordBatch, min_months: int, min_gain: int
) -> pa.RecordBatch:
    """Segment a batch of series, tracking segment `bounds` as offsets into their concatenation."""
    prefix_sums = np.append(0, batch["counts"].flatten().to_numpy().cumsum())
    offsets = np.append(0, batch["counts"].value_lengths().to_numpy().cumsum())

    bounds = offsets
    lo = offsets[:-1]
    hi = offsets[1:]
    while len(lo):
        segments, splits = _find_best_splits(prefix_sums, lo, hi, min_months, min_gain)
        bounds = np.append(bounds, splits)
        lo = np.append(lo[segments], splits)
        hi = np.append(splits, hi[segments])
    bounds = np.sort(bounds)

    series_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    return pa.record_batch(
        {
            "proc_id": batch["proc_id"].take(series_idx),
            "month": batch["start"].to_numpy()[series_idx]
            + bounds[:-1]
            - offsets[series_idx],
            "months": np.diff(bounds),
            "n": np.diff(prefix_sums[bounds]),
        }
    )


def _find_best_splits(
    prefix_sums: np.ndarray,
    lo: np.ndarray,
    hi: np.ndarray,
    min_months: int,
    min_gain: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the `[lo, hi)` segments to split, and their split points."""
    n_candidates = np.maximum(hi - lo - 2 * min_months + 1, 0)
    segment = np.repeat(np.arange(len(lo)), n_candidates)
    a = (
        np.arange(len(segment))
        - (n_candidates.cumsum() - n_candidates)[segment]
        + min_months
    )
    b, split = (hi - lo)[segment] - a, lo[segment] + a
    s = prefix_sums[split] - prefix_sums[lo[segment]]
    t = prefix_sums[hi[segment]] - prefix_sums[split]
    diff = s * b - t * a
    denominator = a * b * np.maximum(s + t, 1)

    # Floating-point gains are only used to prune candidates. The rest are compared exactly and in
    # order, so ties resolve to the earliest split.
    approx_gain = diff.astype(float) ** 2 / denominator
    threshold = np.full(len(lo), float(min_gain))
    np.maximum.at(threshold, segment, approx_gain)
    best_gain, best_split = {}, {}
    for i in np.flatnonzero(approx_gain >= threshold[segment] * (1 - 1e-9)):
        gain = Fraction(int(diff[i]) ** 2, int(denominator[i]))
        if gain > best_gain.get(segment[i], min_gain):
            best_gain[segment[i]], best_split[segment[i]] = gain, split[i]
    return np.fromiter(best_split, np.int64), np.fromiter(best_split.values(), np.int64)
