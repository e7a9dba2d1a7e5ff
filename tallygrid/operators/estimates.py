"""Approximate metrics with known error bounds, using sketches and deterministic sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from tallygrid.functions.months import month_index, month_start, year_of
from tallygrid.operators.catalog import build_shown_procs_lookup, shown_procs
from tallygrid.operators.counts import filter_active_dated
from tallygrid.operators.grid import (
    StatusGrid,
    build_sparse_year_rows,
    unpivot_nonzero_counts,
)
from tallygrid.sources.tables import Tables

# A theta sketch of 2^14 entries takes at most 128 KiB and has a standard error of 0.8%.
_THETA_LOG_ENTRIES = 14

# Pre-merge per-task sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 64


def build_usage_sketches(tables: Tables) -> DataFrame:
    """Return the counted transactions `n` and a `sketch` of procedure ids per block and month.

    A theta sketch depends only on the set of ids, so row order and duplicates do not affect it.
    """
    sketches = (
        unpivot_nonzero_counts(build_sparse_year_rows(tables))
        .groupBy("block_id", "month")
        .agg(
            F.sum("n").alias("n"),
            theta_sketch_agg("proc_id", _THETA_LOG_ENTRIES).alias("sketch"),
        )
    )
    return sketches.select(
        "block_id", month_start("month").alias("month_start"), "n", "sketch"
    )


def estimate_distinct_procs(sketches: DataFrame) -> DataFrame:
    """Estimate each block's distinct procedures used per month and over a rolling 12 months.

    Requires only the output of `build_usage_sketches`.
    """
    exploded = sketches.selectExpr("*", "explode(sequence(0, 11)) AS age")
    window_end_month = add_months("month_start", "age").alias("month_start")
    merged = exploded.groupBy("block_id", window_end_month).agg(
        expr("max(IF(age = 0, n, NULL)) AS n"),
        expr("max(IF(age = 0, theta_sketch_estimate(sketch), NULL)) AS used_procs"),
        theta_sketch_estimate(theta_union_agg("sketch", _THETA_LOG_ENTRIES)).alias(
            "used_procs_12m"
        ),
    )
    return merged.filter("n IS NOT NULL")


def estimate_delay_quantiles(tables: Tables, accuracy: int = 2000) -> DataFrame:
    """Estimate recording delay quantiles of counted transactions per block and year, in seconds.

    Each quantile is an observed delay with a rank error of at most `n / accuracy`.
    """
    delays = filter_active_dated(tables.read("proc_tx")).select(
        "tx_id",
        "proc_id",
        month_index("day").alias("month"),
        expr("greatest(bigint(recorded_at - ts), 0) AS seconds"),
    )
    summary = (
        build_shown_procs_lookup(tables, "block_id", "live_from")
        .join(delays, "inner", spread_by=["tx_id"])
        .filter("month >= live_from")
        .groupBy("block_id", year_of("month").alias("year"))
        .agg(
            count("*").alias("n"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    return summary.selectExpr(
        "block_id",
        "year",
        "n",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
        "max_seconds",
    )


def find_heavy_hitters(tx: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the procedures with at least `share` of each year's transactions in a single pass.

    Procedures below half of `share` are never returned, and estimates are off by at most that half.
    A frequent-items sketch with m counters has an error below 3.5 / m of the total. Here that is a
    quarter of `share`, which allows a threshold of three quarters of `share`.
    """
    max_items_tracked = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        filter_active_dated(tx)
        .filter("proc_id IS NOT NULL")
        .selectExpr("*", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group")
        .groupBy(year("day").alias("year"), "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(proc_id, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    yearly_sketches = partial_sketches.groupBy("year").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("year_total"),
    )
    return yearly_sketches.selectExpr(
        "year",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (proc_id, n_estimate)",
        "year_total",
    ).filter(col("n_estimate") >= 0.75 * share * col("year_total"))


def estimate_totals_from_sample(tables: Tables, one_in: int = 10) -> DataFrame:
    """Estimate each active block's yearly total and standard error from a `1 / one_in` sample.

    Sampling is based on the hash of `tx_id`, so it is deterministic and independent of row order.
    """
    sample_predicate = f"xxhash64(tx_id) <= {2**64 // one_in - 2**63 - 1}L"
    # Unsampled transactions get a null proc_id, so they only contribute to the history span.
    tx = tables.read("proc_tx").withColumn(
        "proc_id", expr(f"IF({sample_predicate}, proc_id, NULL)")
    )
    grid = StatusGrid.counting(filter_active_dated(tx), shown_procs(tables))
    sample_counts = grid.used.groupBy("block_id", year_of("month").alias("year")).agg(
        F.sum("n").alias("n_sampled")
    )
    active_blocks = tables.read("proc_blocks").filter("active")
    return (
        active_blocks.select("block_id", explode(grid.span.year_array()).alias("year"))
        .join(sample_counts, ["block_id", "year"], "left")
        .fillna({"n_sampled": 0})
        .selectExpr(
            "*",
            f"{one_in} * n_sampled AS total_estimate",
            f"sqrt({one_in * (one_in - 1)} * n_sampled) AS standard_error",
        )
    )
