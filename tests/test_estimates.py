"""Tests that sketch and sampling estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from tallygrid import Tables
from tallygrid.operators.estimates import (
    find_heavy_hitters,
    estimate_totals_from_sample,
    build_usage_sketches,
    estimate_distinct_procs,
)
from tallygrid.plans import estimates, estimates_sql
from tests.support import assert_same_rows, rows_by_key, run_sql


def test_distinct_procedure_counts_are_within_error_bounds(any_input):
    session, data_dir = any_input
    estimated = rows_by_key(estimates.approx_used_procs(session, data_dir), 2)
    exact = rows_by_key(run_sql(data_dir, estimates_sql.EXACT_USED_PROCS), 2)
    assert estimated.keys() == exact.keys()
    for key, (n, *distinct_counts) in exact.items():
        assert estimated[key][0] == n
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_ignore_duplicates_at_high_cardinality(spark):
    ids = spark.range(200_000)
    tables = Tables.of(
        spark,
        proc_blocks=spark.sql(
            "SELECT 1L block_id, 1 block_order, '' block_name, true active"
        ),
        procs=ids.selectExpr(
            "id proc_id", "1L block_id", "1 proc_order", "'' proc_name", "true active"
        ).withColumn("enabled_on", lit(None).cast("date")),
        proc_tx=ids.selectExpr(
            "id proc_id",
            "make_timestamp_ntz(2024, 1 + id % 2, 1, 0, 0, 0) ts",
            "true active",
        ),
    )
    sketches = build_usage_sketches(tables)
    assert max(len(row.sketch) for row in sketches.collect()) < 140_000
    january, february = (
        estimate_distinct_procs(sketches).orderBy("month_start").collect()
    )
    assert [
        january.used_procs_12m,
        february.used_procs,
        february.used_procs_12m,
    ] == pytest.approx([100_000, 100_000, 200_000], rel=0.05)
    duplicated = tables.replacing(
        proc_tx=tables.activity.union(tables.activity).repartition(5)
    )
    assert_same_rows(
        estimate_distinct_procs(build_usage_sketches(duplicated)).drop("n"),
        estimate_distinct_procs(sketches).drop("n"),
    )


def test_delay_quantiles_are_within_rank_error_bounds(any_input):
    session, data_dir = any_input
    estimated = rows_by_key(
        estimates.approx_recording_delay_quantiles(session, data_dir), 2
    )
    exact = rows_by_key(run_sql(data_dir, estimates_sql.SORTED_RECORDING_DELAYS), 2)
    assert estimated.keys() == exact.keys()
    for key, (delays,) in exact.items():
        n, *quantiles, max_delay = estimated[key]
        assert (n, max_delay) == (len(delays), delays[-1])
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert min_rank <= max_rank
            assert min_rank - (0.002 * n + 1) <= q * n <= max_rank + (0.002 * n + 1)


def assert_busiest_within_bounds(estimated, exact):
    assert estimated.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.002 * total
    }
    for key, (estimate, year_total) in estimated.items():
        n, total = exact[key]
        assert year_total == total
        assert n >= 0.001 * total
        assert estimate >= 1 and abs(estimate - n) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(any_input):
    session, data_dir = any_input
    assert_busiest_within_bounds(
        rows_by_key(estimates.approx_busiest_procs(session, data_dir), 2),
        rows_by_key(run_sql(data_dir, estimates_sql.EXACT_PROC_SHARES), 2),
    )


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, order):
    # 100 procedures have exactly 0.2% of rows each, 100 have just under 0.1%, and 700,100 occur once.
    proc_id = "CASE WHEN id < 2e5 THEN id div 2000 WHEN id < 299900 THEN 100 + id % 100 ELSE id END"
    tx = spark.range(1_000_000).orderBy(expr(order))
    tx = tx.selectExpr(
        f"{proc_id} proc_id", "TIMESTAMP_NTZ '2024-01-01' ts", "true active"
    )
    exact = {(2024, i): (2000 if i < 100 else 999, 1_000_000) for i in range(200)}
    assert_busiest_within_bounds(rows_by_key(find_heavy_hitters(tx), 2), exact)


def test_sampled_totals_are_within_error_bounds(any_input):
    session, data_dir = any_input
    estimated = rows_by_key(estimates.sampled_report_preview(session, data_dir), 2)
    exact = rows_by_key(run_sql(data_dir, estimates_sql.EXACT_BLOCK_YEAR_TOTALS), 2)
    assert estimated.keys() == exact.keys()
    for key, (total,) in exact.items():
        n_sampled, estimate, standard_error = estimated[key]
        assert n_sampled <= total and estimate == 10 * n_sampled
        assert standard_error == pytest.approx(math.sqrt(90 * n_sampled))
        assert abs(estimate - total) <= 18 * math.sqrt(total) + 50


def test_sample_does_not_depend_on_row_order(awkward_tables):
    shuffled = awkward_tables.replacing(
        proc_tx=awkward_tables.read("proc_tx").repartition(7)
    )
    assert_same_rows(
        estimate_totals_from_sample(shuffled),
        estimate_totals_from_sample(awkward_tables),
    )
