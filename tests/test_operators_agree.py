"""Check that operators computing the same metric agree, including with non-default parameters."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallygrid import DateRange, StatusGrid, status_report
from tallygrid.operators import audits, lifecycle, periods, rankings, rollups
from tallygrid.operators.requests import compute_request_totals, run_requests
from tallygrid.plans.common_sql import CELLS
from tests.support import assert_same_rows, run_sql


def total(df, column="total"):
    return df.agg(F.sum(column)).first()[0]


@pytest.fixture(scope="module")
def grid(awkward_tables):
    return StatusGrid.of(awkward_tables)


def test_all_aggregations_match_report_total(awkward_tables, grid):
    outcomes_df = audits.reconcile_transactions(awkward_tables)
    level_totals = rollups.subtotals(grid).groupBy("level").sum("total").collect()
    assert {
        total(outcomes_df.filter("outcome = 'COUNTED'"), "n"),
        total(grid.cells, "cell_num"),
        total(periods.build_daily_series(awkward_tables), "n"),
        *(level_total for _, level_total in level_totals),
    } == {total(status_report(awkward_tables))}
    assert total(outcomes_df, "n") == awkward_tables.activity.count()


def test_block_report_accepts_date_range_grid(awkward_tables):
    date_range = DateRange(date(2021, 3, 15), date(2022, 5, 5))
    range_grid = StatusGrid.of(awkward_tables, date_range)
    block_report_df = rollups.block_report(
        range_grid, awkward_tables.read("proc_blocks")
    )
    assert total(block_report_df) == total(
        status_report(awkward_tables, date_range.start, date_range.end)
    )


def test_control_totals_match_generated_reports(awkward_tables):
    calls_df = awkward_tables.read("report_calls")
    reports_df, _ = run_requests(calls_df, "call_id", awkward_tables)
    assert_same_rows(
        compute_request_totals(calls_df, "call_id", awkward_tables).filter(
            "n_rows > 0"
        ),
        reports_df.groupBy("call_id").agg(count("*"), F.sum("total")),
    )


@pytest.mark.parametrize("first_month", [1, 2, 12])
def test_fiscal_year_may_start_in_any_month(awkward_tables, awkward_dir, first_month):
    ends_next_year = f"{first_month} > 1 AND month(month_start) >= {first_month}"
    expected_sql = f"""
        SELECT proc_id, year + ({ends_next_year})::INTEGER, sum(n)::BIGINT
        FROM ({CELLS}) GROUP BY ALL"""
    report_df = periods.fiscal_quarter_report(awkward_tables, first_month)
    assert_same_rows(
        report_df.drop("q1", "q2", "q3", "q4"), run_sql(awkward_dir, expected_sql)
    )


def test_inactivity_gaps_of_any_length_cover_all_zero_cells(grid):
    gaps_df = lifecycle.find_inactivity_gaps(grid, min_months=1)
    assert total(gaps_df, "n_months") == grid.cells.filter("cell = '0'").count()


def test_prior_rank_matches_previous_year_in_full_ranking(awkward_tables):
    rows = rankings.rank_top_procs_by_block(awkward_tables, places=500).collect()
    ranks = {(row.proc_id, row.year): row.place for row in rows}
    assert all(
        row.prior_place == ranks.get((row.proc_id, row.year - 1)) for row in rows
    )


def test_no_duplicates_remain_after_removing_flagged_submissions(awkward_tables):
    tx_df = awkward_tables.read("proc_tx")
    duplicates_df = audits.find_duplicate_submissions(tx_df)
    assert not duplicates_df.isEmpty()
    assert audits.find_duplicate_submissions(
        tx_df.join(duplicates_df, "tx_id", "left_anti")
    ).isEmpty()
