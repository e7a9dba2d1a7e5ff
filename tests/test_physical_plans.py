"""Tests for the physical plan properties that determine how the report scales."""

import re

import pytest

from tallygrid import StatusGrid, Tables, register_status_report, status_report
from tallygrid.operators.counts import count_by_month
from tallygrid.operators.rollups import block_coverage
from tallygrid.operators.trends import running_sums
from tests.support import executed_plan

UNSCALABLE_OPERATORS = (
    "Cartesian",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
    "SortAggregate",
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Tables.in_folder(session, sample_dir)


def transaction_scans(plan):
    return re.findall(r"FileScan .*proc_tx\.parquet.*", plan)


def from_sql(tables, start, end):
    register_status_report(tables)
    return tables.spark.sql(
        f"SELECT * FROM status_report(DATE '{start}', DATE '{end}')"
    )


@pytest.mark.parametrize("report", [status_report, from_sql])
def test_date_range_report_scans_once_with_pushdown_and_column_pruning(tables, report):
    plan = executed_plan(report(tables, "2023-03-15", "2024-07-10"))
    [scan] = transaction_scans(plan)
    assert "GreaterThanOrEqual(ts,2023-03-15T00:00)" in scan
    assert "LessThan(ts,2024-07-11T00:00)" in scan
    assert "ReadSchema: struct<proc_id:bigint,ts:timestamp_ntz,active:boolean>" in scan
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_sql_name_lists_filter_transactions_before_aggregation(tables):
    register_status_report(tables)
    query = "SELECT * FROM status_report(DATE '2023-03-15', DATE '2024-07-10', proc_list => ?)"
    plan = executed_plan(tables.spark.sql(query, ["Visado"]))
    [scan] = transaction_scans(plan)
    pre_aggregation_plan = plan[plan.index("partial_count") : plan.index(scan)]
    assert "LeftSemi" in pre_aggregation_plan and "Exchange" not in pre_aggregation_plan


def test_report_from_precomputed_counts_scans_only_boundary_months(tables):
    counts_df = count_by_month(tables.activity).checkpoint()
    report_df = status_report(
        tables, "2023-03-15", "2024-07-10", monthly_counts=counts_df
    )
    [scan] = transaction_scans(executed_plan(report_df))
    assert (
        "Or(LessThan(ts,2023-04-01T00:00),GreaterThanOrEqual(ts,2024-07-01T00:00))"
        in scan
    )


def test_full_history_analyses_do_not_rescan_transactions(tables):
    grid = StatusGrid.of(tables)
    for df in (
        grid.cells,
        block_coverage(grid),
        running_sums(grid),
        status_report(tables),
    ):
        plan = executed_plan(df)
        assert transaction_scans(plan) == []
        assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_report_does_not_require_broadcast(large_spark, sample_dir):
    tables = Tables.in_folder(large_spark, sample_dir)
    report_df = status_report(tables, "2023-03-15", "2024-07-10", block_list="Aduanas")
    assert "Broadcast" not in executed_plan(report_df)
