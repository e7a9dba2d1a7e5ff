"""Tests for logged request totals under exact and case-insensitive, trimmed name matching."""

from datetime import date

import pytest

from tallygrid.operators.requests import compute_collation_impact
from tallygrid.plans import requests, requests_sql
from tests.support import (
    assert_same_rows,
    at,
    monthly_tables,
    plan_metric,
    run_sql,
    transactions,
    write_tables,
)


def make_calls(*call_params):
    return [
        (call_id, at("2021-01-01"), *params)
        for call_id, params in enumerate(call_params, 1)
    ]


def run_collation_impact(tables):
    return compute_collation_impact(tables.read("report_calls"), "call_id", tables)


def test_both_collations_share_two_transaction_shuffles(make_tables, checkpointed):
    table_rows = monthly_tables({proc_id: [1] * 120 for proc_id in range(100)})
    proc_list = "|".join([*(f"Form {proc_id}" for proc_id in range(99)), "FORM 99"])
    tables = make_tables(
        **table_rows, report_calls=make_calls((None, None, None, proc_list))
    )
    assert_same_rows(run_collation_impact(tables), [(1, 990, 11880, 1000, 12000)])
    shuffle_records_read = sum(
        plan_metric(df, "Exchange", "recordsRead") for df in checkpointed
    )
    assert 0 < shuffle_records_read < 2.5 * len(table_rows["proc_tx"])


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_collation_impact_handles_name_variants_and_nulls(request, session, tmp_path):
    blocks = [(1, 1, "Tax", True), (2, 1, "TAX ", True), (3, None, None, True)]
    names = ["Form", "Form", "form ", "FORM", "Other", "", None]
    procs = [
        (
            10 * block_id + i,
            block_id,
            i // 3,
            name,
            True,
            date(2020, 3, 31) if i == 1 else None,
        )
        for block_id, *_ in blocks
        for i, name in enumerate(names)
    ]
    timestamps = [
        at("2020-01-31 23:59"),
        at("2020-02-10"),
        at("2020-03-01"),
        at("2021-05-10"),
        None,
    ]
    events = [
        (proc[0], ts)
        for i, proc in enumerate(procs)
        for ts in timestamps[i % 3 :] * (i + 1)
    ]
    date_ranges = [
        (None, None),
        (date(2020, 2, 10), date(2020, 3, 1)),
        (date(2020, 2, 10), None),
    ]
    call_params = [
        (*dates, block_list, proc_list)
        for dates in date_ranges
        for block_list in (None, "Tax", "tax")
        for proc_list in (None, "Form", "fORM", "Form|FORM|other", "|", "unknown")
    ]
    data_dir = write_tables(
        tmp_path,
        proc_blocks=blocks,
        procs=procs,
        proc_tx=transactions(
            [*events, (None, at("2018-06-01")), (99, at("2023-06-01"))]
        ),
        report_calls=make_calls(*call_params),
    )
    actual_df = requests.report_call_collation_impact(
        request.getfixturevalue(session), data_dir
    )
    assert_same_rows(
        actual_df, run_sql(data_dir, requests_sql.REPORT_CALL_COLLATION_IMPACT)
    )


def test_duplicate_procedure_counts_once_and_null_id_matches_no_transactions(
    make_tables,
):
    table_rows = monthly_tables({1: [2, 3]})
    table_rows["procs"] = [*table_rows["procs"] * 2, (None, 1, 2, "Form 1", True, None)]
    calls = make_calls((None, None, None, "form 1"), (None, None, "block", None))
    actual_df = run_collation_impact(make_tables(**table_rows, report_calls=calls))
    assert_same_rows(actual_df, [(1, 0, 0, 2, 5), (2, 0, 0, 2, 5)])
    assert_same_rows(run_collation_impact(make_tables(**table_rows)), [])
