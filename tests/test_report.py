"""Test the status report's business rules through the Python and SQL entry points."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tallygrid import (
    ReportError,
    Tables,
    install_status_report,
    register_status_report,
    status_report,
)
from tallygrid.operators.counts import count_by_month
from tallygrid.operators.requests import compute_request_totals, run_requests
from tests.support import at, collect_rows, transactions, write_tables
from tests.worked_example import (
    BLOCKS,
    FULL_HISTORY,
    PERMITS,
    PROCS,
    REFUND,
    REGISTER,
    RENEW,
    TABLES,
    TAX,
    TX,
    report_row,
)


def from_sql(tables, start=None, end=None, block_list=None, proc_list=None):
    register_status_report(tables, "report_under_test")
    dates = [day and date.fromisoformat(day) for day in (start, end)]
    return tables.spark.sql(
        "SELECT * FROM report_under_test(?, ?, ?, ?)", [*dates, block_list, proc_list]
    )


@pytest.fixture(params=[status_report, from_sql], ids=["python", "sql"])
def report(request):
    return lambda *args, **kwargs: [
        tuple(row) for row in request.param(*args, **kwargs).collect()
    ]


def test_report_defaults_to_full_history(report, example):
    assert report(example) == FULL_HISTORY


@pytest.mark.parametrize(("end", "refunds"), [("2024-03-30", 0), ("2024-03-31", 1)])
def test_boundary_months_count_only_days_in_range(report, example, end, refunds):
    assert report(example, "2024-01-31", end) == [
        report_row(PERMITS, REGISTER, 2024, "1 0 0", 1),
        report_row(PERMITS, RENEW, 2024, "ST 2 0", 2),
        report_row(TAX, REFUND, 2024, f"ST ST {refunds}", refunds),
    ]


def test_day_before_enablement_in_same_month_is_counted(report, example):
    assert report(example, "2024-02-01", "2024-02-01", proc_list="Renew") == [
        report_row(PERMITS, RENEW, 2024, "- 1", 1)
    ]


def test_range_may_span_centuries(report, example):
    rows = report(example, "1500-06-01", "9999-12-30", proc_list="Register")
    assert [row[4] for row in rows] == list(range(1500, 10000))
    assert sum(row[-1] for row in rows) == 2


@pytest.mark.parametrize(
    ("block_list", "proc_list", "expected"),
    [
        (" Tax |Tax||nope", None, FULL_HISTORY[4:]),
        ("  ", "", FULL_HISTORY),
        ("Permits", "Refund|Renew", FULL_HISTORY[2:4]),
        ("|", None, []),
        ("tax|Tax\t|\u00a0Tax|Legacy", None, []),
    ],
)
def test_name_lists_filter_rows_without_changing_date_range(
    report, example, block_list, proc_list, expected
):
    assert report(example, block_list=block_list, proc_list=proc_list) == expected


def test_tokens_match_literally_and_stored_names_are_not_trimmed(report, make_tables):
    # The second name is a synthetic SQL injection string.
    names = ["", "x') OR ('1'='1", "back\\slash", None, " padded", "a|b", "other"]
    tables = make_tables(
        proc_blocks=BLOCKS,
        procs=[
            (proc_id, 10, proc_id, name, True, None)
            for proc_id, name in enumerate(names)
        ],
        proc_tx=TX,
    )
    rows = report(tables, proc_list="|x') OR ('1'='1|back\\slash| padded|a|b")
    assert [row[3] for row in rows if row[4] == 2024] == names[:3]


def test_procedures_with_same_display_key_merge_by_lexicographic_max(
    report, make_tables
):
    tables = make_tables(
        proc_blocks=BLOCKS,
        procs=[*PROCS, (6, 10, 2, "Renew", True, None)],
        proc_tx=TX
        + transactions([(6, at(f"2024-02-{day:02}")) for day in range(1, 11)]),
    )
    assert report(tables, "2024-01-01", "2024-03-31", proc_list="Renew") == [
        report_row(PERMITS, RENEW, 2024, "ST 2 0", 12)
    ]


def test_rows_are_sorted_with_nulls_first(report, awkward_tables):
    keys = [(row[0], row[2], row[4]) for row in report(awkward_tables)]
    assert keys[0][:2] == (None, None)
    assert keys == sorted(
        keys, key=lambda key: [(part is not None, part) for part in key]
    )


INVALID_DATES = [
    (None, "2024-01-01", "RANGE_START_MISSING"),
    (None, "9999-12-31", "RANGE_START_MISSING"),
    ("2024-01-01", None, "RANGE_END_MISSING"),
    ("2024-01-02", "2024-01-01", "RANGE_INVERTED"),
    ("2024-01-01", "9999-12-31", "RANGE_END_TOO_LATE"),
]


@pytest.mark.parametrize(("start", "end", "code"), INVALID_DATES)
def test_invalid_dates_are_rejected_before_reading_tables(spark, start, end, code):
    with pytest.raises(ReportError) as exc_info:
        status_report(Tables.of(spark), start, end)
    assert exc_info.value.code == code


@pytest.mark.parametrize(("start", "end", "code"), INVALID_DATES)
def test_sql_rejects_invalid_dates_even_if_no_rows_match(example, start, end, code):
    with pytest.raises(PySparkException, match=code):
        from_sql(example, start, end, "nope").collect()


@pytest.mark.parametrize("block_list", [None, "nope"])
def test_full_history_requires_active_transaction_with_timestamp(
    report, spark, silent_dir, block_list
):
    with pytest.raises((ReportError, PySparkException), match="NO_ACTIVE_TRANSACTIONS"):
        report(Tables.in_folder(spark, silent_dir), block_list=block_list)


def test_explicit_range_does_not_require_transactions(report, make_tables):
    tables = make_tables(proc_blocks=BLOCKS, procs=PROCS)
    assert report(tables, "2024-02-01", "2024-03-01", "Tax") == [
        report_row(TAX, REFUND, 2024, "- ST 0", 0)
    ]


def test_sql_parameters_default_to_null(example):
    register_status_report(example, "with_defaults")
    assert (
        collect_rows(example.spark.sql("SELECT * FROM with_defaults()")) == FULL_HISTORY
    )


def test_installed_function_reads_current_tables_across_sessions(spark, tmp_path):
    def query_in_new_session(sql_args):
        return collect_rows(
            spark.newSession().sql(f"SELECT * FROM installed({sql_args})")
        )

    data_dir = write_tables(tmp_path, proc_blocks=BLOCKS, procs=PROCS)
    install_status_report(spark.newSession(), "installed", data_dir=data_dir)
    with pytest.raises(PySparkException, match="NO_ACTIVE_TRANSACTIONS"):
        spark.newSession().sql("SELECT * FROM installed()").collect()
    write_tables(tmp_path, **TABLES)
    assert query_in_new_session("block_list => 'Permits|TAX'") == FULL_HISTORY[:4]
    install_status_report(
        spark.newSession(), "installed", data_dir=data_dir, ignore_case=True
    )
    assert query_in_new_session("block_list => 'Permits|TAX'") == FULL_HISTORY


def test_sql_function_name_must_be_simple_identifier(example):
    with pytest.raises(ValueError, match="plain SQL name"):
        register_status_report(example, "two words")


def test_name_sequences_are_matched_without_parsing(awkward_tables):
    run_report = partial(status_report, awkward_tables, "2024-01-01", "2024-01-31")
    assert {
        row.proc_name for row in run_report(proc_list=["Zarpe|Arribo"]).collect()
    } == {"Zarpe|Arribo"}
    assert run_report(proc_list=[]).isEmpty()


def test_ignore_case_merges_variants_under_lexicographic_min_name(make_tables):
    names = ["énvío ", "ÉNVÍO", " énvío", "envio"]
    tables = make_tables(
        proc_blocks=[(1, 1, "tax", True), (2, 1, "Tax ", True)],
        procs=[
            (proc_id, proc_id % 2 + 1, 1, name, True, None)
            for proc_id, name in enumerate(names)
        ],
        proc_tx=transactions(
            [(proc_id, at("2024-01-05")) for proc_id in (0, 1, 1, 2, 3)]
        ),
        saved_reports=[(1, None, None, None, "TAX", "Énvío")],
    )
    merged_row = report_row((1, "Tax "), (1, "ÉNVÍO"), 2024, "2", 3)
    assert collect_rows(
        status_report(tables, None, None, "TAX", "Énvío", ignore_case=True)
    ) == [merged_row]
    register_status_report(tables, "any_case", ignore_case=True)
    assert collect_rows(
        tables.spark.sql("FROM any_case(NULL, NULL, 'TAX', 'Énvío')")
    ) == [merged_row]
    request_args = tables.read("saved_reports"), "report_id", tables
    assert collect_rows(run_requests(*request_args, ignore_case=True)[0]) == [
        (1, *merged_row)
    ]
    assert collect_rows(compute_request_totals(*request_args, ignore_case=True)) == [
        (1, 1, 3)
    ]


@pytest.mark.parametrize(
    "dates",
    [
        (),
        ("2024-01-31", "2024-03-30"),
        ("2024-02-01", "2024-02-29"),
        ("2024-02-02", "2024-02-28"),
    ],
)
def test_precomputed_monthly_counts_produce_same_report(example, dates):
    report_df = status_report(
        example, *dates, monthly_counts=count_by_month(example.activity)
    )
    assert collect_rows(report_df) == collect_rows(status_report(example, *dates))


def test_totals_of_adjacent_ranges_are_additive(awkward_tables):
    def compute_total(start, end):
        return sum(
            row.total for row in status_report(awkward_tables, start, end).collect()
        )

    combined_total = compute_total("2021-03-15", "2024-07-10")
    assert (
        compute_total("2021-03-15", "2022-05-05")
        + compute_total("2022-05-06", "2024-07-10")
        == combined_total
        > 0
    )
