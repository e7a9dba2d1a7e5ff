"""Boundary-condition tests with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tallygrid import status_report
from tallygrid.operators.changes import apply_change_logs, filter_recorded_before
from tallygrid.plans.registry import JOBS
from tests.support import (
    assert_same_rows,
    at,
    monthly_tables,
    collect_rows,
    transactions,
    write_tables,
)
from tests.worked_example import PERMITS, PROCS, REGISTER, TABLES, report_row

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
CHANGED_AT = at("2026-08-01")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the worked example, with optional table overrides."""
    return lambda job, **overrides: collect_rows(
        JOBS[job](spark, write_tables(tmp_path, **TABLES | overrides))
    )


def test_edition_excludes_rows_and_changes_at_or_after_cutoff(run):
    tx = [
        (1, 1, at("2026-07-01"), True, at("2026-08-14 23:59:59.999999")),
        (2, 1, at("2026-07-02"), True, at("2026-08-15")),
        (3, 1, at("2026-10-01"), True, at("2026-10-01")),
    ]
    log = [
        (1, "I", 4, 1, CHANGED_AT, True, CHANGED_AT),
        (2, "D", 1, None, None, None, at("2026-08-15")),
    ]
    rows = run(
        "status_report_earlier_edition",
        procs=PROCS[:1],
        proc_tx=tx,
        proc_tx_changes=log,
    )
    assert rows == [report_row(PERMITS, REGISTER, 2026, "- - - - - - 1 1", 2)]


def test_edition_with_empty_change_logs_matches_as_of_report(awkward_tables):
    empty_logs = {
        log: awkward_tables.read(log).limit(0)
        for log in ("proc_changes", "proc_tx_changes")
    }
    tables = awkward_tables.replacing(**empty_logs)
    cutoff = at("2024-03-06")
    edition = apply_change_logs(tables, cutoff)
    as_of = filter_recorded_before(tables, cutoff)
    assert_same_rows(status_report(edition), status_report(as_of))


def test_catalogue_is_in_display_order_with_nulls_first(run):
    procs = [(7, 20, None, "Z", True, None), (6, 10, 1, "A", True, None), *PROCS[::-1]]
    assert [row[0] for row in run("active_catalog", procs=procs)] == [1, 6, 2, 7, 3]


def test_restatements_ignore_renames_and_offsetting_changes(run):
    tx_log = [
        (1, "D", 5, None, None, None, CHANGED_AT),
        (2, "I", 20, 2, at("2024-02-09"), True, CHANGED_AT),
    ]
    proc_log = [
        (1, "U", 1, 10, 1, "Enrol", True, None, CHANGED_AT),
        (2, "U", 3, 20, 1, "Refund", True, date(2024, 1, 31), CHANGED_AT),
    ]
    rows = run(
        "status_cell_restatements", proc_tx_changes=tx_log, proc_changes=proc_log
    )
    assert_same_rows(rows, [(3, JANUARY, "ST", "0"), (3, FEBRUARY, "ST", "1")])


def test_early_january_falls_in_iso_week_53(run):
    events = [
        (1, at(time))
        for time in ("2020-12-27", "2020-12-28", "2021-01-03 23:59", "2021-01-04")
    ]
    procs = [(1, 10, 1, "Register", True, date(2021, 1, 3))]
    assert_same_rows(
        run("weekly_status_report", procs=procs, proc_tx=transactions(events)),
        [(1, 2020, [None] * 51 + ["ST", "2"], 2), (1, 2021, ["1"] + [None] * 51, 1)],
    )


def test_cross_year_transitions_are_assigned_to_the_later_year(run):
    assert_same_rows(
        run("status_transitions", procs=PROCS[1:2]),
        [
            (10, 2023, "ST", "ST", 1, 1.0),
            (10, 2024, "ST", "ST", 1, 0.5),
            (10, 2024, "ST", "USED", 1, 0.5),
            (10, 2024, "USED", "IDLE", 1, 1.0),
            (10, 2024, "IDLE", "IDLE", 1, 1.0),
        ],
    )


def test_time_to_tenth_use_with_tied_timestamps(run):
    times = ["2024-02-14 23:59", "2024-02-15", *["2024-02-20 09:00"] * 9, "2024-02-21"]
    events = [(2, at(time)) for time in times] + [(3, at("2024-03-02"))] * 9
    assert_same_rows(
        run("time_to_first_use", proc_tx=transactions(events)),
        [
            (2, 10, date(2024, 2, 15), 11, at("2024-02-15"), 0, 5),
            (3, 20, MARCH, 9, at("2024-03-02"), 1, None),
        ],
    )


def test_cohort_size_decreases_at_end_of_history(run):
    expected = [
        (2024, 0, 2, 2, 3, 1.5),
        (2024, 1, 2, 2, 0, 0.0),
        (2024, 2, 1, 1, 0, 0.0),
    ]
    assert_same_rows(run("adoption_curve"), expected)


def test_year_over_year_compares_only_months_enabled_in_both_years(run):
    tables = monthly_tables({1: [9] * 10 + [1, 3] + [5] * 12 + [2]})
    tables["procs"] = [(1, 1, 1, "Form", True, date(2020, 11, 30))]
    expected = [(1, 2021, 2, 10, 4, 6, 1.5), (1, 2022, 1, 2, 5, -3, -0.6)]
    assert_same_rows(run("year_over_year_change", **tables), expected)


def test_trailing_sum_requires_twelve_enabled_months(run):
    tables = monthly_tables({1: [50, 3] + [1] * 12})
    tables["procs"] = [(1, 1, 1, "Form", True, date(2020, 2, 29))]
    assert sorted(run("running_totals", **tables))[-3:] == [
        (1, date(2020, 12, 1), 1, 13, None, 13),
        (1, date(2021, 1, 1), 1, 1, 14, 14),
        (1, date(2021, 2, 1), 1, 2, 12, 15),
    ]


def test_score_of_exactly_five_is_not_an_outlier(run):
    counts_by_proc = {
        last_count: [18, 22] * 6 + [last_count] for last_count in (9, 10, 30, 31)
    }
    month = date(2021, 1, 1)
    assert_same_rows(
        run("monthly_volume_outliers", **monthly_tables(counts_by_proc)),
        [
            (9, month, 9, 20.0, 2.0, -5.5, "LOW"),
            (31, month, 31, 20.0, 2.0, 5.5, "HIGH"),
        ],
    )


def test_abc_class_changes_after_cumulative_share_of_exactly_80_and_95_percent(run):
    assert_same_rows(
        run(
            "volume_concentration",
            **monthly_tables({4: [40], 3: [40], 2: [15], 1: [5]})
        ),
        [
            (2020, 3, 40, 1, 0.4, "A"),
            (2020, 4, 40, 2, 0.8, "A"),
            (2020, 2, 15, 3, 0.95, "B"),
            (2020, 1, 5, 4, 1.0, "C"),
        ],
    )


def test_pre_enablement_activity_is_hidden_only_before_enablement_month(run):
    assert_same_rows(
        run("pre_enablement_activity"),
        [
            (2, date(2024, 2, 15), at("2024-01-20"), 26, 1, 1, 1),
            (3, MARCH, at("2024-02-29"), 1, 1, 1, 0),
        ],
    )


def test_merged_cells_use_lexicographic_max(run):
    tables = monthly_tables({1: [4, 10, 3], 2: [1, 2, 30]})
    tables["procs"] = [
        (1, 1, None, None, True, None),
        (2, 1, None, None, True, date(2020, 2, 1)),
    ]
    assert run("display_key_collisions", **tables) == [
        (1, "Block", None, None, 2, 1, 49, 32)
    ]


def test_lags_count_calendar_months_and_are_never_negative(run):
    recorded_times = ["2023-12-31", "2024-01-31 23:59:59", "2024-02-01", "2025-01-01"]
    tx = [
        (tx_id, 1, at("2024-01-31 23:59"), True, at(time))
        for tx_id, time in enumerate(recorded_times)
    ]
    assert_same_rows(
        run("late_arrival_triangle", proc_tx=tx),
        [
            (10, JANUARY, 0, 2, 2, 0.5),
            (10, JANUARY, 1, 1, 3, 0.75),
            (10, JANUARY, 12, 1, 4, 1.0),
        ],
    )


def test_visibility_uses_first_matching_rule_and_flags_unselectable_names(run):
    procs = [
        (1, 99, 1, "a|b", None, None),
        (2, None, 1, "", True, None),
        (3, 30, 1, "x ", True, None),
    ]
    assert sorted(
        run("catalog_visibility", procs=[*procs, (4, 10, 1, None, True, None)])
    ) == [
        (1, 99, None, "a|b", "INACTIVE_PROC", False, False),
        (2, None, None, "", "UNKNOWN_BLOCK", True, False),
        (3, 30, "Legacy", "x ", "INACTIVE_BLOCK", False, True),
        (4, 10, "Permits", None, "SHOWN", False, True),
    ]


def test_tokens_are_deduplicated_per_call_and_only_spaces_are_trimmed(run):
    calls = [
        (1, CHANGED_AT, None, None, "Tax| Tax |", " "),
        (2, CHANGED_AT, MARCH, None, None, "RENEW|Renew\t"),
    ]
    assert_same_rows(
        run("report_call_name_matches", report_calls=calls),
        [
            ("block", "Tax", 1, 1, 1),
            ("block", "", 1, 0, 0),
            ("proc", "RENEW", 1, 0, 1),
            ("proc", "Renew\t", 1, 0, 0),
        ],
    )


def test_case_insensitive_collation_matches_more_names_and_merges_more_rows(run):
    proc_filters = {1: "REFUND", 2: None, 3: "Refund"}
    calls = [
        (call_id, CHANGED_AT, None, None, None, names)
        for call_id, names in proc_filters.items()
    ]
    calls.append((4, CHANGED_AT, MARCH, None, None, "REFUND"))
    procs = [*PROCS, (6, 10, 2, "renew ", True, None)]
    rows = run("report_call_collation_impact", report_calls=calls, procs=procs)
    assert_same_rows(rows, [(1, 0, 0, 2, 1), (2, 8, 5, 6, 5)])


def test_point_in_time_join_uses_highest_change_sequence_as_of_event_time(run):
    proc_log = [
        (2, "U", 1, 20, 1, "Register", True, None, at("2024-02-01")),
        (1, "U", 1, 30, 1, "Register", True, None, at("2024-02-15")),
        (3, "D", 1, None, None, None, None, None, at("2024-04-01")),
    ]
    tx = transactions([(1, datetime(2024, month, 1)) for month in range(1, 5)])
    rows = run("block_history_point_in_time", proc_tx=tx, proc_changes=proc_log * 2)
    assert_same_rows(
        rows, [(10, JANUARY, 1, 0), (20, FEBRUARY, 1, 0), (20, MARCH, 1, 0)]
    )


def test_transaction_is_attributed_to_first_matching_cause(run):
    tx_log = [
        (1, "U", 1, 1, at("2024-03-01"), True, CHANGED_AT),
        (2, "U", 5, 2, at("2024-04-01"), True, CHANGED_AT),
        (3, "U", 6, 3, at("2024-02-20"), None, CHANGED_AT),
    ]
    proc_log = [
        (1, "U", 1, 20, 1, "Register", True, None, CHANGED_AT),
        (2, "U", 3, 20, 1, "Refund", True, APRIL, CHANGED_AT),
    ]
    assert_same_rows(
        run("restatement_causes", proc_tx_changes=tx_log, proc_changes=proc_log),
        [
            (10, 2023, "TX_CORRECTED", 0, 1, -1),
            (20, 2024, "TX_CORRECTED", 1, 0, 1),
            (10, 2024, "TX_FLAG", 0, 1, -1),
            (10, 2024, "PROC_MOVED", 0, 1, -1),
            (20, 2024, "PROC_MOVED", 1, 0, 1),
            (20, 2024, "ENABLEMENT", 0, 1, -1),
        ],
    )
