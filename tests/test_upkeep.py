"""Stored tables reach the same final state regardless of batching, interruptions and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from tallygrid import DateRange, ReportError, status_report
from tallygrid.operators.changes import apply_change_logs
from tallygrid.plans import common_sql, stored, stored_sql
from tallygrid.sources.store import Store
from tallygrid.upkeep import (
    catalog_history,
    counts_table,
    extract,
    file_load,
    report_table,
    saved_reports,
    summary_table,
    tx_table,
)
from tests import worked_example
from tests.support import assert_same_rows, at, collect_rows, run_sql, write_tables


def test_reloading_a_month_replaces_only_that_month(spark, example, root):
    def read_table():
        return tx_table.read_transactions(spark, root).drop("last_change_id")

    tx = example.read("proc_tx")
    tx_table.store_transactions(tx, root)
    assert_same_rows(read_table(), worked_example.TX)
    files_before = set(read_table().inputFiles())

    tx_table.reload_month(tx.filter("tx_id NOT IN (1, 6)"), root, 2024, 2)
    tx_table.reload_month(tx.filter("tx_id != 9"), root, 2024, 4)
    assert_same_rows(
        read_table(), [row for row in worked_example.TX if row[0] not in (6, 9)]
    )
    replaced = {
        path.split("/")[-2] for path in files_before ^ set(read_table().inputFiles())
    }
    assert replaced == {"part=2024-02", "part=2024-04"}


def test_date_range_read_prunes_month_partitions(spark, example, root):
    tx_table.store_transactions(example.read("proc_tx"), root)
    df = tx_table.read_transactions(
        spark, root, DateRange(date(2024, 1, 31), date(2024, 2, 20))
    )
    assert {path.split("/")[-2] for path in df.inputFiles()} == {
        "part=2024-01",
        "part=2024-02",
    }
    assert {row.tx_id for row in df.collect()} == {2, 5, 6}


def test_merge_handles_out_of_order_and_interrupted_batches(
    spark, awkward_tables, awkward_dir, root, stop_at_commit
):
    changes = awkward_tables.read("proc_tx_changes")
    tx_table.store_transactions(awkward_tables.read("proc_tx"), root)
    tx_table.merge_changes(changes.filter("change_id >= 4e11"), root)
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        tx_table.merge_changes(changes.filter("change_id < 4e11"), root)
    tx_table.merge_changes(changes.filter("change_id < 4e11"), root)
    merged = tx_table.read_transactions(spark, root).drop("recorded_at")
    assert_same_rows(merged, run_sql(awkward_dir, stored_sql.TX_CHANGES_MERGE))

    version = Store(spark, root).version
    tx_table.merge_changes(changes, root)
    assert Store(spark, root).version == version


def test_extract_copies_each_row_once(spark, awkward_tables, root):
    tx = awkward_tables.read("proc_tx")
    initial_tx = tx.filter("recorded_at < DATE '2025-01-01'")
    extract.stage_run(initial_tx, root, at("2022-05-05 10:00"))
    assert extract.read_extract(spark, root).isEmpty()
    for source, cutoff in [
        (initial_tx, at("2022-05-05 10:00")),
        (initial_tx, at("2022-05-05 10:00")),
        (initial_tx, None),
        (initial_tx, None),
        (tx, None),
    ]:
        extract.extract(source, root, cutoff)
    run_no = expr("""
        CASE WHEN recorded_at < TIMESTAMP_NTZ '2022-05-05 10:00' THEN 1
             WHEN recorded_at < DATE '2025-01-01' THEN 2 ELSE 3 END""")
    assert_same_rows(extract.read_extract(spark, root), tx.withColumn("run_no", run_no))


def test_file_load_is_order_independent_and_idempotent(
    spark, awkward_tables, awkward_dir, root
):
    lines = awkward_tables.read("proc_tx_lines")
    for files in (["é.csv"], ["a.csv", "😀.csv"], ["B.csv", "～.csv", "é.csv"]):
        file_load.load_lines(lines.filter(col("file_name").isin(files)), root)
    rejected_sql = f"""
        SELECT file_name, line_no, defect, raw_line
        FROM ({common_sql.CLASSIFIED_LINES}) WHERE defect != 'HEADER'"""
    expected = run_sql(awkward_dir, stored_sql.TX_FILE_LOAD)
    assert_same_rows(file_load.read_loaded(spark, root), expected)
    assert_same_rows(
        file_load.read_quarantine(spark, root), run_sql(awkward_dir, rejected_sql)
    )

    version = Store(spark, root).version
    file_load.load_lines(lines, root)
    assert Store(spark, root).version == version


def test_counts_handle_out_of_order_duplicate_and_interrupted_batches(
    spark, awkward_tables, awkward_dir, root, stop_at_commit
):
    tx = awkward_tables.read("proc_tx")
    changes = awkward_tables.read("proc_tx_changes")

    def apply_batch(condition):
        counts_table.apply_change_batch(changes.filter(condition), root)

    counts_table.initialize_counts(tx, root)
    apply_batch("op = 'D'")
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        apply_batch("change_id > 3e11")
    counts_table.initialize_counts(tx, root)
    for condition in ("op = 'D'", "change_id > 3e11", "change_id < 5e11", "true"):
        apply_batch(condition)
    expected = run_sql(awkward_dir, stored_sql.MONTHLY_COUNTS_INCREMENTAL)
    assert_same_rows(counts_table.read_counts(spark, root), expected)


def test_late_change_within_processed_id_range_is_applied(
    spark, tmp_path_factory, root
):
    for change_ids in ([1, 9], [1, 9, 5], [1, 9, 5, 2]):
        log = [
            (i, "I", i, 1, at("2024-01-05"), True, at("2025-01-01")) for i in change_ids
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("log"), proc_tx_changes=log)
        counts = stored.monthly_counts_incremental(spark, data_dir, root)
        assert collect_rows(counts) == [(1, date(2024, 1, 1), len(log))]


def test_extract_copies_new_rows_at_high_water_mark(spark, make_tables, root):
    tied = [(tx_id, 1, None, True, at("2024-05-01")) for tx_id in (3, 1, 2, 4)]
    later = (5, 1, None, True, at("2024-05-02"))
    for rows in (tied[:1], tied[:2], tied[:2], tied[:3], [*tied, later]):
        extract.extract(make_tables(proc_tx=rows).read("proc_tx"), root)
    extracted_df = extract.read_extract(spark, root).select("tx_id", "run_no")
    assert_same_rows(extracted_df, [(3, 1), (1, 2), (2, 3), (4, 4), (5, 4)])


def test_served_report_includes_new_rows_and_prunes_year_partitions(make_tables, root):
    def make_tx(tx_id, ts, recorded_at):
        return tx_id, 1, at(ts), True, at(recorded_at)

    old_rows = [*worked_example.TX, make_tx(20, "2024-02-03", "2024-06-01")]
    new_rows = [
        make_tx(21, "2024-02-04", "2024-06-01"),
        make_tx(22, "2024-01-20", "2024-06-02"),
    ]
    tables = make_tables(**worked_example.TABLES | {"proc_tx": old_rows + new_rows})
    dates = "2024-01-15", "2024-04-10"
    expected = collect_rows(status_report(tables, *dates))
    for snapshot in (make_tables(proc_tx=old_rows), tables):
        summary_table.update_summary(
            snapshot.read("proc_tx"), root, since=date(2023, 12, 1)
        )
        report_df = summary_table.serve_report(tables, root, *dates)
        assert collect_rows(report_df) == expected
        assert not any("part=2023" in path for path in report_df.inputFiles())
    assert collect_rows(summary_table.serve_report(tables, root)) == collect_rows(
        status_report(tables)
    )


def test_backfill_resumes_and_skips_completed_years(
    spark, awkward_tables, root, stop_at_commit
):
    assert report_table.backfill_report(awkward_tables, root, 3) == list(
        range(2021, 2027)
    )
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        report_table.backfill_report(awkward_tables, root)
    completed = Store(spark, root).folders(report_table.REPORT)
    assert list(completed) == ["2018", "2019", "2020", "2021"]

    assert report_table.backfill_report(awkward_tables, root) == []
    assert completed.items() <= Store(spark, root).folders(report_table.REPORT).items()
    assert_same_rows(
        report_table.read_report(spark, root), status_report(awkward_tables)
    )


def test_refresh_applies_all_change_types(spark, make_tables, root):
    changed_at = at("2025-02-01")
    null_fields = [None] * 3
    with_duplicate_proc = worked_example.TABLES | {
        "procs": [*worked_example.PROCS, (6, 10, 2, "Renew", True, None)]
    }
    proc_log = [
        (1, "U", 1, 10, 1, "Enrol", True, None, changed_at),
        (2, "U", 3, 20, 1, "Refund", True, date(2024, 2, 1), changed_at),
        (3, "U", 6, 10, None, None, True, None, changed_at),
        (4, "D", 6, *[None] * 5, changed_at),
    ]
    tx_log = [
        (1, "I", 20, 6, at("2026-02-01"), True, changed_at),
        *(
            (i, "D", tx_id, *null_fields, changed_at)
            for i, tx_id in enumerate([20, 1, 11], 2)
        ),
    ]
    report_table.publish_report(make_tables(**with_duplicate_proc), root)
    # Apply a rename, an earlier enablement date and a split of a shared display key;
    # then extend the date range; then shrink it.
    for n_proc_changes, n_tx_changes in [(3, 0), (3, 1), (4, 4)]:
        logs = {
            "proc_changes": proc_log[:n_proc_changes],
            "proc_tx_changes": tx_log[:n_tx_changes],
        }
        tables = make_tables(**with_duplicate_proc, **logs)
        report_table.refresh_report(tables, root)
        assert_same_rows(
            report_table.read_report(spark, root),
            status_report(apply_change_logs(tables)),
        )

    all_tx_deleted = make_tables(
        **with_duplicate_proc,
        proc_tx_changes=[(9 + n, "D", n, *null_fields, changed_at) for n in range(13)],
    )
    with pytest.raises(ReportError, match="NO_ACTIVE_TRANSACTIONS"):
        report_table.refresh_report(all_tx_deleted, root)
    assert Store(spark, root).version == 4


@pytest.mark.parametrize(
    "job",
    [
        stored.tx_changes_merge,
        stored.tx_incremental_extract,
        stored.status_report_refresh,
    ],
)
def test_job_rerun_creates_no_new_commit(spark, awkward_dir, root, job):
    first_result = collect_rows(job(spark, awkward_dir, root))
    version = Store(spark, root).version
    assert_same_rows(job(spark, awkward_dir, root), first_result)
    assert Store(spark, root).version == version


def test_current_versions_match_merged_catalog(
    spark, awkward_tables, awkward_dir, root
):
    for _ in range(2):
        catalog_history.store_versions(
            awkward_tables.read("procs"), awkward_tables.read("proc_changes"), root
        )
    merged = run_sql(awkward_dir, f"SELECT * FROM {common_sql.CHANGED_PROCS}")
    versions = run_sql(awkward_dir, stored_sql.PROC_VERSION_HISTORY)
    assert_same_rows(catalog_history.read_catalog(spark, root), merged)
    assert_same_rows(catalog_history.read_versions(spark, root), versions)


def test_saved_reports_and_rejected_requests_are_stored_separately(
    spark, make_tables, root
):
    start_date = date(2024, 1, 1)
    requests = [
        (1, "all", None, None, None, None),
        (2, "tax", None, None, "Tax", None),
        (3, "no end", start_date, None, None, None),
        (4, "for ever", start_date, date.max, None, None),
    ]
    saved_reports.run_saved_reports(
        make_tables(**worked_example.TABLES, saved_reports=requests), root
    )
    tax_report = saved_reports.read_saved_reports(spark, root, report_id=2)
    assert {path.split("/")[-2] for path in tax_report.inputFiles()} == {"part=2"}
    assert_same_rows(tax_report.drop("report_id"), worked_example.FULL_HISTORY[4:])
    assert_same_rows(
        saved_reports.read_rejected_requests(spark, root),
        [(*requests[2], "RANGE_END_MISSING"), (*requests[3], "RANGE_END_TOO_LATE")],
    )

    single_request_tables = make_tables(
        **worked_example.TABLES, saved_reports=requests[:1]
    )
    saved_reports.run_saved_reports(single_request_tables, root)
    assert {
        row[0] for row in collect_rows(saved_reports.read_saved_reports(spark, root))
    } == {1}
    assert saved_reports.read_rejected_requests(spark, root).isEmpty()
