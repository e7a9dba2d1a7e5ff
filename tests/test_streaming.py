"""Streaming jobs match the batch result regardless of arrival order or point of failure."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.plans import common_sql, streams_sql
from tallygrid.sources.store import Store
from tallygrid.streaming.alerts import raise_alerts, read_alerts
from tallygrid.streaming.batches import (
    run_available_now,
    read_folder_stream,
    replay_table,
)
from tallygrid.streaming.corrections import maintain_corrections, read_corrections
from tallygrid.streaming.counts import maintain_counts, read_live_counts
from tallygrid.streaming.month_close import close_months, read_adjustments, read_figures
from tallygrid.streaming.report import maintain_report
from tallygrid.streaming.spells import read_spells, track_spells
from tallygrid.upkeep.report_table import read_report
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    count_written_rows,
    run_sql,
    transactions,
    write_rows,
)
from tests.worked_example import PERMITS, REGISTER, report_row

LATE_ROWS = f"""
    SELECT tx_id, proc_id, block_id, month_start, ts, recorded_at FROM ({common_sql.COUNTED})
    WHERE recorded_at >= month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY"""

# Job name -> (source table, stream writer factory, {output reader: SQL for the expected rows}).
JOBS = {
    "counts": (
        "proc_tx",
        lambda stream, tables, root: maintain_counts(stream, root),
        {read_live_counts: streams_sql.STREAM_MONTHLY_COUNTS},
    ),
    "spells": (
        "proc_tx",
        lambda stream, tables, root: track_spells(stream, root),
        {read_spells: streams_sql.STREAM_ACTIVITY_SPELLS},
    ),
    "corrections": (
        "proc_tx_changes",
        lambda stream, tables, root: maintain_corrections(
            stream, tables.read("proc_tx"), root
        ),
        {read_corrections: streams_sql.STREAM_TX_CHANGES_APPLY},
    ),
    "report": (
        "proc_tx",
        maintain_report,
        {read_report: streams_sql.STREAM_STATUS_REPORT},
    ),
    "alerts": (
        "proc_tx",
        raise_alerts,
        {read_alerts: streams_sql.STREAM_EXCLUDED_TX_ALERTS},
    ),
    "month_close": (
        "proc_tx",
        close_months,
        {read_figures: streams_sql.STREAM_MONTH_CLOSE, read_adjustments: LATE_ROWS},
    ),
}


class FileStreamFixture:
    """A file stream source that produces one micro-batch per `deliver` call."""

    def __init__(self, spark, folder, table="proc_tx"):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.deliveries = 0
        self.stream = read_folder_stream(spark, str(folder), table, files_per_batch=1)

    def deliver(self, rows):
        self.deliveries += 1
        write_rows(self.folder / f"{self.deliveries}.parquet", self.table, rows)


@pytest.mark.parametrize("job", JOBS)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_tables, awkward_dir, tmp_path, root, stop_at_commit, job
):
    table, build_writer, expectations = JOBS[job]
    rows = awkward.tables()[table]
    source = FileStreamFixture(spark, tmp_path / "inbox", table)
    # The job fails once with a batch written but not committed, and once just after a commit.
    for batch, after_commit in [(rows[::2], False), (rows[1::2], True)]:
        source.deliver(batch)
        writer = build_writer(source.stream, awkward_tables, root)
        stop_at_commit(1, after=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_available_now(writer)
    source.deliver([])
    run_available_now(build_writer(source.stream, awkward_tables, root))
    for read_output, sql in expectations.items():
        assert_same_rows(read_output(spark, root), run_sql(awkward_dir, sql))


def test_store_rejects_stream_restarted_without_checkpoint(spark, tmp_path, root):
    source = FileStreamFixture(spark, tmp_path / "inbox")
    source.deliver(transactions([(1, at("2024-01-01"))]))
    run_available_now(maintain_counts(source.stream, root))
    restored = shutil.copytree(
        root, tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        run_available_now(maintain_counts(source.stream, str(restored)))


def test_extending_date_range_adds_months_to_all_procedures(
    spark, example, tmp_path, root
):
    source = FileStreamFixture(spark, tmp_path / "inbox")

    def ingest_and_read_report(proc_id, ts):
        source.deliver(transactions([(proc_id, at(ts))]))
        run_available_now(maintain_report(source.stream, example, root))
        return sorted(
            collect_rows(read_report(spark, root).filter("proc_name = 'Register'"))
        )

    assert ingest_and_read_report(1, "2021-02-03") == [
        report_row(PERMITS, REGISTER, 2021, "- 1", 1)
    ]
    assert ingest_and_read_report(None, "2023-01-01") == [
        report_row(PERMITS, REGISTER, 2021, "- 1" + " 0" * 10, 1),
        report_row(PERMITS, REGISTER, 2022, "0 " * 12, 0),
        report_row(PERMITS, REGISTER, 2023, "0", 0),
    ]
    count_before = count_written_rows(root)
    assert ingest_and_read_report(1, "2022-06-01")[1][-1] == 1
    assert count_written_rows(root) - count_before == 2


def test_late_row_merges_two_sessions_across_year_boundary(spark, tmp_path, root):
    gap = timedelta(hours=720)
    first = at("2018-12-20 12:00")
    middle = first + gap
    last = first + 2 * gap
    isolated = first + 3 * gap + timedelta(microseconds=1)
    source = FileStreamFixture(spark, tmp_path / "inbox")

    source.deliver(transactions([(1, first), (1, last), (1, isolated)]))
    run_available_now(track_spells(source.stream, root))
    assert read_spells(spark, root).count() == 3

    source.deliver(transactions([(1, middle), (1, middle)]))
    run_available_now(track_spells(source.stream, root))
    assert_same_rows(
        read_spells(spark, root), [(1, first, last, 4), (1, isolated, isolated, 1)]
    )


def test_single_file_is_replayed_once_in_multiple_batches(spark, example_dir, root):
    for _ in range(2):
        run_available_now(
            maintain_counts(
                replay_table(spark, example_dir, "proc_tx", f"{root}/_input"), root
            )
        )
        assert Store(spark, root).progress["batch_no"] == 2
        assert sum(row.n for row in read_live_counts(spark, root).collect()) == 10


def test_multi_file_table_is_replayed_without_copying(spark, example, tmp_path, root):
    by_office = example.read("proc_tx").selectExpr("*", "tx_id % 6 AS office")
    by_office.write.partitionBy("office").parquet(str(tmp_path / "proc_tx.parquet"))
    run_available_now(
        maintain_counts(
            replay_table(spark, str(tmp_path), "proc_tx", f"{root}/_input"), root
        )
    )
    assert not Path(root, "_input").exists()
    assert sum(row.n for row in read_live_counts(spark, root).collect()) == 10
