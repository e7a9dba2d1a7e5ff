"""Write and shuffle volumes scale with the batch size, not the size of the stored tables."""

from datetime import datetime

import pytest

from tallygrid import Tables, status_report
from tallygrid.operators.changes import apply_change_logs, get_latest_changes
from tallygrid.operators.counts import count_by_month
from tallygrid.operators.skew import Lookup
from tallygrid.sources.store import Store
from tallygrid.sources.workspace import checkpoint
from tallygrid.streaming.batches import run_available_now
from tallygrid.upkeep import (
    counts_table,
    layers,
    ledger,
    report_table,
    tx_table,
    writes,
)
from tests.support import (
    assert_same_rows,
    at,
    executed_plan,
    monthly_tables,
    count_written_rows,
    transactions,
    write_tables,
)
from tests.test_streaming import JOBS, FileStreamFixture

YEARS = range(2020, 2025)
HISTORY = monthly_tables({proc_id: [1] * 60 for proc_id in range(1, 41)})

# In every year, one transaction moves from procedure 1 to procedure 2.
CHANGES = [
    (
        year,
        "U",
        (year - 2020) * 12 + 6,
        2,
        datetime(year, 6, 25),
        True,
        at("2025-01-01"),
    )
    for year in YEARS
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("steady"), **HISTORY, proc_tx_changes=CHANGES
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables.in_folder(spark, data_dir)


@pytest.mark.parametrize("job", ["counts", "spells", "corrections", "report"])
def test_stream_writes_bounded_rows_per_changed_key(spark, tables, tmp_path, root, job):
    table, build_writer, _ = JOBS[job]
    source = FileStreamFixture(spark, tmp_path / "inbox", table)
    late_rows = transactions([(2, datetime(year, 6, 25)) for year in YEARS])
    for batch in (
        [HISTORY["proc_tx"], late_rows] if table == "proc_tx" else [[], CHANGES]
    ):
        count_before = count_written_rows(root)
        source.deliver(batch)
        run_available_now(build_writer(source.stream, tables, root))
    assert count_before >= 400 and 0 < count_written_rows(
        root
    ) - count_before <= 3 * len(YEARS)


def test_refresh_writes_incrementally_without_reading_transactions(spark, tables, root):
    report_table.publish_report(tables, root)
    count_before = count_written_rows(root)
    report_table.refresh_report(tables.replacing(proc_tx=None), root)
    assert count_written_rows(root) - count_before == 5 * len(YEARS)
    assert_same_rows(
        report_table.read_report(spark, root), status_report(apply_change_logs(tables))
    )


def test_counts_are_written_by_key_and_compacted(spark, tables, root, monkeypatch):
    monkeypatch.setattr(layers, "LAYERS_PER_COMPACTION", 2)
    monkeypatch.setattr(ledger, "MOVES_PER_COMPACTION", 2)
    changes = tables.read("proc_tx_changes")
    counts_table.initialize_counts(tables.read("proc_tx"), root)
    count_before = count_written_rows(root)
    folders = Store(spark, root).folders(counts_table.COUNTS)
    for condition in ("change_id IN (2020, 2024)", "change_id IN (2021, 2023)"):
        counts_table.apply_change_batch(changes.filter(condition), root)
    assert count_written_rows(root) - count_before == 3 * 4

    counts_table.apply_change_batch(changes, root)
    store = Store(spark, root)
    assert len(writes.list_appended_partitions(store, counts_table.COUNTS)) == 1
    assert len(store.folders(ledger.MOVES)) == 2
    assert dict(
        folders.items() & store.folders(counts_table.COUNTS).items()
    ).keys() == {"2022"}
    expected = count_by_month(apply_change_logs(tables).activity)
    assert_same_rows(counts_table.read_counts(spark, root), expected)


def test_only_batch_is_shuffled_without_broadcast(large_spark, data_dir, root):
    tables = Tables.in_folder(large_spark, data_dir)
    changes = tables.read("proc_tx_changes")
    counts_table.initialize_counts(tables.read("proc_tx"), root)
    counts_table.apply_change_batch(changes.filter("change_id = 2020"), root)
    batch = checkpoint(
        get_latest_changes(changes, "tx_id", ["proc_id", "ts", "active"])
    )
    plan = executed_plan(ledger.get_new_moves(Store(large_spark, root), batch, 6, 54))
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 1


def test_merge_shuffles_table_once_without_broadcast(large_spark, data_dir, root):
    tables = Tables.in_folder(large_spark, data_dir)
    tx_table.store_transactions(tables.read("proc_tx").filter("year(ts) = 2020"), root)
    store = Store(large_spark, root)
    batch = Lookup.of(store.read(tx_table.MERGED).filter("tx_id = 1"), "tx_id")
    plan = executed_plan(writes.merged_rows(store, tx_table.MERGED, batch, "true"))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2

    tx_table.merge_changes(
        tables.read("proc_tx_changes").filter("change_id = 2020"), root
    )
    folders_after = Store(large_spark, root).folders(tx_table.MERGED)
    assert dict(
        folders_after.items() - store.folders(tx_table.MERGED).items()
    ).keys() == {"2020-06"}
