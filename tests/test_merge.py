"""Tests for change log merges: partition scans, writes and edge-case rows."""

from collections import Counter

import pytest

from tallygrid import Tables
from tallygrid.sources.store import Store
from tallygrid.upkeep import tx_table
from tests.support import (
    assert_same_rows,
    at,
    data_file_mtimes,
    transactions,
    write_tables,
)

JAN, FEB, MAR, APR, MAY = (at(f"2020-0{month}-10") for month in range(1, 6))
TX = transactions([(1, JAN), (1, JAN), (1, FEB), (1, MAR), (1, APR)])


def setup_store_and_change_log(session, data_dir, root, tx_rows, changes):
    change_rows = [(*change, at("2021-01-01")) for change in changes]
    tables = Tables.in_folder(
        session, write_tables(data_dir, proc_tx=tx_rows, proc_tx_changes=change_rows)
    )
    tx_table.store_transactions(tables.read("proc_tx"), root)
    return tables.read("proc_tx_changes")


def test_merge_scans_affected_month_partitions_once(spark, tmp_path, root, monkeypatch):
    changes = [(1, "U", 1, 2, JAN, True), (2, "U", 3, 2, FEB, True)]
    changes += [(3, "U", 2, 3, JAN, True), (4, "I", 9, 3, FEB, True)]
    changes_df = setup_store_and_change_log(spark, tmp_path, root, TX, changes)
    scan_counts = Counter()
    original_scan = Store._scan

    def scan_spy(store, table, folders):
        scan_counts.update(folders)
        return original_scan(store, table, folders)

    monkeypatch.setattr(Store, "_scan", scan_spy)
    for batch_filter in ("change_id <= 2", "change_id > 2"):
        partition_dirs = Store(spark, root).folders(tx_table.MERGED)
        scan_counts.clear()
        tx_table.merge_changes(changes_df.filter(batch_filter), root)
        assert [scan_counts[path] for path in partition_dirs.values()] == [1] * 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_replayed_or_empty_change_log_writes_nothing(spark, tmp_path, root):
    changes_df = setup_store_and_change_log(
        spark, tmp_path, root, TX, [(1, "U", 1, 2, JAN, True)]
    )
    tx_table.merge_changes(changes_df, root)
    state_before = data_file_mtimes(root), Store(spark, root).version
    tx_table.merge_changes(changes_df, root)
    tx_table.merge_changes(changes_df.filter("change_id > 1"), root)
    assert (data_file_mtimes(root), Store(spark, root).version) == state_before


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_merge_handles_late_and_new_changes_with_null_and_duplicate_ids(
    request, session, tmp_path, root
):
    session = request.getfixturevalue(session)
    changes = [
        (1, "D", 2, None, None, None),
        (2, "U", 2, 7, JAN, True),
        (3, "U", 1, 8, JAN, None),
        (4, "U", 3, None, MAY, True),
        (5, "D", 4, None, None, None),
        (6, "I", None, 9, JAN, True),
        (7, "U", 6, 9, None, True),
    ]
    tx_rows = [*TX, TX[0], (None, 1, JAN, True, JAN)]
    changes_df = setup_store_and_change_log(session, tmp_path, root, tx_rows, changes)
    april_dir = Store(session, root).folders(tx_table.MERGED)["2020-04"]
    tx_table.merge_changes(changes_df.filter("change_id = 2"), root)
    tx_table.merge_changes(changes_df, root)

    expected = [(1, 8, JAN, None, 3)] * 2 + [
        (2, 7, JAN, True, 2),
        (3, None, MAY, True, 4),
    ]
    expected += [(5, 1, APR, True, None), (6, 9, None, True, 7)]
    expected += [(None, 1, JAN, True, None), (None, 9, JAN, True, 6)]
    assert_same_rows(
        tx_table.read_transactions(session, root).drop("recorded_at"), expected
    )
    partition_dirs = Store(session, root).folders(tx_table.MERGED)
    assert partition_dirs.keys() == {
        "2020-01",
        "2020-04",
        "2020-05",
        "undated",
        "deleted",
    }
    assert partition_dirs["2020-04"] == april_dir
