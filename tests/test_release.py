import json
from pathlib import Path

import pytest

from tallygrid import ReportError
from tallygrid.sources.store import Store
from tallygrid.upkeep import release
from tests.support import assert_same_rows, at, collect_rows
from tests.worked_example import FULL_HISTORY, PERMITS, REGISTER, TABLES, report_row

# Synthetic office CSV file with one deliberately malformed record.
LINES = [
    "tx_id,proc_id,ts,active",
    "3,1,2024-03-10,1",
    "20,1,2024-04-01,1",
    "21,1,2024-02-30,1",
]


def read_report_from_manifest(spark, root):
    [report_dir] = json.loads(Path(root, "CURRENT.json").read_text())["tables"][
        "report"
    ].values()
    return spark.read.parquet(f"{root}/{report_dir}")


def test_release_replaces_previous_only_if_control_totals_match(
    spark, example, make_tables, root, monkeypatch
):
    changed_at = at("2026-08-01")
    tables = make_tables(
        **TABLES,
        proc_tx_lines=[
            ("a.csv", line_no, line) for line_no, line in enumerate(LINES, 1)
        ],
        proc_tx_changes=[
            (1, "U", 20, 1, at("2024-02-02"), True, changed_at),
            (2, "D", 12, *[None] * 3, changed_at),
        ],
    )
    release.release_report(example, root)
    with monkeypatch.context() as patch, pytest.raises(
        ReportError, match="CONTROL_TOTALS_DIFFER"
    ):
        original_report_rows = release.report_rows
        patch.setattr(
            release,
            "report_rows",
            lambda yearly_df, **_: original_report_rows(
                yearly_df.filter("proc_id > 1")
            ),
        )
        release.release_report(tables, root)
    assert_same_rows(read_report_from_manifest(spark, root), FULL_HISTORY)

    release.release_report(tables, root)
    expected = [
        FULL_HISTORY[0],
        report_row(PERMITS, REGISTER, 2024, "1 1 1 0", 3),
        *FULL_HISTORY[2:],
    ]
    assert collect_rows(release.read_release(spark, root)) == expected
    assert_same_rows(read_report_from_manifest(spark, root), expected)
    store = Store(spark, root)
    expected_totals = [("central", 5, 5), ("files", 1, 0), ("changes", 1, 0)]
    assert_same_rows(store.read(release.CONTROL_TOTALS), expected_totals)
    assert collect_rows(store.read(release.QUARANTINE)) == [
        ("a.csv", 4, "BAD_TS", LINES[3])
    ]
