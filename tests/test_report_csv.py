import csv
import json
from itertools import product
from pathlib import Path

import pytest

from tallygrid import Tables, status_report
from tallygrid.sources.report_csv import EXPORT_COLUMNS, export_report, read_export
from tests.support import assert_same_rows, collect_rows
from tests.worked_example import BLOCKS, FULL_HISTORY, TX


def test_csv_round_trip_preserves_edge_case_strings(spark, make_tables, root):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é😀",
        "null",
        "\ufeff",
        "\x00",
    ]
    names = [
        None,
        *{"".join(parts) for parts in product(fragments, repeat=3)},
        "long " * 5000,
    ]
    procs = [
        (proc_id, 10, proc_id, name, True, None) for proc_id, name in enumerate(names)
    ]
    report_df = status_report(make_tables(proc_blocks=BLOCKS, procs=procs, proc_tx=TX))
    export_report(report_df, root)
    assert_same_rows(read_export(spark, root), report_df)


def test_part_files_in_name_order_preserve_report_order(large_spark, awkward_dir, root):
    report_df = status_report(Tables.in_folder(large_spark, awkward_dir))
    part_files = sorted(Path(export_report(report_df, root)).glob("*.csv"))
    actual = []
    for path in part_files:
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(EXPORT_COLUMNS)
        actual += rows
    assert len(part_files) > 1
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in collect_rows(report_df)
    ]
    assert actual == expected


def test_rerun_replaces_the_export(spark, example, root):
    with pytest.raises(FileNotFoundError):
        read_export(spark, root)
    for block_list, expected in [
        (None, FULL_HISTORY),
        ("Tax", FULL_HISTORY[4:]),
        ("nope", []),
    ]:
        export_dir = export_report(status_report(example, block_list=block_list), root)
        manifest = json.loads(Path(root, "CURRENT.json").read_text())
        assert export_dir == f"{root}/{manifest['tables']['export']['all']}"
        assert_same_rows(read_export(spark, root), expected)
