from pathlib import Path

import pytest

from tallygrid.cli import main
from tallygrid.plans.registry import JOBS
from tallygrid.sources.report_csv import current_export, read_export
from tallygrid.upkeep.file_load import read_loaded
from tests.support import assert_same_rows, at
from tests.worked_example import FULL_HISTORY


def test_report_is_exported(spark, example_dir, root, capsys):
    arguments = [
        "report",
        "--data",
        example_dir,
        "--blocks",
        "TAX",
        "--ignore-case",
        "--csv",
        root,
    ]
    assert main(arguments) == 0
    assert capsys.readouterr().out.strip() == current_export(spark, root)
    assert_same_rows(read_export(spark, root), FULL_HISTORY[4:])


def test_invalid_request_prints_error_code(spark, example_dir, capsys):
    assert main(["report", "--data", example_dir, "--start", "2024-01-01"]) == 1
    assert capsys.readouterr().err.startswith("RANGE_END_MISSING")


def test_job_writes_store_and_parquet_output(spark, example_dir, root, tmp_path):
    output_path = str(tmp_path / "result")
    path_args = ["--data", example_dir, "--store", root, "--parquet", output_path]
    assert main(["run", "status_report_export", *path_args]) == 0
    assert_same_rows(spark.read.parquet(output_path), read_export(spark, root))


def test_store_option_is_rejected_for_job_without_stored_tables(example_dir, root):
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["run", "monthly_counts", "--data", example_dir, "--store", root])


def test_csv_files_are_loaded(spark, tmp_path, root, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The last line is intentionally malformed.
    (input_dir / "a.csv").write_text(
        "tx_id,proc_id,ts,active\n1,2,2024-01-05,1\n2,2,soon,1\n"
    )
    assert main(["load", str(input_dir), "--store", root]) == 0
    assert "BAD_TS" in capsys.readouterr().out
    assert_same_rows(
        read_loaded(spark, root), [(1, 2, at("2024-01-05"), True, "a.csv", 2)]
    )


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
