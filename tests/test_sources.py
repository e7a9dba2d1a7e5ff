from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, year

from tallygrid import SchemaError, Tables, status_report
from tallygrid.sources.tx_lines import parse_lines, read_lines
from tallygrid.sources.workspace import (
    checkpoint_with_metrics,
    get_shared_folder,
    run_concurrently,
)
from tests.support import assert_same_rows, at, collect_rows
from tests.worked_example import FULL_HISTORY


def test_missing_and_mistyped_columns_raise_schema_error(example):
    procs = example.read("procs").drop("enabled_on").withColumn("active", lit(1))
    with pytest.raises(SchemaError) as exc_info:
        status_report(example.replacing(procs=procs))
    assert str(exc_info.value) == (
        "procs: active must be boolean but is int; enabled_on must be date but is missing"
    )


def test_report_requires_only_three_transaction_columns_and_ignores_others(example):
    tx = example.read("proc_tx").select("ts", "active", "proc_id", lit(1).alias("year"))
    assert collect_rows(status_report(example.replacing(proc_tx=tx))) == FULL_HISTORY


def test_reads_tables_from_database(spark, example):
    for table in ("proc_tx", "procs", "proc_blocks"):
        example.read(table).createOrReplaceGlobalTempView(table)
    assert (
        collect_rows(status_report(Tables.in_database(spark, "global_temp")))
        == FULL_HISTORY
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    many_lines = [f"line {i}" * (i % 3) for i in range(2000)]
    files = {"big é+1.csv": many_lines, "small.csv": ["a", "b"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join([*lines, ""]), encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert_same_rows(
        read_lines(session, str(tmp_path)),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_parse_lines_returns_first_defect_or_parsed_values(make_tables):
    # Synthetic lines, most of them deliberately malformed.
    rejected = {
        "tx_id,proc_id,ts,active": "HEADER",
        "tx_id,proc_id,ts,active ": "BAD_TX_ID",
        "": "FIELD_COUNT",
        "1,2,2024-01-01,1,,,": "FIELD_COUNT",
        "NULL,x,x,x": "BAD_TX_ID",
        "1\n,2,2024-01-01,1": "BAD_TX_ID",
        "1234567890123456789,2,2024-01-01,1": "BAD_TX_ID",
        "1,-2,x,x": "BAD_PROC_ID",
        "1,2,2023-02-29,x": "BAD_TS",
        "1,2,2024-01-01 10:00,1": "BAD_TS",
        "1,2,2024-01-01,01": "BAD_FLAG",
    }
    accepted = {
        " 007 , 2 , 2024-02-29 10:00:00.250 , 1 ": (
            7,
            2,
            at("2024-02-29 10:00:00.250"),
            True,
        ),
        "1,NULL,2018-11-04,0": (1, None, at("2018-11-04"), False),
        "1,,,": (1, None, None, None),
    }
    lines = [
        ("f", line_no, line) for line_no, line in enumerate([*rejected, *accepted])
    ]
    parsed = parse_lines(
        make_tables(proc_tx_lines=lines).read("proc_tx_lines")
    ).collect()
    assert {row.raw_line: row.defect for row in parsed if row.defect} == rejected
    assert {
        row.raw_line: tuple(row[3:7]) for row in parsed if not row.defect
    } == accepted


def unconfigured_session(master):
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_folder_uses_configured_checkpoint_dir():
    session = unconfigured_session("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_a_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session(master))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = unconfigured_session("local[8]")
    folder = get_shared_folder(session)
    assert (
        get_shared_folder(session) == session.sparkContext.getCheckpointDir() == folder
    )


@pytest.mark.parametrize(("size", "expected"), [(0, (None, [])), (3, (2, [2024]))])
def test_checkpoint_collects_aggregate_metrics(spark, size, expected):
    df = spark.range(size).withColumn("day", lit(date(2024, 5, 1))).repartition(2)
    df, metrics = checkpoint_with_metrics(
        df, last=F.max("id"), years=collect_set(year("day"))
    )
    assert (metrics["last"], metrics["years"]) == expected
    assert df.count() == size


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    results = run_concurrently(
        spark, [spark.range(3).count, spark.range(1).count, lambda: 1 // 0]
    )
    assert [next(results), next(results)] == [3, 1]
    with pytest.raises(ZeroDivisionError):
        next(results)
