"""Batch execution of all saved parameter sets, with each report stored in its own partition."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.report import REPORT_SCHEMA
from tallygrid.operators.requests import run_requests
from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.tables import Tables, ddl
from tallygrid.sources.workspace import run_concurrently

REPORTS = StoredTable("reports", f"report_id bigint, {REPORT_SCHEMA}", "report_id")
REJECTED_REQUESTS = StoredTable("refused", f"{ddl('saved_reports')}, error_code string")


def run_saved_reports(tables: Tables, root: str, *, ignore_case: bool = False) -> None:
    """Atomically overwrite the reports and the rejected parameter sets under `root`.

    `CURRENT.json` under `root` lists each report's directory.
    """
    store = Store(tables.spark, root)
    requests = tables.read("saved_reports")
    reports, rejected = run_requests(
        requests, "report_id", tables, ignore_case=ignore_case
    )
    writes = [
        lambda: store.stage(REPORTS, reports),
        lambda: store.stage(REJECTED_REQUESTS, rejected),
    ]
    store.commit(*run_concurrently(tables.spark, writes))
    store.announce()


def read_saved_reports(
    spark: SparkSession, root: str, report_id: int | None = None
) -> DataFrame:
    """Read the reports from the last run, optionally filtered to one `report_id`."""
    return Store(spark, root).read(
        REPORTS, None if report_id is None else [str(report_id)]
    )


def read_rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the parameter sets rejected by the last run, each with its `error_code`."""
    return Store(spark, root).read(REJECTED_REQUESTS)
