"""Jobs that build the status report variants and their intermediate datasets."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.months import DateRange
from tallygrid.operators.catalog import DISPLAY_KEY, shown_procs
from tallygrid.operators.changes import apply_change_logs, filter_recorded_before
from tallygrid.operators.counts import build_month_calendar, count_in_range
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.report import status_report
from tallygrid.operators.report_function import (
    install_status_report,
    register_status_report,
)
from tallygrid.sources.report_csv import export_report, read_export
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import new_scratch_path

REPORTING_PERIOD = DateRange(date(2021, 3, 15), date(2024, 7, 10))
AUDITED_CLOSE = datetime(2024, 3, 6)
EARLIER_EDITION = datetime(2026, 8, 15)


def status_report_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each procedure's transactions by year and month over the full history."""
    return status_report(Tables.in_folder(spark, data_dir))


def status_report_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for a date range, counting only in-range days in partial months."""
    tables = Tables.in_folder(spark, data_dir)
    return status_report(tables, REPORTING_PERIOD.start, REPORTING_PERIOD.end)


def status_report_by_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-history report for a raw block list, as sent by a reporting service."""
    tables = Tables.in_folder(spark, data_dir)
    return status_report(
        tables, block_list=" Aduanas |Energía|Aduanas||salud|Minería|Otros"
    )


def status_report_by_blocks_and_procs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for a date range, filtered by both a block list and a procedure list."""
    return status_report(
        Tables.in_folder(spark, data_dir),
        start=date(2020, 11, 20),
        end=date(2024, 2, 29),
        block_list="Aduanas|Tributos| Construcción",
        proc_list="Reexportación |Devolución|Visado|Interconexión|Devolución",
    )


def status_report_sql_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the report through SQL, with the filter lists bound as parameters."""
    register_status_report(Tables.in_folder(spark, data_dir))
    return spark.sql(
        "SELECT * FROM status_report(block_list => :blocks, proc_list => :procs)",
        args={"blocks": " ", "procs": "Desalmacenaje| Fumigación |Zarpe|Arribo|Visado"},
    )


def status_report_installed_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install the case-insensitive report in the Spark catalog and call it from a new session."""
    client_session = spark.newSession()
    install_status_report(
        spark,
        "status_report_any_case",
        database=client_session.catalog.currentDatabase(),
        data_dir=data_dir,
        ignore_case=True,
    )
    return client_session.sql(
        """
        SELECT * FROM status_report_any_case(
            DATE '2019-06-10', DATE '2025-02-14', NULL,
            'DESALMACENAJE|devolución| REEXPORTACIÓN|registro sanitario|interconexión')"""
    )


def status_report_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, ignoring case and trailing spaces when matching and grouping names."""
    tables = Tables.in_folder(spark, data_dir)
    return status_report(
        tables, block_list="aduanas|SALUD|energía|TRIBUTOS", ignore_case=True
    )


def status_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using only transactions recorded before a past period close."""
    return status_report(
        filter_recorded_before(Tables.in_folder(spark, data_dir), AUDITED_CLOSE)
    )


def status_report_earlier_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report as of a past date, using only the rows and changes recorded by then."""
    return status_report(
        apply_change_logs(Tables.in_folder(spark, data_dir), until=EARLIER_EDITION)
    )


def status_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full-history report to CSV files and read them back."""
    output_path = out_dir or new_scratch_path(spark, "export")
    export_report(status_report(Tables.in_folder(spark, data_dir)), output_path)
    return read_export(spark, output_path)


def active_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible procedures in display order, as options for the report's name filters."""
    return (
        shown_procs(Tables.in_folder(spark, data_dir))
        .selectExpr(
            "proc_id",
            "block_id",
            *DISPLAY_KEY,
            "trunc(enabled_on, 'month') AS live_from"
        )
        .orderBy("block_order", "proc_order", "proc_id")
    )


def history_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months of available history, for the report's default range and month pickers."""
    return build_month_calendar(Tables.in_folder(spark, data_dir).activity)


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active transactions per procedure and month in a date range, without catalog rules."""
    return count_in_range(Tables.in_folder(spark, data_dir).activity, REPORTING_PERIOD)


def status_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense procedure-by-month grid in long format for charts and downstream jobs."""
    return StatusGrid.of(Tables.in_folder(spark, data_dir)).cells
