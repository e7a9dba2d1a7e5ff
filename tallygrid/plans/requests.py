"""Jobs that process logged report requests and saved parameter sets."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.counts import get_history_span
from tallygrid.operators.requests import (
    validate_requests,
    compute_collation_impact,
    count_name_matches,
    compute_request_totals,
)
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import new_scratch_path
from tallygrid.upkeep.saved_reports import read_saved_reports, run_saved_reports


def report_call_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request and return its error code or effective date range."""
    tables = Tables.in_folder(spark, data_dir)
    return validate_requests(
        tables.read("report_calls"), "call_id", get_history_span(tables.activity)
    )


def report_call_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog matches per requested name to find filters that silently match nothing."""
    tables = Tables.in_folder(spark, data_dir)
    return count_name_matches(tables.read("report_calls"), tables)


def report_call_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and grand total of each valid logged request against current data."""
    tables = Tables.in_folder(spark, data_dir)
    return compute_request_totals(tables.read("report_calls"), "call_id", tables)


def report_call_collation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged requests whose row count or total changes under case-insensitive collation."""
    tables = Tables.in_folder(spark, data_dir)
    return compute_collation_impact(tables.read("report_calls"), "call_id", tables)


def saved_reports_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and store all saved reports in one job; an invalid one doesn't stop the others."""
    output_path = out_dir or new_scratch_path(spark, "saved-reports")
    run_saved_reports(Tables.in_folder(spark, data_dir), output_path)
    return read_saved_reports(spark, output_path)
