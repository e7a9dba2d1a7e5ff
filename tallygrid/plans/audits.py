"""Audit jobs that reconcile the report with its source data and explain exclusions."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators import audits, hindsight
from tallygrid.operators.catalog import audit_visibility
from tallygrid.operators.changes import find_restatements
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.name_variants import group_name_variants
from tallygrid.operators.tx_files import audit_lines
from tallygrid.sources.tables import Tables


def catalog_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's visibility or exclusion reason, and if name filters can match it."""
    return audit_visibility(Tables.in_folder(spark, data_dir))


def tx_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions the report includes and excludes, by month and exclusion reason."""
    return audits.reconcile_transactions(Tables.in_folder(spark, data_dir))


def pre_enablement_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures used before their enablement date and count transactions masked by `ST`."""
    return audits.find_early_activity(Tables.in_folder(spark, data_dir))


def display_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures that share a display key and measure the undercount in their merged row."""
    return audits.find_display_key_collisions(
        StatusGrid.of(Tables.in_folder(spark, data_dir))
    )


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions by procedure and timestamp, as candidates for voiding."""
    return audits.find_duplicate_submissions(
        Tables.in_folder(spark, data_dir).read("proc_tx")
    )


def late_arrival_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate each block's monthly count by arrival lag to show when it stabilizes."""
    return audits.build_arrival_triangle(Tables.in_folder(spark, data_dir))


def tx_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, superseded and rejected lines per office file, with rejection reasons."""
    return audit_lines(Tables.in_folder(spark, data_dir).read("proc_tx_lines"))


def status_cell_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published monthly cells restated by later transaction or catalog changes."""
    return find_restatements(Tables.in_folder(spark, data_dir))


def restatement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions added to or removed from each block's yearly total, by change type."""
    return hindsight.restatement_causes(Tables.in_folder(spark, data_dir))


def block_history_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each block's monthly counts under point-in-time and current procedure versions."""
    return hindsight.build_block_history(Tables.in_folder(spark, data_dir))


def proc_name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group procedures within each block whose names are spelling variants."""
    return group_name_variants(Tables.in_folder(spark, data_dir).read("procs"))
