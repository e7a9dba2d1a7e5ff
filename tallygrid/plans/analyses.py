"""Analytics jobs derived from the status report grid."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators import lifecycle, periods, rankings, rollups, trends
from tallygrid.operators.grid import StatusGrid
from tallygrid.sources.tables import Tables


def _load_grid(spark: SparkSession, data_dir: str) -> StatusGrid:
    return StatusGrid.of(Tables.in_folder(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the procedures that are not yet enabled, idle and in use, per block and month."""
    return rollups.block_coverage(_load_grid(spark, data_dir))


def block_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status report by block and year, with twelve month cells and a total."""
    tables = Tables.in_folder(spark, data_dir)
    return rollups.block_report(StatusGrid.of(tables), tables.read("proc_blocks"))


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report subtotals by procedure, block-year, block and year, plus the grand total."""
    return rollups.subtotals(_load_grid(spark, data_dir))


def fiscal_quarter_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status report by quarter for a fiscal year that starts in October."""
    return periods.fiscal_quarter_report(
        Tables.in_folder(spark, data_dir), first_month=10
    )


def weekly_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status report by ISO week."""
    return periods.weekly_report(Tables.in_folder(spark, data_dir))


def block_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily counts per block, with rolling seven-day and month-to-date sums."""
    return periods.build_daily_series(Tables.in_folder(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise procedure transitions between not yet enabled, idle and used, per block and year."""
    return lifecycle.transitions(_load_grid(spark, data_dir))


def idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more months in which an enabled procedure had no transactions."""
    return lifecycle.find_inactivity_gaps(_load_grid(spark, data_dir), min_months=3)


def time_to_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each new procedure's enablement to its first and tenth transactions."""
    return lifecycle.compute_time_to_first_use(Tables.in_folder(spark, data_dir))


def adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage across yearly procedure cohorts by months since enablement."""
    return lifecycle.compute_cohort_adoption(_load_grid(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each procedure's year-over-year change over the months live in both years."""
    return trends.year_over_year(_load_grid(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date, trailing 12-month and lifetime counts for each month since enablement."""
    return trends.running_sums(_load_grid(spark, data_dir))


def monthly_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each procedure's monthly counts against its previous twelve months."""
    return trends.detect_outliers(_load_grid(spark, data_dir), threshold=5)


def top_procs_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used procedures per block and year, with their prior-year rank."""
    return rankings.rank_top_procs_by_block(Tables.in_folder(spark, data_dir), places=5)


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes across the whole catalogue by yearly volume."""
    return rankings.assign_abc_classes(Tables.in_folder(spark, data_dir))
