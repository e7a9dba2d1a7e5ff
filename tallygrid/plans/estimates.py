"""Estimation jobs based on sketches, sampling and models fitted to historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.models.demand_index import demand_index
from tallygrid.models.dormancy import score_dormancy
from tallygrid.models.forecast import forecast_year
from tallygrid.models.level_shifts import segment_by_level
from tallygrid.models.nowcast import nowcast
from tallygrid.models.seasons import cluster_by_seasonality
from tallygrid.operators import estimates
from tallygrid.operators.grid import StatusGrid
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import new_scratch_path
from tallygrid.upkeep.sketch_table import read_sketches, store_sketches

# Training cutoff: models use only data before this month and are compared with later actuals.
PREDICTED_FROM = date(2025, 7, 1)


def approx_used_procs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct procedures per block from stored sketches."""
    output_path = out_dir or new_scratch_path(spark, "sketches")
    store_sketches(Tables.in_folder(spark, data_dir), output_path)
    return estimates.estimate_distinct_procs(read_sketches(spark, output_path))


def approx_recording_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of transaction recording delay to help choose a period close date."""
    return estimates.estimate_delay_quantiles(Tables.in_folder(spark, data_dir))


def approx_busiest_procs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures with at least 0.2% of a year's transactions without counting every one."""
    return estimates.find_heavy_hitters(
        Tables.in_folder(spark, data_dir).activity, share=0.002
    )


def sampled_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's yearly totals, with error margins, from a deterministic 10% sample."""
    return estimates.estimate_totals_from_sample(
        Tables.in_folder(spark, data_dir), one_in=10
    )


def monthly_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly demand index that controls for catalog growth."""
    return demand_index(StatusGrid.of(Tables.in_folder(spark, data_dir)), sweeps=20)


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each procedure's history at sustained level shifts in monthly volume."""
    return segment_by_level(
        StatusGrid.of(Tables.in_folder(spark, data_dir)), min_months=12, min_gain=30
    )


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's 12-month forecast alongside actuals, for months that have them."""
    tables = Tables.in_folder(spark, data_dir)
    return forecast_year(tables, PREDICTED_FROM).filter("actual IS NOT NULL")


def dormancy_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each procedure in use has no transactions in the next year."""
    return score_dormancy(Tables.in_folder(spark, data_dir), PREDICTED_FROM)


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group procedures into four clusters by their month-of-year usage profile."""
    return cluster_by_seasonality(
        Tables.in_folder(spark, data_dir), clusters=4, min_count=60
    )


def open_month_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's final totals for the latest three months, including late arrivals."""
    return nowcast(Tables.in_folder(spark, data_dir), PREDICTED_FROM, open_months=3)
