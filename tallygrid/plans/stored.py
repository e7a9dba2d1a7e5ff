"""Jobs that load, merge and refresh stored tables. Each returns a result read from its table."""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trunc

from tallygrid.functions.months import DateRange
from tallygrid.operators.report import status_report
from tallygrid.sources.store import Store
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import new_scratch_path
from tallygrid.upkeep.catalog_history import read_versions, store_versions
from tallygrid.upkeep.counts_table import (
    apply_change_batch,
    read_counts,
    initialize_counts,
)
from tallygrid.upkeep.extract import extract, read_extract, stage_run
from tallygrid.upkeep.file_load import load_lines, read_loaded
from tallygrid.upkeep.release import read_release, release_report
from tallygrid.upkeep.report_table import (
    backfill_report,
    publish_report,
    read_report,
    refresh_report,
)
from tallygrid.upkeep.summary_table import serve_report, update_summary
from tallygrid.upkeep.tx_table import (
    merge_changes,
    read_transactions,
    reload_month,
    store_transactions,
)

EXTRACT_CUTOFFS = datetime(2024, 3, 6), datetime(2025, 7, 1)
CHANGE_BATCHES = 3
RECENT_PERIOD = DateRange(date(2024, 11, 20), date(2026, 2, 10))


def tx_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each transaction's latest version from office files and quarantine invalid lines."""
    root = out_dir or new_scratch_path(spark, "file-load")
    load_lines(Tables.in_folder(spark, data_dir).read("proc_tx_lines"), root)
    return read_loaded(spark, root)


def status_report_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the status report from raw office files, quarantining invalid lines."""
    loaded_tx = tx_file_load(spark, data_dir, out_dir)
    return status_report(Tables.in_folder(spark, data_dir).replacing(proc_tx=loaded_tx))


def tx_monthly_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write transactions partitioned by month, reload February 2024, and summarize each month."""
    root = out_dir or new_scratch_path(spark, "monthly-store")
    tx = Tables.in_folder(spark, data_dir).read("proc_tx")
    store_transactions(tx, root)
    reload_month(tx, root, 2024, 2)
    return (
        read_transactions(spark, root)
        .groupBy(trunc("ts", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if("active").alias("n_active"),
            count_distinct("proc_id").alias("n_procs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def tx_incremental_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract transactions in three runs, one interrupted, and summarize each run by month."""
    root = out_dir or new_scratch_path(spark, "extract")
    tx = Tables.in_folder(spark, data_dir).read("proc_tx")
    first_cutoff, second_cutoff = EXTRACT_CUTOFFS
    extract(tx, root, first_cutoff)
    # Simulate the second run failing after it writes but before it commits, then retry it.
    stage_run(tx, root, second_cutoff)
    extract(tx, root, second_cutoff)
    extract(tx, root)
    return (
        read_extract(spark, root)
        .groupBy("run_no", trunc("ts", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if("active").alias("n_active"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )


def tx_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the transactions and merge in the change log's inserts, updates and deletes."""
    root = out_dir or new_scratch_path(spark, "merged-transactions")
    tables = Tables.in_folder(spark, data_dir)
    if not Store(spark, root).version:
        store_transactions(tables.read("proc_tx"), root)
    merge_changes(tables.read("proc_tx_changes"), root)
    return read_transactions(spark, root).drop("recorded_at")


def proc_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each procedure's version history (SCD Type 2) so past reports can be audited."""
    root = out_dir or new_scratch_path(spark, "proc-versions")
    tables = Tables.in_folder(spark, data_dir)
    store_versions(tables.read("procs"), tables.read("proc_changes"), root)
    return read_versions(spark, root)


def monthly_counts_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the monthly counts, then apply the change log in batches."""
    root = out_dir or new_scratch_path(spark, "monthly-counts")
    tables = Tables.in_folder(spark, data_dir)
    tx = tables.read("proc_tx")
    changes = tables.read("proc_tx_changes")
    initialize_counts(tx, root)
    [(min_id, max_id)] = changes.agg(F.min("change_id"), F.max("change_id")).collect()
    if min_id is not None:
        id_span = max_id - min_id + 1
        boundaries = [
            min_id + id_span * k // CHANGE_BATCHES for k in range(CHANGE_BATCHES + 1)
        ]
        for start, stop in pairwise(boundaries):
            apply_change_batch(
                changes.filter(col("change_id").between(start, stop - 1)), root
            )
    return read_counts(spark, root)


def status_report_from_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add newly recorded rows to the stored monthly counts, and serve a report from them."""
    root = out_dir or new_scratch_path(spark, "summary")
    tables = Tables.in_folder(spark, data_dir)
    update_summary(tables.read("proc_tx"), root, since=RECENT_PERIOD.start)
    return serve_report(tables, root, RECENT_PERIOD.start, RECENT_PERIOD.end)


def status_report_backfill_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the stored report year by year: stop after three years, then resume."""
    root = out_dir or new_scratch_path(spark, "backfill")
    tables = Tables.in_folder(spark, data_dir)
    backfill_report(tables, root, max_years=3)
    backfill_report(tables, root)
    return read_report(spark, root)


def status_report_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the report, then refresh it from the transaction and catalog change logs."""
    root = out_dir or new_scratch_path(spark, "published-report")
    tables = Tables.in_folder(spark, data_dir)
    if not Store(spark, root).version:
        publish_report(tables, root)
    refresh_report(tables, root)
    return read_report(spark, root)


def consolidated_report_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the central table, files and both change logs, then validate and publish the report."""
    root = out_dir or new_scratch_path(spark, "release")
    release_report(Tables.in_folder(spark, data_dir), root)
    return read_release(spark, root)
