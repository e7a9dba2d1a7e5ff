"""Scheduled job that consolidates all feeds, reconciles control totals and publishes the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallygrid.errors import ReportError
from tallygrid.functions.months import month_index
from tallygrid.operators.catalog import exclusion_reason, build_visibility_lookup
from tallygrid.operators.changes import apply_changes, get_latest_changes
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.report import (
    REPORT_ORDER,
    REPORT_SCHEMA,
    report_rows,
    require_history,
)
from tallygrid.operators.tx_files import get_latest_versions, get_rejected_lines
from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import run_concurrently
from tallygrid.upkeep.file_load import QUARANTINE, parse_and_checkpoint

CONSOLIDATED = StoredTable(
    "transactions",
    "tx_id bigint, proc_id bigint, ts timestamp_ntz, active boolean, feed string",
)
CONTROL_TOTALS = StoredTable(
    "control_totals", "feed string, n_counted bigint, n_left_out bigint"
)
RELEASED_REPORT = StoredTable("report", REPORT_SCHEMA)

_VALUES = ["proc_id", "ts", "active"]


def release_report(tables: Tables, root: str) -> None:
    """Publish the report over all feeds, with its transactions, control totals and quarantine.

    The four tables are committed atomically, and `CURRENT.json` under `root` lists their
    directories. A run that fails or stops before the commit leaves the previous release unchanged.

    Raises:
        ReportError: there is no history, or the report does not reconcile with the control totals.
    """
    store = Store(tables.spark, root)
    lines = parse_and_checkpoint(tables.read("proc_tx_lines"))
    staged_tx = store.stage(CONSOLIDATED, consolidate(tables, lines))
    procs = apply_changes(tables.read("procs"), tables.read("proc_changes"), "proc_id")
    tables = tables.replacing(proc_tx=store.read_staged(staged_tx), procs=procs)

    grid = require_history(StatusGrid.of(tables))
    writes = [
        lambda: store.stage(RELEASED_REPORT, report_rows(grid.years, in_order=True)),
        lambda: store.stage(
            CONTROL_TOTALS, control_totals(store.read_staged(staged_tx), tables)
        ),
        lambda: store.stage(QUARANTINE, get_rejected_lines(lines)),
    ]
    report, totals, quarantine = run_concurrently(tables.spark, writes)
    report_total = store.read_staged(report).agg(F.sum("total")).first()[0] or 0
    if report_total != store.read_staged(totals).agg(F.sum("n_counted")).first()[0]:
        raise ReportError("CONTROL_TOTALS_DIFFER")
    store.commit(staged_tx, report, totals, quarantine)
    store.announce()


def consolidate(tables: Tables, parsed_lines: DataFrame) -> DataFrame:
    """Merge the feeds into one row per transaction, tagged with its source `feed`.

    The change log takes precedence over files, and files over the central table.
    """
    file_feed = get_latest_versions(parsed_lines).selectExpr(
        "tx_id", *_VALUES, "'files' AS feed", "'U' AS op", "1 AS change_id"
    )
    change_feed = get_latest_changes(
        tables.read("proc_tx_changes"), "tx_id", _VALUES
    ).selectExpr(
        "tx_id",
        *_VALUES,
        "'changes' AS feed",
        "IF(deleted, 'D', 'U') AS op",
        "2 AS change_id"
    )
    central_feed = tables.read("proc_tx", "tx_id", *_VALUES).withColumn(
        "feed", lit("central")
    )
    return apply_changes(central_feed, file_feed.unionByName(change_feed), "tx_id")


def control_totals(consolidated: DataFrame, tables: Tables) -> DataFrame:
    """Count the transactions the report should include and exclude per feed, checking each row."""
    tx_months = consolidated.select(
        "feed", "proc_id", month_index("IF(active, ts, NULL)").alias("month")
    )
    n_counted = when(exclusion_reason().isNull(), col("n")).otherwise(0)
    return (
        build_visibility_lookup(tables)
        .tally(tx_months, "left")
        .groupBy("feed")
        .agg(
            F.sum(n_counted).alias("n_counted"),
            F.sum(col("n") - n_counted).alias("n_left_out"),
        )
    )


def read_release(spark: SparkSession, root: str) -> DataFrame:
    """Read the current release's report in display order."""
    return Store(spark, root).read(RELEASED_REPORT).orderBy(*REPORT_ORDER)
