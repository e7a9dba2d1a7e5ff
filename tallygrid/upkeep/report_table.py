"""The materialized full-history status report and the counts it is derived from."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, explode, lit, struct

from tallygrid.errors import ReportError
from tallygrid.functions.cells import COUNT_COLUMNS, sum_sql
from tallygrid.functions.months import EMPTY_MONTH_SPAN, MonthSpan
from tallygrid.operators.catalog import DISPLAY_KEY, shown_procs
from tallygrid.operators.changes import apply_changes
from tallygrid.operators.counts import count_by_year
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.report import (
    REPORT_KEY,
    REPORT_SCHEMA,
    REPORT_VALUES,
    report_rows,
    require_history,
)
from tallygrid.operators.skew import Lookup
from tallygrid.sources.store import StagedWrite, Store, StoredTable
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
)
from tallygrid.upkeep.layers import LayeredTable
from tallygrid.upkeep.ledger import MOVES, stage_moves, stage_initial_ledger

REPORT = LayeredTable.of_latest(
    "report", REPORT_SCHEMA, "year", REPORT_KEY, REPORT_VALUES
)
YEAR_COUNTS = LayeredTable(
    "year_counts",
    "proc_id bigint, year int, "
    + ", ".join(f"{column} bigint" for column in COUNT_COLUMNS),
    "year",
    keys=["proc_id", "year"],
    combine={column: f"sum({column})" for column in COUNT_COLUMNS},
    keep=f"{sum_sql()} > 0",
)
SHOWN = StoredTable(
    "shown_procs",
    "proc_id bigint, block_order int, block_name string, proc_order int, proc_name string, "
    "live_from int",
)

# Monthly active transaction counts by year, kept in commit metadata to derive the history span.
MonthTotals = dict[str, list[int]]


def publish_report(tables: Tables, root: str) -> None:
    """Write the full report for `tables`, plus the state `refresh_report` needs to update it."""
    store = Store(tables.spark, root)
    ledger = stage_initial_ledger(
        store, tables.read("proc_tx", "tx_id", "proc_id", "ts", "active")
    )
    counts = checkpoint(_roll_up_by_year(store.read_staged(ledger), "1L"))
    totals = _add_to_totals({}, counts)
    grid = require_history(
        StatusGrid(_catalog_entries(shown_procs(tables)), counts, _history_span(totals))
    )
    outputs = [
        (REPORT, report_rows(grid.years)),
        (YEAR_COUNTS, counts),
        (SHOWN, grid.catalog),
    ]
    writes = run_concurrently(
        tables.spark, [partial(store.stage, *output) for output in outputs]
    )
    store.commit(ledger, StagedWrite(MOVES, {}, None), *writes, month_totals=totals)


def refresh_report(tables: Tables, root: str) -> None:
    """Apply both change logs to the published report without rescanning the transactions.

    `proc_tx_changes` may be any subset of its log; `procs` and `proc_changes` must together cover
    the full catalog. Refreshing again with the same logs commits nothing.

    Raises:
        ReportError: the changes leave no active transactions. The published report is unchanged.
    """
    store = Store(tables.spark, root)
    compact_report(store)
    procs = apply_changes(tables.read("procs"), tables.read("proc_changes"), "proc_id")
    catalog = _catalog_entries(shown_procs(tables.replacing(procs=procs)))
    entry_counts = (
        catalog.unionByName(store.read(SHOWN)).groupBy(*catalog.columns).count()
    )
    catalog_diff, metrics = checkpoint_with_metrics(
        entry_counts.filter("count = 1"), entries=count("*")
    )

    writes = [store.stage(SHOWN, catalog)] if metrics["entries"] else []
    deltas = store.read(YEAR_COUNTS, [])
    if staged := stage_moves(store, tables.read("proc_tx_changes")):
        writes.append(staged[0])
        deltas = _roll_up_by_year(staged[1], "delta")
    if writes:
        counts, report = stage_update(store, deltas, catalog, catalog_diff)
        if not _history_span(counts.notes["month_totals"]):
            raise ReportError("NO_ACTIVE_TRANSACTIONS")
        store.commit(*writes, counts, report)


def compact_report(store: Store) -> None:
    """Compact the layers of the report and its counts, if due."""
    for table in (YEAR_COUNTS, REPORT):
        table.compact_if_due(store)


def stage_update(
    store: Store,
    deltas: DataFrame,
    catalog: DataFrame,
    catalog_diff: DataFrame | None = None,
) -> list[StagedWrite]:
    """Stage `deltas` (`count_by_year` rows, possibly negative) and the recomputed report rows.

    Rows are recomputed for the procedures and years in `deltas`, the display keys in
    `catalog_diff`, and the years that gain or lose months. Rows that no longer exist are deleted.
    """
    staged_counts = YEAR_COUNTS.stage_layer(store, deltas)
    deltas = store.read_staged(staged_counts)
    old_totals = store.progress.get("month_totals", {})
    totals = _add_to_totals(old_totals, deltas)
    span = _history_span(totals)

    catalog = _catalog_entries(catalog).withColumn("key", struct(*DISPLAY_KEY))
    stale_keys = Lookup.of(
        _find_stale_years(
            catalog, deltas, catalog_diff, _history_span(old_totals), span
        ),
        "key",
    )
    stale_procs = Lookup.of(
        stale_keys.join(catalog, "inner", spread_by=["proc_id"]), "proc_id"
    )
    current_counts = YEAR_COUNTS.combined(
        YEAR_COUNTS.read(store, among=stale_procs).unionByName(deltas)
    )
    years = StatusGrid(stale_procs.rows, current_counts, span).years
    rows = report_rows(years.filter("array_contains(stale_years, year)"))
    if catalog_diff is not None:
        keys_in_use = stale_procs.rows.selectExpr("key", "true AS in_use").distinct()
        tombstones = (
            stale_keys.rows.join(keys_in_use, "key", "left")
            .selectExpr("key.*", "in_use", "explode(stale_years) AS year")
            .filter(
                f"in_use IS NULL OR year < {span.years.start} OR year >= {span.years.stop}"
            )
        )
        rows = rows.unionByName(tombstones.drop("in_use"), allowMissingColumns=True)
    return [
        replace(staged_counts, notes={"month_totals": totals}),
        REPORT.stage_layer(store, rows),
    ]


def backfill_report(
    tables: Tables, root: str, max_years: int | None = None
) -> list[int]:
    """Backfill the pending years, earliest first, and return those that remain.

    The first run stores the counts and history span, so the transactions are read only once across
    restarts and all years reflect the same snapshot. Each year is committed separately.
    `max_years` limits the years per run so that it fits into a maintenance window.
    """
    store = Store(tables.spark, root)
    if "span" not in store.progress:
        grid = require_history(StatusGrid.of(tables))
        counts = store.stage(YEAR_COUNTS, grid.counts)
        store.commit(counts, span=asdict(grid.span), finished_years=[])

    span, finished_years = (
        MonthSpan(**store.progress["span"]),
        store.progress["finished_years"],
    )
    pending_years = [year for year in span.years if year not in finished_years]
    catalog = shown_procs(tables)
    writes = {}
    for year in pending_years[:max_years]:
        grid = StatusGrid(
            catalog, store.read(YEAR_COUNTS, [str(year)]), span.within(year)
        )
        writes[year] = partial(
            store.stage_part, REPORT, report_rows(grid.years), str(year)
        )
    for year, staged in zip(
        writes, run_concurrently(tables.spark, writes.values()), strict=True
    ):
        finished_years = [*finished_years, year]
        store.commit(staged, finished_years=finished_years)
    return pending_years[len(writes) :]


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored report, unsorted."""
    return REPORT.read(Store(spark, root))


def _catalog_entries(catalog: DataFrame) -> DataFrame:
    """Select the catalog columns used by the report."""
    return catalog.select("proc_id", *DISPLAY_KEY, "live_from")


def _roll_up_by_year(monthly: DataFrame, weight: str) -> DataFrame:
    return count_by_year(monthly.withColumnRenamed("month_start", "day"), weight=weight)


def _add_to_totals(totals: MonthTotals, counts: DataFrame) -> MonthTotals:
    """Return `totals` plus the `count_by_year` rows. Collects one row per year to the driver."""
    return totals | {
        str(year): [
            total + delta
            for total, delta in zip(totals.get(str(year), [0] * 12), months)
        ]
        for year, *months in counts.groupBy("year").sum(*COUNT_COLUMNS).collect()
    }


def _history_span(totals: MonthTotals) -> MonthSpan:
    active_months = [
        int(year) * 12 + m
        for year, months in totals.items()
        for m in range(12)
        if months[m]
    ]
    return (
        MonthSpan(min(active_months), max(active_months))
        if active_months
        else EMPTY_MONTH_SPAN
    )


def _find_stale_years(
    catalog: DataFrame,
    deltas: DataFrame,
    catalog_diff: DataFrame | None,
    old_span: MonthSpan,
    new_span: MonthSpan,
) -> DataFrame:
    """Return each display `key` whose rows may have changed, with its `stale_years`."""
    combined_span = old_span.covering(new_span)
    stale = catalog.join(deltas, "proc_id").select("key", "year")
    if changed_years := [
        year
        for year in combined_span.years
        if old_span.within(year) != new_span.within(year)
    ]:
        stale = stale.union(catalog.select("key", explode(lit(changed_years))))
    if catalog_diff is not None:
        stale = stale.union(
            catalog_diff.select(
                struct(*DISPLAY_KEY), explode(combined_span.year_array())
            )
        )
    return stale.groupBy("key").agg(collect_set("year").alias("stale_years"))
