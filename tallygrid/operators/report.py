"""The status report: one row per procedure and year, with twelve month cells and a total."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallygrid.errors import ReportError
from tallygrid.functions.cells import CELL_COLUMNS, merged_cells_sql, merged_counts_sql
from tallygrid.functions.months import DateRange
from tallygrid.functions.names import NameList, is_listed, parse_names
from tallygrid.operators.catalog import (
    DISPLAY_KEY,
    shown_procs,
    canonicalise_display_keys,
)
from tallygrid.operators.counts import (
    filter_active_dated,
    combine_summary_with_partial_months,
    nullify_unselected_proc_ids,
)
from tallygrid.operators.grid import StatusGrid
from tallygrid.sources.tables import Tables

REPORT_KEY = [*DISPLAY_KEY, "year"]
REPORT_VALUES = [*CELL_COLUMNS, "total"]
REPORT_SCHEMA = (
    "block_order int, block_name string, proc_order int, proc_name string, year int, "
    + "".join(f"{column} string, " for column in CELL_COLUMNS)
    + "total bigint"
)

# Names are the final tie-breakers: they give a total order and let the sort split tied rows
# across partitions.
REPORT_ORDER = ["block_order", "proc_order", "year", "block_name", "proc_name"]


def status_report(
    tables: Tables,
    start: date | str | None = None,
    end: date | str | None = None,
    block_list: NameList = None,
    proc_list: NameList = None,
    *,
    ignore_case: bool = False,
    monthly_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each active procedure's transaction counts by year and month, in display order.

    A month cell is null outside the range, `ST` if the month ended before the procedure was
    enabled, and otherwise the number of active transactions, `0` if there were none.

    Args:
        start, end: inclusive date range. Omit both for the full history: the months from the
            earliest to the latest active transaction, regardless of procedure.
        block_list, proc_list: names to include, as `a|b|c` or as a sequence. Both must match.
        ignore_case: match and group names regardless of case and trailing spaces.
        monthly_counts: optional up-to-date, precomputed counts `n` per `proc_id` and `month_start`.
            If provided, transactions are read only for months that the range partially covers.

    Raises:
        ReportError: the dates are invalid (checked before any table is read), or the full history
            is requested and there are no active transactions.
    """
    date_range = DateRange.requested(start, end)
    names_by_column = {
        "block_name": parse_names(block_list),
        "proc_name": parse_names(proc_list),
    }
    filters = {
        column: names for column, names in names_by_column.items() if names is not None
    }

    catalog = shown_procs(tables)
    for column, names in filters.items():
        catalog = catalog.filter(is_listed(column, names, ignore_case))

    tx, weight = tables.activity, "1L"
    if monthly_counts is not None:
        tx = combine_summary_with_partial_months(monthly_counts, tx, date_range)
        weight = "n"
    if filters:
        tx = nullify_unselected_proc_ids(tx, catalog)
    if ignore_case:
        catalog = canonicalise_display_keys(catalog)
    grid = require_history(
        StatusGrid.counting(filter_active_dated(tx), catalog, date_range, weight)
    )
    return report_rows(grid.years, in_order=True)


def require_history(grid: StatusGrid) -> StatusGrid:
    """Return `grid`, or raise if its span is empty, as an empty report would hide missing data."""
    if not grid.span:
        raise ReportError("NO_ACTIVE_TRANSACTIONS")
    return grid


def report_rows(
    years: DataFrame, per: Sequence[str] = (), *, in_order: bool = False
) -> DataFrame:
    """Aggregate year rows into report rows, with one report for each value of the `per` columns.

    Readers identify procedures only by display key, so procedures with the same key are merged:
    each month shows the lexicographic maximum (`ST` > `2` > `10`), and totals are summed.
    Cells remain numeric until after the last shuffle.
    """
    merged = years.groupBy(*per, *REPORT_KEY).agg(*map(expr, merged_counts_sql()))
    if in_order:
        merged = merged.orderBy(*per, *REPORT_ORDER)
    return merged.selectExpr(*per, *REPORT_KEY, *merged_cells_sql(), "total")
