"""The grid used by all reports, with one cell per shown procedure and month in a range.

A cell is `ST` before its procedure's month of enablement and *live* from then on. A transaction
is *counted* if it is active and falls into a live cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrid.functions.cells import (
    COUNT_ARRAY,
    COUNT_COLUMNS,
    MONTHS,
    NOT_YET_ENABLED,
)
from tallygrid.functions.months import DateRange, MonthSpan
from tallygrid.operators.catalog import shown_procs
from tallygrid.operators.counts import (
    checkpoint_with_span,
    count_by_year,
    filter_active_dated,
    used_month_bounds,
)
from tallygrid.sources.tables import Tables


def build_year_rows(
    catalog: DataFrame, counts: DataFrame, join_keys: Sequence[str] = ("proc_id",)
) -> DataFrame:
    """Build one year row (see `functions.cells`) per catalogue entry and year in its range.

    Each entry is exploded into years from its month indexes `range_first` and `range_last`. This
    gives a dense grid without a cross join, twelve times smaller than one with a row per month.
    Entries are rebalanced first because the explode multiplies the row count.
    """
    rebalanced = catalog.filter("range_first <= range_last").hint("rebalance")
    dense = rebalanced.selectExpr(
        "*",
        "explode(sequence(int(range_first div 12), int(range_last div 12))) AS year",
    )
    joined = dense.join(counts, [*join_keys, "year"], "left").selectExpr(
        "*",
        "range_first - year * 12 + 1 AS first_in_range",
        "range_last - year * 12 + 1 AS last_in_range",
        "greatest(live_from, range_first) - year * 12 + 1 AS first_live",
    )
    return _zero_fill_counts(joined)


def build_sparse_year_rows(tables: Tables) -> DataFrame:
    """Return live counts `n1`..`n12` per shown procedure, only for years with transactions.

    A lazy, sparse alternative to `StatusGrid` for jobs that don't need the history span.
    """
    return _join_live_counts(
        shown_procs(tables), count_by_year(filter_active_dated(tables.activity))
    )


def unpivot_nonzero_counts(year_rows: DataFrame) -> DataFrame:
    """Unpivot `n1`..`n12` into one row per `month` index whose count `n` is above 0."""
    month_rows = year_rows.selectExpr(
        "*", f"posexplode({COUNT_ARRAY}) AS (offset, n)"
    ).filter("n > 0")
    return month_rows.selectExpr(
        "proc_id", "block_id", "live_from", "year * 12 + offset AS month", "n"
    )


def _join_live_counts(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    joined = catalog.join(counts, "proc_id")
    return _zero_fill_counts(
        joined.selectExpr("*", "live_from - year * 12 + 1 AS first_live")
    )


def _zero_fill_counts(year_rows: DataFrame) -> DataFrame:
    """Set the count to 0 for months before enablement and months without transactions."""
    live_count_exprs = (
        f"IF({m} >= first_live, coalesce(n{m}, 0L), 0L) AS n{m}" for m in MONTHS
    )
    return year_rows.selectExpr(
        f"* EXCEPT ({', '.join(COUNT_COLUMNS)})", *live_count_exprs
    )


@dataclass(frozen=True)
class StatusGrid:
    """Procedures (`shown_procs`), their counts (`count_by_year`) and the month span to report.

    Build a full-history grid once and reuse it across analyses to avoid rescanning the
    transactions.
    """

    catalog: DataFrame
    counts: DataFrame
    span: MonthSpan

    @classmethod
    def of(cls, tables: Tables, date_range: DateRange | None = None) -> StatusGrid:
        """Build the grid for all shown procedures, over the full history by default."""
        return cls.counting(
            filter_active_dated(tables.activity), shown_procs(tables), date_range
        )

    @classmethod
    def counting(
        cls,
        tx: DataFrame,
        catalog: DataFrame,
        date_range: DateRange | None = None,
        weight: str = "1L",
    ) -> StatusGrid:
        """Build the grid for `catalog` from the output of `filter_active_dated`.

        Covers the full history if `date_range` is omitted.
        """
        if date_range is None:
            counts = count_by_year(tx, weight=weight)
            return cls(catalog, *checkpoint_with_span(counts, *used_month_bounds()))
        return cls(
            catalog,
            count_by_year(tx.filter(date_range.holds("ts")), weight=weight),
            date_range.span,
        )

    @property
    def years(self) -> DataFrame:
        """The dense grid: one year row per procedure and year."""
        catalog_with_range = self.catalog.selectExpr(
            "*", f"{self.span.first} AS range_first", f"{self.span.last} AS range_last"
        )
        return build_year_rows(catalog_with_range, self.counts)

    @property
    def used(self) -> DataFrame:
        """The sparse grid: one row per procedure and live month with a nonzero count."""
        return unpivot_nonzero_counts(_join_live_counts(self.catalog, self.counts))

    @property
    def cells(self) -> DataFrame:
        """The dense grid in long form, each cell as text (`cell`) and as a number (`cell_num`)."""
        month_rows = self.years.selectExpr(
            "*", f"posexplode({COUNT_ARRAY}) AS (offset, n)"
        )
        return month_rows.filter(
            "offset + 1 BETWEEN first_in_range AND last_in_range"
        ).selectExpr(
            "proc_id",
            "block_id",
            "make_date(year, offset + 1, 1) AS month_start",
            "last_day(make_date(year, offset + 1, 1)) AS month_end",
            f"IF(offset + 1 < first_live, '{NOT_YET_ENABLED}', string(n)) AS cell",
            "n AS cell_num",
        )
