"""Pre-aggregated monthly counts of a growing transaction table, and reports served from them.

The counts cover the rows recorded before a stored watermark. A report adds the rows recorded since,
so it is exact no matter how stale the counts are.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrid.functions.months import DateRange, timestamp_ntz_literal
from tallygrid.functions.names import NameList
from tallygrid.operators.counts import count_by_month
from tallygrid.operators.report import status_report
from tallygrid.sources.store import Store
from tallygrid.sources.tables import Tables
from tallygrid.upkeep.counts_table import COUNTS


def update_summary(tx: DataFrame, root: str, since: date = date.min) -> None:
    """Add newly recorded rows to the counts. The first call fixes the start date, `since`.

    Rows with the latest `recorded_at` are deferred, as more may still arrive with that timestamp.
    """
    store = Store(tx.sparkSession, root)
    since = date.fromisoformat(store.progress.get("since", since.isoformat()))
    new_tx = tx.filter(col("ts") >= timestamp_ntz_literal(since)).filter(
        ~_is_summarized(store)
    )
    [(new_watermark,)] = new_tx.agg(F.max("recorded_at")).collect()
    if new_watermark is None or new_watermark.isoformat() == store.progress.get(
        "position"
    ):
        return
    COUNTS.compact_if_due(store)
    counts = count_by_month(
        new_tx.filter(col("recorded_at") < timestamp_ntz_literal(new_watermark))
    )
    staged = (
        COUNTS.stage_layer(store, counts)
        if store.version
        else store.stage(COUNTS, counts)
    )
    store.commit(staged, since=since.isoformat(), position=new_watermark.isoformat())


def serve_report(
    tables: Tables,
    root: str,
    start: date | str | None = None,
    end: date | str | None = None,
    block_list: NameList = None,
    proc_list: NameList = None,
) -> DataFrame:
    """Compute `status_report` from the stored counts for the requested years. Read-only.

    Transactions are read only for partially covered months and for rows not yet summarized.
    """
    dates = DateRange.requested(start, end)
    store = Store(tables.spark, root)
    unsummarized = tables.read("proc_tx").filter(~_is_summarized(store))
    if dates and dates.whole_months:
        unsummarized = unsummarized.filter(dates.whole_months.holds("ts"))
    counts = COUNTS.read(store, dates and dates.span.years).unionByName(
        count_by_month(unsummarized)
    )
    return status_report(
        tables, start, end, block_list, proc_list, monthly_counts=counts
    )


def _is_summarized(store: Store) -> Column:
    """Return a predicate matching the transactions already covered by the stored counts."""
    if not store.version:
        return lit(False)
    since, watermark = (
        datetime.fromisoformat(store.progress[key]) for key in ("since", "position")
    )
    return (col("ts") >= timestamp_ntz_literal(since)) & (
        col("recorded_at") < timestamp_ntz_literal(watermark)
    )
