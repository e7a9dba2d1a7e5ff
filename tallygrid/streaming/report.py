"""Incremental maintenance of the full-history status report from a transaction stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.operators.catalog import shown_procs
from tallygrid.operators.counts import count_by_year, filter_active_dated
from tallygrid.sources.store import StagedWrite, Store
from tallygrid.sources.tables import Tables
from tallygrid.streaming.batches import idempotent_batch_writer
from tallygrid.upkeep.report_table import compact_report, stage_update


def maintain_report(tx: DataFrame, tables: Tables, root: str) -> DataStreamWriter:
    """Update the table read by `upkeep.report_table.read_report` on each micro-batch.

    A batch writes only the rows for its own procedures and years. If it extends the history, all
    procedures also get new rows for the years that gain months. `tables` supplies the catalog.
    """
    catalog = shown_procs(tables)

    def process_batch(store: Store, batch: DataFrame) -> list[StagedWrite]:
        compact_report(store)
        return stage_update(store, count_by_year(filter_active_dated(batch)), catalog)

    return idempotent_batch_writer(tx, root, process_batch)
