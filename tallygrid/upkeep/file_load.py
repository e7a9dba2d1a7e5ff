"""Ingestion of the offices' text files into a typed table, with a quarantine for invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrid.operators.tx_files import get_latest_versions, get_rejected_lines
from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.tx_lines import parse_lines
from tallygrid.sources.workspace import checkpoint, run_concurrently
from tallygrid.upkeep.writes import stage_upsert

LOADED = StoredTable(
    "transactions",
    "tx_id bigint, proc_id bigint, ts timestamp_ntz, active boolean, "
    "file_name string, line_no bigint",
    "coalesce(string(year(ts)), 'undated')",
)
QUARANTINE = StoredTable(
    "quarantine", "file_name string, line_no bigint, reason string, raw_line string"
)


def load_lines(lines: DataFrame, root: str) -> None:
    """Upsert file lines into the transaction and quarantine tables under `root`.

    A transaction is only replaced by a line with a greater `(file_name, line_no)`, so files can be
    loaded in any order, in any number of batches, and more than once. Header lines are dropped.
    """
    store = Store(lines.sparkSession, root)
    parsed = parse_and_checkpoint(lines)
    rejected = get_rejected_lines(parsed)
    is_newer = "(new.file_name, new.line_no) > (old.file_name, old.line_no)"
    writes = [
        lambda: stage_upsert(
            store, LOADED, get_latest_versions(parsed), ["tx_id"], is_newer
        ),
        lambda: stage_upsert(
            store, QUARANTINE, rejected, ["file_name", "line_no"], "false"
        ),
    ]
    store.commit(*run_concurrently(store.spark, writes))


def parse_and_checkpoint(lines: DataFrame) -> DataFrame:
    """Parse `lines` and checkpoint the result, keeping the raw text only for invalid lines."""
    invalid_text = expr("IF(defect IS NULL, NULL, raw_line)")
    return checkpoint(parse_lines(lines).withColumn("raw_line", invalid_text))


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Read the typed transactions, each with its source file and line number."""
    return Store(spark, root).read(LOADED)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected lines, each with its file, line number and rejection reason."""
    return Store(spark, root).read(QUARANTINE)
