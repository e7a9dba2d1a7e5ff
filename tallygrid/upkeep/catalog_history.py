"""Stored procedure version history (SCD Type 2) and the current procedure catalog."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.changes import proc_versions
from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.tables import ddl

CATALOG = StoredTable("procs", ddl("procs"))
VERSIONS = StoredTable(
    "proc_versions",
    "proc_id bigint, version int, change_id bigint, block_id bigint, proc_order int, "
    "proc_name string, active boolean, enabled_on date, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean",
)


def store_versions(procs: DataFrame, changes: DataFrame, root: str) -> None:
    """Build both tables from the initial catalog and its full change log, and commit atomically."""
    store = Store(procs.sparkSession, root)
    versions = store.stage(VERSIONS, proc_versions(procs, changes))
    current = store.read_staged(versions).filter("is_current").select(*procs.columns)
    store.commit(versions, store.stage(CATALOG, current))


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Read all versions of all procedures."""
    return Store(spark, root).read(VERSIONS)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Read the current procedures, with the change log applied."""
    return Store(spark, root).read(CATALOG)
