"""Stored Theta sketches of the distinct procedures used per block and month."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.estimates import build_usage_sketches
from tallygrid.sources.store import Store, StoredTable
from tallygrid.sources.tables import Tables

SKETCHES = StoredTable(
    "sketches", "block_id bigint, month_start date, n bigint, sketch binary"
)


def store_sketches(tables: Tables, root: str) -> None:
    """Build the sketches from `tables` and overwrite those under `root`."""
    store = Store(tables.spark, root)
    store.commit(store.stage(SKETCHES, build_usage_sketches(tables)))


def read_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored sketches. Any subset can be merged with `theta_union_agg`."""
    return Store(spark, root).read(SKETCHES)
