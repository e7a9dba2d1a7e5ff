"""The catalogue of procedures and blocks, and the rules for their visibility in the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from tallygrid.functions.months import month_index
from tallygrid.functions.names import folded, is_selectable
from tallygrid.operators.skew import Lookup
from tallygrid.sources.tables import Tables

DISPLAY_KEY = ["block_order", "block_name", "proc_order", "proc_name"]

# Sentinel `live_from` for procedures without an enablement date: earlier than any month.
_MIN_MONTH_INDEX = -(2**30)


def _live_from() -> Column:
    """Return the index of the enablement month, the first to end on or after `enabled_on`."""
    return coalesce(month_index("enabled_on"), lit(_MIN_MONTH_INDEX))


def shown_procs(tables: Tables) -> DataFrame:
    """Return the active procedures of active blocks; a null flag counts as inactive.

    Columns: `proc_id`, `block_id`, the display key, `enabled_on` and `live_from`, the index of
    the first month that isn't `ST`.
    """
    procs = tables.read("procs").filter("active").drop("active")
    blocks = tables.read("proc_blocks").filter("active").drop("active")
    return procs.join(blocks, "block_id").withColumn("live_from", _live_from())


def canonicalise_display_keys(catalog: DataFrame) -> DataFrame:
    """Map display keys differing only in case or trailing spaces to the names that sort first."""
    name_columns = ["block_name", "proc_name"]
    normalised_key = struct(
        "block_order",
        "proc_order",
        *(folded(name).alias(name) for name in name_columns),
    )
    keyed = catalog.withColumn("loose_key", normalised_key)
    canonical_names = keyed.groupBy("loose_key").agg(
        struct(*(F.min(name).alias(name) for name in name_columns)).alias("least"),
        count("*").alias("n_procs"),
    )
    return (
        Lookup.of(canonical_names.filter("n_procs > 1"), "loose_key")
        .join(keyed, "left", spread_by=["proc_id"])
        .withColumns({name: coalesce(f"least.{name}", name) for name in name_columns})
        .select(*catalog.columns)
    )


def build_shown_procs_lookup(tables: Tables, *columns: str) -> Lookup:
    """Build a lookup of the given `shown_procs` columns, for joining with transactions."""
    return Lookup.of(shown_procs(tables).select("proc_id", *columns), "proc_id")


def classify_proc_visibility(tables: Tables) -> DataFrame:
    """Return every procedure with `block_name`, `live_from` and its visibility (`verdict`)."""
    return with_visibility_status(tables.read("procs"), tables)


def with_visibility_status(procs: DataFrame, tables: Tables) -> DataFrame:
    """Add the `classify_proc_visibility` columns to any procedure rows, such as versions."""
    blocks = tables.read("proc_blocks").selectExpr(
        "block_id", "block_name", "active IS TRUE AS block_active"
    )
    visibility = expr("""
        CASE WHEN active IS NOT TRUE THEN 'INACTIVE_PROC'
             WHEN block_active IS NULL THEN 'UNKNOWN_BLOCK'
             WHEN NOT block_active THEN 'INACTIVE_BLOCK'
             ELSE 'SHOWN'
        END""")
    joined = procs.join(blocks, "block_id", "left")
    return joined.withColumns({"verdict": visibility, "live_from": _live_from()})


def build_visibility_lookup(tables: Tables) -> Lookup:
    """Build a lookup of the procedure columns that `exclusion_reason` requires."""
    return Lookup.of(
        classify_proc_visibility(tables).select("proc_id", "verdict", "live_from"),
        "proc_id",
    )


def exclusion_reason() -> Column:
    """Return the reason the report excludes an active transaction, or null if it is counted.

    Expects rows with the transaction's `month` index, left-joined with `build_visibility_lookup`.
    """
    return expr("""
        CASE WHEN month IS NULL THEN 'NO_TS'
             WHEN verdict IS NULL THEN 'UNKNOWN_PROC'
             WHEN verdict != 'SHOWN' THEN verdict
             WHEN month < live_from THEN 'BEFORE_ENABLEMENT'
        END""")


def audit_visibility(tables: Tables) -> DataFrame:
    """Return each procedure's visibility and whether its names can be used in a selection list."""
    return classify_proc_visibility(tables).select(
        "proc_id",
        "block_id",
        "block_name",
        "proc_name",
        "verdict",
        is_selectable("proc_name").alias("proc_selectable"),
        is_selectable("block_name").alias("block_selectable"),
    )
