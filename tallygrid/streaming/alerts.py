"""Alerts for incoming active transactions that the report would silently exclude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.months import month_index
from tallygrid.operators.catalog import exclusion_reason, build_visibility_lookup
from tallygrid.sources.store import StagedWrite, Store, StoredTable
from tallygrid.sources.tables import Tables
from tallygrid.streaming.batches import idempotent_batch_writer
from tallygrid.upkeep.writes import compact_appends, stage_append

ALERTS = StoredTable(
    "alerts",
    "tx_id bigint, proc_id bigint, ts timestamp_ntz, recorded_at timestamp_ntz, reason string",
)


def raise_alerts(tx: DataFrame, tables: Tables, root: str) -> DataStreamWriter:
    """Append one alert with a `reason` per excluded transaction. `tables` provides the catalog."""
    visibility_lookup = build_visibility_lookup(tables)

    def stage_batch(store: Store, batch_df: DataFrame) -> list[StagedWrite]:
        compact_appends(store, ALERTS)
        alerts = (
            visibility_lookup.join(
                batch_df.filter("active"), "left", spread_by=["tx_id"]
            )
            .withColumn("month", month_index("ts"))
            .select(
                "tx_id",
                "proc_id",
                "ts",
                "recorded_at",
                exclusion_reason().alias("reason"),
            )
        )
        return [stage_append(store, ALERTS, alerts.filter(col("reason").isNotNull()))]

    return idempotent_batch_writer(tx, root, stage_batch)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read all alerts raised so far."""
    return Store(spark, root).read(ALERTS)
