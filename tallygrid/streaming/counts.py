"""Monthly counts per procedure, computed from a stream of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.operators.counts import count_by_month
from tallygrid.sources.store import StagedWrite, Store
from tallygrid.streaming.batches import idempotent_batch_writer
from tallygrid.upkeep.layers import LayeredTable

LIVE_COUNTS = LayeredTable(
    "counts",
    "proc_id bigint, month_start date, n bigint, last_recorded_at timestamp_ntz",
    "year(month_start)",
    keys=["proc_id", "month_start"],
    combine={"n": "sum(n)", "last_recorded_at": "max(last_recorded_at)"},
)


def maintain_counts(tx: DataFrame, root: str) -> DataStreamWriter:
    """Upsert the counts affected by each batch. Late rows count in the month of their `ts`."""

    def stage_batch(store: Store, batch_df: DataFrame) -> list[StagedWrite]:
        LIVE_COUNTS.compact_if_due(store)
        batch_counts = count_by_month(
            batch_df, F.max("recorded_at").alias("last_recorded_at")
        )
        return [LIVE_COUNTS.stage_layer(store, batch_counts)]

    return idempotent_batch_writer(tx, root, stage_batch)


def read_live_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the counts as of the last committed batch."""
    return LIVE_COUNTS.read(Store(spark, root))
