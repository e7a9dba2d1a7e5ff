"""Month-end close totals per block, with late transactions recorded separately as adjustments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.months import month_index
from tallygrid.operators.catalog import build_shown_procs_lookup
from tallygrid.operators.counts import filter_active_dated
from tallygrid.sources.store import DEFAULT_PARTITION, StagedWrite, Store, StoredTable
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import run_concurrently
from tallygrid.streaming.batches import idempotent_batch_writer
from tallygrid.upkeep.writes import compact_appends, stage_append, stage_totals

MONTH_CLOSE_TOTALS = StoredTable(
    "figures",
    "block_id bigint, month_start date, n_on_time bigint, n_late bigint, "
    "last_late_at timestamp_ntz",
)
ADJUSTMENTS = StoredTable(
    "adjustments",
    "tx_id bigint, proc_id bigint, block_id bigint, month_start date, ts timestamp_ntz, "
    "recorded_at timestamp_ntz",
)


def close_months(
    tx: DataFrame, tables: Tables, root: str, grace_days: int = 5
) -> DataStreamWriter:
    """Classify each counted transaction as on time, or as late if recorded after its month closed.

    A month closes `grace_days` full days after it ends. Lateness is based on the row's
    `recorded_at`, never on processing time. `tables` supplies the catalog.
    """
    catalog = build_shown_procs_lookup(tables, "block_id", "live_from")

    def process_batch(store: Store, batch: DataFrame) -> list[StagedWrite]:
        compact_appends(store, ADJUSTMENTS)
        classified = (
            catalog.join(filter_active_dated(batch), "inner", spread_by=["tx_id"])
            .filter(month_index("day") >= col("live_from"))
            .selectExpr(
                "* EXCEPT (active, day, live_from)",
                "trunc(day, 'month') AS month_start",
                f"date(recorded_at) > date_add(last_day(day), {grace_days}) AS late",
            )
        )
        batch_totals = classified.groupBy("block_id", "month_start").agg(
            expr("count_if(NOT late) AS n_on_time"),
            expr("count_if(late) AS n_late"),
            expr("max(IF(late, recorded_at, NULL)) AS last_late_at"),
        )
        aggregations = {"n_on_time": "sum", "n_late": "sum", "last_late_at": "max"}
        writes = [
            lambda: stage_append(
                store, ADJUSTMENTS, classified.filter("late").drop("late")
            ),
            lambda: stage_totals(
                store,
                MONTH_CLOSE_TOTALS,
                batch_totals,
                [DEFAULT_PARTITION],
                aggregations,
            ),
        ]
        return list(run_concurrently(store.spark, writes))

    return idempotent_batch_writer(tx, root, process_batch)


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """Read the on-time and late counts per block and month."""
    return Store(spark, root).read(MONTH_CLOSE_TOTALS)


def read_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Read the adjustments, one row per late transaction."""
    return Store(spark, root).read(ADJUSTMENTS)
