"""Sessionization of a transaction stream into spells (periods of continuous use) per procedure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, expr
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.frames import ROWS_BEFORE_CURRENT
from tallygrid.operators.counts import filter_active_dated
from tallygrid.operators.skew import Lookup
from tallygrid.sources.store import StagedWrite, Store
from tallygrid.sources.workspace import checkpoint_with_metrics
from tallygrid.streaming.batches import idempotent_batch_writer
from tallygrid.upkeep.layers import LayeredTable

# Partitioning by a spell's end year lets a batch prune the spells that ended before it.
SPELLS = LayeredTable.of_latest(
    "spells",
    "proc_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n bigint",
    "year(last_ts)",
    keys=["proc_id", "first_ts"],
    values=["last_ts", "n"],
)

_YEAR_UPPER_BOUND = 300_000


def track_spells(tx: DataFrame, root: str, gap_days: int = 30) -> DataStreamWriter:
    """Update the spells incrementally. A gap longer than `gap_days` * 24 hours ends a spell.

    A late-arriving row may extend a stored spell or merge two, regardless of their age. A batch
    reads only the spells of its own procedures and writes only those that change.
    """

    def process_batch(store: Store, batch: DataFrame) -> list[StagedWrite]:
        SPELLS.compact_if_due(store)
        min_year = expr(f"min(year(date_sub(date(first_ts), {gap_days})))")
        new_intervals, metrics = checkpoint_with_metrics(
            _aggregate_intervals(batch, gap_days), reach=min_year
        )
        if metrics["reach"] is None:
            return []
        procs = Lookup.of(new_intervals.select("proc_id").distinct(), "proc_id")
        stored = SPELLS.read(
            store, range(metrics["reach"], _YEAR_UPPER_BOUND), among=procs
        )
        intervals = stored.selectExpr("*", "true AS stored").union(
            new_intervals.selectExpr("*", "false")
        )
        return [SPELLS.stage_layer(store, _merge_intervals(intervals, gap_days))]

    return idempotent_batch_writer(tx, root, process_batch)


def read_spells(spark: SparkSession, root: str) -> DataFrame:
    """Read the spells as of the last committed batch, including those still open."""
    return SPELLS.read(Store(spark, root))


def _aggregate_intervals(tx: DataFrame, gap_days: int) -> DataFrame:
    """Aggregate transactions into one interval per procedure and tumbling window of `gap_days`.

    A window is too short to contain a gap that ends a spell. Only this aggregation processes
    individual transactions, so high-volume procedures do not cause skew downstream.
    """
    return (
        filter_active_dated(tx)
        .filter("proc_id IS NOT NULL")
        .groupBy("proc_id", expr(f"floor(unix_date(day) / {gap_days}) AS period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n"),
        )
        .drop("period")
    )


def _merge_intervals(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Return the new or updated spells, plus a tombstone for each stored spell they supersede.

    A procedure's intervals are merged when they overlap or are at most `gap_days` apart.
    """
    window = Window.partitionBy("proc_id").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(window.rowsBetween(*ROWS_BEFORE_CURRENT))
    exceeds_gap = col("first_ts") > prev_max_ts + expr(
        f"INTERVAL {24 * gap_days} HOURS"
    )
    return (
        intervals.withColumn("starts_spell", exceeds_gap)
        .withColumn("spell", count_if("starts_spell").over(window))
        .groupBy("proc_id", "spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
            every("stored").alias("unchanged"),
            expr("collect_list(IF(stored, first_ts, NULL)) AS stored_starts"),
        )
        .filter("NOT unchanged")
        .withColumn(
            "start", expr("explode(array_union(stored_starts, array(first_ts)))")
        )
        .selectExpr(
            "proc_id",
            "start AS first_ts",
            "IF(start = first_ts, last_ts, NULL) AS last_ts",
            "IF(start = first_ts, n, NULL) AS n",
        )
    )
