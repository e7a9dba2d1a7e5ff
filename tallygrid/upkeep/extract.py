"""Incremental extraction of source transactions, using a watermark on `recorded_at`."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrid.functions.months import timestamp_ntz_literal
from tallygrid.sources.store import StagedWrite, Store, StoredTable
from tallygrid.sources.tables import ddl

EXTRACT = StoredTable("extract", f"{ddl('proc_tx')}, run_no int", "run_no")


@dataclass(frozen=True)
class StagedRun:
    """An uncommitted run. `finish` makes its rows visible and saves its watermark (`position`)."""

    store: Store
    rows: StagedWrite
    run_no: int
    position: datetime
    reached_by: int

    def finish(self) -> None:
        progress = {
            "position": self.position.isoformat(),
            "reached_by": self.reached_by,
        }
        self.store.commit(self.rows, run_no=self.run_no, **progress)


def stage_run(
    tx: DataFrame, root: str, cutoff: datetime | None = None
) -> StagedRun | None:
    """Stage the rows recorded from the stored watermark (inclusive) to `cutoff` (exclusive).

    Without a cutoff, all available rows are extracted and their latest `recorded_at` becomes the
    watermark. More rows may still arrive with that timestamp, so the next run rereads it and
    excludes transactions already extracted. Returns None if there is no new range to extract.
    """
    store = Store(tx.sparkSession, root)
    run_no = store.progress.get("run_no", 0) + 1
    watermark = None
    if "position" in store.progress:
        watermark = datetime.fromisoformat(store.progress["position"])
        at_watermark = col("recorded_at") == timestamp_ntz_literal(watermark)
        runs = [str(run) for run in range(store.progress["reached_by"], run_no)]
        missed_tx = tx.filter(at_watermark).join(
            store.read(EXTRACT, runs).filter(at_watermark), "tx_id", "left_anti"
        )
        tx = tx.filter(
            col("recorded_at") > timestamp_ntz_literal(watermark)
        ).unionByName(missed_tx)

    if cutoff is None:
        [(new_watermark,)] = tx.agg(F.max("recorded_at")).collect()
        if new_watermark is None:
            return None
        rows = tx.filter(col("recorded_at") <= timestamp_ntz_literal(new_watermark))
    elif watermark and cutoff <= watermark:
        return None
    else:
        new_watermark = cutoff
        rows = tx.filter(col("recorded_at") < timestamp_ntz_literal(cutoff))

    staged = store.stage_part(
        EXTRACT, rows.withColumn("run_no", lit(run_no)), str(run_no)
    )
    watermark_run_no = (
        store.progress["reached_by"] if new_watermark == watermark else run_no
    )
    return StagedRun(store, staged, run_no, new_watermark, watermark_run_no)


def extract(tx: DataFrame, root: str, cutoff: datetime | None = None) -> None:
    """Append the next run. Rows and watermark commit atomically, so retries add no duplicates."""
    run = stage_run(tx, root, cutoff)
    if run:
        run.finish()


def read_extract(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows of all committed runs, with their `run_no`."""
    return Store(spark, root).read(EXTRACT)
