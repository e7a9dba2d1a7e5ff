"""Jobs that replay an input table through a streaming query and return its output table.

Rerunning a job with the same `out_dir` resumes from its last completed batch.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import new_scratch_path
from tallygrid.streaming.alerts import raise_alerts, read_alerts
from tallygrid.streaming.batches import run_available_now, replay_table
from tallygrid.streaming.corrections import maintain_corrections, read_corrections
from tallygrid.streaming.counts import maintain_counts, read_live_counts
from tallygrid.streaming.month_close import close_months, read_figures
from tallygrid.streaming.report import maintain_report
from tallygrid.streaming.spells import read_spells, track_spells
from tallygrid.upkeep.report_table import read_report


def _replay(
    spark: SparkSession, data_dir: str, root: str, table: str = "proc_tx"
) -> DataFrame:
    return replay_table(spark, data_dir, table, scratch=f"{root}/_input")


def stream_status_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the full-history status report from a stream of transactions."""
    root = out_dir or new_scratch_path(spark, "live-report")
    run_available_now(
        maintain_report(
            _replay(spark, data_dir, root), Tables.in_folder(spark, data_dir), root
        )
    )
    return read_report(spark, root)


def stream_monthly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts per procedure and month, counting late rows in their event-time month."""
    root = out_dir or new_scratch_path(spark, "live-counts")
    run_available_now(maintain_counts(_replay(spark, data_dir, root), root))
    return read_live_counts(spark, root)


def stream_tx_changes_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each count's net correction, handling duplicate and out-of-order change events."""
    root = out_dir or new_scratch_path(spark, "corrections")
    tx = Tables.in_folder(spark, data_dir).read("proc_tx")
    run_available_now(
        maintain_corrections(
            _replay(spark, data_dir, root, "proc_tx_changes"), tx, root
        )
    )
    return read_corrections(spark, root)


def stream_month_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close each month five days after it ends, and record later arrivals as adjustments."""
    root = out_dir or new_scratch_path(spark, "month-close")
    run_available_now(
        close_months(
            _replay(spark, data_dir, root), Tables.in_folder(spark, data_dir), root
        )
    )
    return read_figures(spark, root)


def stream_excluded_tx_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each incoming active transaction that the report would exclude."""
    root = out_dir or new_scratch_path(spark, "alerts")
    run_available_now(
        raise_alerts(
            _replay(spark, data_dir, root), Tables.in_folder(spark, data_dir), root
        )
    )
    return read_alerts(spark, root)


def stream_activity_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each procedure's activity, splitting on gaps of more than thirty days."""
    root = out_dir or new_scratch_path(spark, "spells")
    run_available_now(track_spells(_replay(spark, data_dir, root), root))
    return read_spells(spark, root)
