"""The task count scales with the input row count, keeping task size bounded."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id

from tallygrid import Tables
from tallygrid.operators.changes import apply_change_logs
from tallygrid.operators.sizing import ROWS_PER_TASK_SETTING
from tallygrid.operators.skew import BROADCAST_LIMIT_SETTING, Lookup
from tallygrid.plans import (
    audits,
    audits_sql,
    requests,
    requests_sql,
    stored,
    stored_sql,
)
from tallygrid.sources.store import Store
from tallygrid.upkeep import tx_table, writes
from tests.support import assert_same_rows, at, monthly_tables, run_sql, write_tables

TASK_ROWS = 60
TASKS = 40
TABLES = monthly_tables({proc_id: [5] * 12 for proc_id in range(1, 41)}) | {
    "proc_tx_changes": [
        (1, "U", 1, 2, at("2020-06-25"), True, at("2021-01-01")),
        (2, "D", 70, None, None, None, at("2021-01-01")),
        (3, "I", 9000, 3, at("2020-02-01"), True, at("2021-01-01")),
    ],
    "proc_changes": [
        (1, "U", 4, 1, 4, "Form 4", True, at("2020-04-01").date(), at("2021-01-01"))
    ],
    "report_calls": [
        (1, at("2021-01-01"), None, None, "BLOCK", None),
        (
            2,
            at("2021-01-01"),
            at("2020-02-10").date(),
            at("2020-05-10").date(),
            None,
            "form 7",
        ),
        (
            3,
            at("2021-01-01"),
            at("2020-02-11").date(),
            at("2020-05-10").date(),
            None,
            "FORM 7",
        ),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sized"), **TABLES)


@pytest.fixture
def session(spark):
    """Return a session that disables broadcasts and splits the transactions into `TASKS` tasks."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(TASK_ROWS))
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def max_partition_rows(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_merge_bounds_task_size_and_writes_one_file_per_month(session, data_dir, root):
    merged = stored.tx_changes_merge(session, data_dir, root)
    assert_same_rows(merged, run_sql(data_dir, stored_sql.TX_CHANGES_MERGE))
    assert len(merged.inputFiles()) == 12

    store = Store(session, root)
    batch = Lookup.of(store.read(tx_table.MERGED).filter("tx_id = 1"), "tx_id")
    assert (
        max_partition_rows(writes.merged_rows(store, tx_table.MERGED, batch, "true"))
        < 2 * TASK_ROWS
    )


def check_job_and_count_wide_stages(session, data_dir, job, sql):
    """Check a job against its reference SQL and count the stages with at least `TASKS` tasks."""
    context = session.sparkContext
    group_id = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        assert_same_rows(job(session, data_dir), run_sql(data_dir, sql))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for info in jobs for stage_id in info.stageIds}
    )
    return sum(stage.numCompletedTasks >= TASKS for stage in stages if stage)


@pytest.mark.parametrize("limit, shuffles", [("1000000", 3), ("-1", 5)])
def test_running_counts_scale_tasks_with_transaction_count(
    session, data_dir, limit, shuffles
):
    session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    job = requests.report_call_collation_impact
    sql = requests_sql.REPORT_CALL_COLLATION_IMPACT
    assert check_job_and_count_wide_stages(session, data_dir, job, sql) >= shuffles


def test_restatements_scale_tasks_with_transaction_count(session, data_dir):
    job = audits.status_cell_restatements
    sql = audits_sql.STATUS_CELL_RESTATEMENTS
    assert check_job_and_count_wide_stages(session, data_dir, job, sql) >= 1


def test_apply_change_logs_bounds_task_size(session, data_dir):
    changed = apply_change_logs(Tables.in_folder(session, data_dir))
    assert max_partition_rows(changed.activity) < 2 * TASK_ROWS


def test_restatement_causes_scale_tasks_with_transaction_count(session, data_dir):
    job = audits.restatement_causes
    sql = audits_sql.RESTATEMENT_CAUSES
    assert check_job_and_count_wide_stages(session, data_dir, job, sql) >= 1
