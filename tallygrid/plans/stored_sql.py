"""DuckDB reference queries for the results of the jobs in `plans.stored`."""

from tallygrid.plans.common_sql import (
    CELLS,
    CHANGED_PROCS,
    CHANGED_TX,
    CLASSIFIED_LINES,
    TX_VALUES,
    cells,
    with_changes_applied,
    fixed_range,
    report,
)

TX_FILE_LOAD = f"""
    SELECT tx_id, proc_id, ts, active, file_name, line_no
    FROM ({CLASSIFIED_LINES}) WHERE verdict = 'LOADED'"""

STATUS_REPORT_FROM_FILES = report(cells(tx=f"({TX_FILE_LOAD})"))

TX_MONTHLY_STORE = """
    SELECT date_trunc('month', ts)::DATE AS month_start, count(*) AS n_rows,
           count(*) FILTER (active) AS n_active, count(DISTINCT proc_id) AS n_procs,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM proc_tx GROUP BY ALL"""

TX_INCREMENTAL_EXTRACT = """
    SELECT CASE WHEN recorded_at < TIMESTAMP '2024-03-06' THEN 1
                WHEN recorded_at < TIMESTAMP '2025-07-01' THEN 2
                ELSE 3
           END AS run_no,
           date_trunc('month', ts)::DATE AS month_start, count(*) AS n_rows,
           count(*) FILTER (active) AS n_active, max(recorded_at) AS last_recorded_at
    FROM proc_tx GROUP BY ALL"""

TX_CHANGES_MERGE = f"""
    SELECT *,
           (SELECT max(change_id) FROM proc_tx_changes c WHERE c.tx_id = t.tx_id) AS last_change_id
    FROM {CHANGED_TX} t"""

PROC_VERSION_HISTORY = """
    WITH events AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY proc_id ORDER BY change_id NULLS FIRST)
                  AS valid_to
        FROM (SELECT * FROM procs UNION ALL BY NAME SELECT DISTINCT * FROM proc_changes)
    )
    SELECT proc_id,
           row_number() OVER (PARTITION BY proc_id ORDER BY change_id NULLS FIRST)::INTEGER
               AS version,
           change_id, block_id, proc_order, proc_name, active, enabled_on, changed_at AS valid_from,
           valid_to, valid_to IS NULL AS is_current
    FROM events WHERE op IS DISTINCT FROM 'D'"""

MONTHLY_COUNTS_INCREMENTAL = f"""
    SELECT proc_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n
    FROM {CHANGED_TX} WHERE active AND ts IS NOT NULL GROUP BY ALL"""

STATUS_REPORT_FROM_COUNTS = report(
    cells(ranges=fixed_range("2024-11-20", "2026-02-10"))
)

STATUS_REPORT_BACKFILL_RESTART = report(CELLS)

STATUS_REPORT_REFRESH = report(cells(tx=CHANGED_TX, procs=CHANGED_PROCS))

_WITH_FILES = f"""(
    SELECT tx_id, {TX_VALUES} FROM proc_tx WHERE tx_id NOT IN (SELECT tx_id FROM ({TX_FILE_LOAD}))
    UNION ALL
    SELECT tx_id, {TX_VALUES} FROM ({TX_FILE_LOAD}))"""
CONSOLIDATED_REPORT_RELEASE = report(
    cells(
        tx=with_changes_applied(_WITH_FILES, "proc_tx_changes", "tx_id", TX_VALUES),
        procs=CHANGED_PROCS,
    )
)
