"""DuckDB reference queries for the final results of the jobs in `plans.streams`."""

from tallygrid.plans.common_sql import CELLS, CHANGED_TX, COUNTED, OUTCOMES, report

STREAM_STATUS_REPORT = report(CELLS)

STREAM_MONTHLY_COUNTS = """
    SELECT proc_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n,
           max(recorded_at) AS last_recorded_at
    FROM proc_tx WHERE active AND ts IS NOT NULL GROUP BY ALL"""

STREAM_TX_CHANGES_APPLY = f"""
    SELECT proc_id, date_trunc('month', ts)::DATE AS month_start,
           count(*) FILTER (NOT changed) AS n_before, count(*) FILTER (changed) AS n_after,
           n_after - n_before AS delta
    FROM (SELECT proc_id, ts, active, false AS changed FROM proc_tx
          UNION ALL
          SELECT proc_id, ts, active, true FROM {CHANGED_TX})
    WHERE active AND ts IS NOT NULL
    GROUP BY proc_id, month_start HAVING n_before != n_after"""

STREAM_MONTH_CLOSE = f"""
    SELECT block_id, month_start, count(*) FILTER (recorded_at < closes) AS n_on_time,
           count(*) FILTER (recorded_at >= closes) AS n_late,
           max(recorded_at) FILTER (recorded_at >= closes) AS last_late_at
    FROM (SELECT *, month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes FROM ({COUNTED}))
    GROUP BY ALL"""

STREAM_EXCLUDED_TX_ALERTS = f"""
    SELECT tx_id, proc_id, ts, recorded_at, outcome AS reason
    FROM ({OUTCOMES}) WHERE outcome NOT IN ('INACTIVE_TX', 'COUNTED')"""

STREAM_ACTIVITY_SPELLS = """
    WITH marked AS (
        SELECT proc_id, ts,
               ts > lag(ts) OVER (PARTITION BY proc_id ORDER BY ts) + INTERVAL 720 HOUR AS starts
        FROM proc_tx WHERE active AND proc_id IS NOT NULL AND ts IS NOT NULL
    )
    SELECT proc_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY proc_id ORDER BY ts) AS spell
          FROM marked)
    GROUP BY proc_id, spell"""
