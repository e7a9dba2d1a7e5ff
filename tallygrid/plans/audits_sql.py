"""DuckDB reference queries for the jobs in `plans.audits`."""

from tallygrid.plans.common_sql import (
    CELLS,
    CHANGED_PROCS,
    CHANGED_TX,
    COUNTED,
    CLASSIFIED_LINES,
    OUTCOMES,
    cells,
    history_range,
    visible_procs,
)


def _is_selectable(name_col: str) -> str:
    return f"({name_col} LIKE '%|%' OR {name_col} LIKE ' %' OR {name_col} LIKE '% ') IS FALSE"


CATALOG_VISIBILITY = f"""
    SELECT p.proc_id, p.block_id, b.block_name, p.proc_name,
           CASE WHEN p.active IS NOT TRUE THEN 'INACTIVE_PROC'
                WHEN b.block_id IS NULL THEN 'UNKNOWN_BLOCK'
                WHEN b.active IS NOT TRUE THEN 'INACTIVE_BLOCK'
                ELSE 'SHOWN'
           END AS verdict,
           {_is_selectable("p.proc_name")} AS proc_selectable,
           {_is_selectable("b.block_name")} AS block_selectable
    FROM procs p LEFT JOIN proc_blocks b ON b.block_id = p.block_id"""

TX_REPORT_RECONCILIATION = f"""
    SELECT date_trunc('month', ts)::DATE AS month_start, outcome, count(*) AS n
    FROM ({OUTCOMES}) GROUP BY ALL"""

PRE_ENABLEMENT_ACTIVITY = f"""
    SELECT proc_id, enabled_on, min(ts) AS first_ts,
           (enabled_on - min(ts)::DATE)::INTEGER AS days_early,
           count(*) FILTER (last_day(ts) < enabled_on) AS n_hidden,
           count(DISTINCT last_day(ts)) FILTER (last_day(ts) < enabled_on) AS hidden_months,
           count(*) FILTER (last_day(ts) >= enabled_on) AS n_counted
    FROM proc_tx JOIN ({visible_procs()}) USING (proc_id)
    WHERE active AND ts < enabled_on
    GROUP BY proc_id, enabled_on"""

DISPLAY_KEY_COLLISIONS = f"""
    WITH shared AS (
        SELECT block_order, block_name, proc_order, proc_name, count(*) AS n_procs,
               min(proc_id) AS first_proc_id
        FROM ({visible_procs()}) GROUP BY ALL HAVING count(*) > 1
    ), merged AS (
        SELECT min(proc_id) AS first_proc_id, sum(n) AS n, max(cell) AS cell
        FROM ({CELLS}) GROUP BY block_order, block_name, proc_order, proc_name, month_start
    )
    SELECT shared.*, coalesce(sum(n), 0)::BIGINT AS total,
           coalesce(sum(try_cast(cell AS BIGINT)), 0)::BIGINT AS displayed_total
    FROM shared LEFT JOIN merged USING (first_proc_id) GROUP BY ALL"""

DOUBLE_SUBMISSIONS = """
    SELECT tx_id, proc_id, ts, min(tx_id) OVER alike AS original_tx_id,
           count(*) OVER alike AS group_size
    FROM proc_tx
    WHERE active AND proc_id IS NOT NULL AND ts::TIME != TIME '00:00:00'
    WINDOW alike AS (PARTITION BY proc_id, ts)
    QUALIFY tx_id != original_tx_id"""

LATE_ARRIVAL_TRIANGLE = f"""
    SELECT *,
           sum(n) OVER (PARTITION BY block_id, month_start ORDER BY lag_months)::BIGINT AS n_known,
           n_known / sum(n) OVER (PARTITION BY block_id, month_start) AS share_known
    FROM (SELECT block_id, month_start,
                 greatest(datediff('month', ts, recorded_at), 0)::INTEGER AS lag_months,
                 count(*) AS n
          FROM ({COUNTED}) GROUP BY ALL)"""

TX_FILE_AUDIT = f"""
    SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no
    FROM ({CLASSIFIED_LINES}) GROUP BY ALL"""

STATUS_CELL_RESTATEMENTS = f"""
    SELECT proc_id, month_start, published.cell AS old_cell, restated.cell AS new_cell
    FROM ({CELLS}) published
    FULL JOIN ({cells(CHANGED_TX, CHANGED_PROCS, history_range())}) restated USING (proc_id, month_start)
    WHERE old_cell IS DISTINCT FROM new_cell"""

# DuckDB's built-in edit distance counts bytes, so check each position to find pairs one edit apart.
PROC_NAME_VARIANT_GROUPS = """
    WITH RECURSIVE named AS (
        SELECT proc_id, block_id, proc_name, trim(lower(proc_name), ' ') AS s
        FROM procs WHERE block_id IS NOT NULL AND trim(proc_name, ' ') != ''
    ), pairs AS (
        SELECT a.proc_id AS a, b.proc_id AS b
        FROM named a JOIN named b ON a.block_id = b.block_id
        WHERE CASE WHEN length(a.s) - length(b.s) IN (0, 1) THEN list_bool_or([
                  left(a.s, i - 1) = left(b.s, i - 1)
                  AND substr(a.s, i + 1) = substr(b.s, i + 1 - length(a.s) + length(b.s))
                  FOR i IN range(1, length(a.s) + 1)]) END
    ), links AS (
        SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
    ), reach AS (
        SELECT a, b FROM links
        UNION
        SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
    )
    SELECT proc_id, block_id, proc_name, min(b) AS group_id, count(*) AS group_size
    FROM named JOIN reach ON a = proc_id GROUP BY ALL HAVING count(*) > 1"""


def _counts_by_version(change_filter: str) -> str:
    """Return SQL for monthly block counts using the latest versions allowed by `change_filter`."""
    return f"""
        SELECT v.block_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n
        FROM (SELECT t.ts, v.*
              FROM {CHANGED_TX} t
              JOIN (SELECT * FROM procs UNION ALL BY NAME SELECT * FROM proc_changes) v
                   USING (proc_id)
              WHERE t.active AND t.ts IS NOT NULL AND (v.change_id IS NULL OR {change_filter})
              QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY change_id DESC NULLS LAST) = 1
             ) v
        JOIN proc_blocks b USING (block_id)
        WHERE v.op IS DISTINCT FROM 'D' AND v.active AND b.active
          AND coalesce(last_day(ts) >= enabled_on, true)
        GROUP BY ALL"""


BLOCK_HISTORY_POINT_IN_TIME = f"""
    SELECT block_id, month_start, coalesce(a.n, 0) AS n_then, coalesce(b.n, 0) AS n_now
    FROM ({_counts_by_version("changed_at <= ts")}) a
    FULL JOIN ({_counts_by_version("true")}) b USING (block_id, month_start)"""


def _tx_with_block_and_year(tx: str, procs: str) -> str:
    """Return SQL for each transaction's block and `year`, which is null if it is not counted."""
    return f"""
        SELECT t.tx_id, t.proc_id, last_day(t.ts) AS month_end, t.active IS TRUE AS tx_active,
               p.active IS TRUE AS proc_active, p.block_id,
               IF(t.active AND p.active AND b.active AND coalesce(month_end >= enabled_on, true),
                  year(t.ts)::INTEGER, NULL) AS year
        FROM {tx} t
        LEFT JOIN {procs} p ON p.proc_id = t.proc_id
        LEFT JOIN proc_blocks b ON b.block_id = p.block_id"""


RESTATEMENT_CAUSES = f"""
    WITH moved AS (
        SELECT o.block_id AS old_block, o.year AS old_year, n.block_id, n.year,
               CASE WHEN o.tx_id IS NULL THEN 'TX_ADDED'
                    WHEN n.tx_id IS NULL THEN 'TX_DELETED'
                    WHEN o.tx_active != n.tx_active THEN 'TX_FLAG'
                    WHEN o.proc_id IS DISTINCT FROM n.proc_id
                      OR o.month_end IS DISTINCT FROM n.month_end THEN 'TX_CORRECTED'
                    WHEN o.proc_active != n.proc_active THEN 'PROC_STATUS'
                    WHEN o.block_id IS DISTINCT FROM n.block_id THEN 'PROC_MOVED'
                    ELSE 'ENABLEMENT'
               END AS cause
        FROM ({_tx_with_block_and_year("proc_tx", "procs")}) o
        FULL JOIN ({_tx_with_block_and_year(CHANGED_TX, CHANGED_PROCS)}) n ON n.tx_id = o.tx_id
        WHERE o.year IS DISTINCT FROM n.year OR o.block_id != n.block_id
    )
    SELECT block_id, year, cause, count(*) FILTER (step = 1) AS n_in,
           count(*) FILTER (step = -1) AS n_out, sum(step)::BIGINT AS delta
    FROM (SELECT block_id, year, cause, 1 AS step FROM moved
          UNION ALL
          SELECT old_block, old_year, cause, -1 FROM moved)
    WHERE year IS NOT NULL GROUP BY ALL"""
