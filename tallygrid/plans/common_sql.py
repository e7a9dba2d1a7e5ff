"""SQL fragments shared by the DuckDB reference queries used to test the jobs.

They apply the business rules explicitly to each cell and row, and share no code with the Spark
jobs. None of this SQL runs on Spark.
"""


def visible_procs(procs: str = "procs") -> str:
    """Return SQL for the active procedures in active blocks."""
    return f"""
        SELECT p.proc_id, p.block_id, b.block_order, b.block_name, p.proc_order, p.proc_name,
               p.enabled_on
        FROM {procs} p JOIN proc_blocks b ON b.block_id = p.block_id
        WHERE p.active AND b.active"""


def history_range(tx: str = "proc_tx") -> str:
    """Return SQL for a single-row date range covering all active transactions in whole months."""
    return f"""
        SELECT date_trunc('month', min(ts))::DATE AS range_start, last_day(max(ts)) AS range_end
        FROM {tx} WHERE active"""


def fixed_range(start: str, end: str) -> str:
    """Return SQL for a single-row date range with the given bounds."""
    return f"SELECT DATE '{start}' AS range_start, DATE '{end}' AS range_end"


def expand_months(ranges: str) -> str:
    """Return SQL that explodes each range in `ranges` into one row per month it overlaps."""
    return f"""
        SELECT *, unnest(generate_series(date_trunc('month', range_start)::TIMESTAMP,
                                         range_end::TIMESTAMP,
                                         INTERVAL 1 MONTH))::DATE AS month_start
        FROM ({ranges})"""


def matches_list(name_col: str, list_expr: str) -> str:
    """Return a SQL predicate for membership in a pipe-delimited list; null or blank matches all."""
    return f"""(coalesce(trim({list_expr}, ' '), '') = ''
        OR list_contains([trim(token, ' ') FOR token IN string_split({list_expr}, '|')], {name_col}))"""


def cells(
    tx: str = "proc_tx",
    procs: str = "procs",
    ranges: str | None = None,
    where: str = "true",
) -> str:
    """Return SQL for `live`, `n` and `cell` per visible procedure, date range and month."""
    return f"""
        SELECT *, IF(live, n::VARCHAR, 'ST') AS cell, year(month_start)::INTEGER AS year
        FROM (
            SELECT g.*, count(t.ts) AS n
            FROM (SELECT *, coalesce(last_day(month_start) >= enabled_on, true) AS live
                  FROM ({visible_procs(procs)}), ({expand_months(ranges or history_range(tx))})
                  WHERE {where}) g
            LEFT JOIN (SELECT * FROM {tx} WHERE active) t
                   ON t.proc_id = g.proc_id AND date_trunc('month', t.ts) = g.month_start
                  AND t.ts::DATE BETWEEN g.range_start AND g.range_end AND g.live
            GROUP BY ALL)"""


MONTH_CELLS = ", ".join(
    f"max(cell) FILTER (month(month_start) = {month}) AS m{month}"
    for month in range(1, 13)
)


def report(cells_sql: str, extra_key: str = "") -> str:
    """Return SQL that pivots a `cells` query into the status report."""
    return f"""
        SELECT {extra_key} block_order, block_name, proc_order, proc_name, year, {MONTH_CELLS},
               sum(n)::BIGINT AS total
        FROM ({cells_sql}) GROUP BY ALL"""


def with_changes_applied(
    table: str, change_log: str, key_col: str, value_cols: str
) -> str:
    """Return a parenthesized subquery that applies the latest change per key to `table`."""
    return f"""(
        SELECT {key_col}, {value_cols} FROM {table} WHERE {key_col} NOT IN (SELECT {key_col} FROM {change_log})
        UNION ALL
        SELECT DISTINCT {key_col}, {value_cols} FROM {change_log}
        WHERE op != 'D' AND change_id IN (SELECT max(change_id) FROM {change_log} GROUP BY {key_col}))"""


TX_VALUES = "proc_id, ts, active"
PROC_VALUES = "block_id, proc_order, proc_name, active, enabled_on"
CHANGED_TX = with_changes_applied("proc_tx", "proc_tx_changes", "tx_id", TX_VALUES)
CHANGED_PROCS = with_changes_applied("procs", "proc_changes", "proc_id", PROC_VALUES)

CELLS = cells()

COUNTED = f"""
    SELECT t.tx_id, t.ts, t.recorded_at, date_trunc('month', t.ts)::DATE AS month_start,
           year(t.ts)::INTEGER AS year, s.*
    FROM proc_tx t JOIN ({visible_procs()}) s ON s.proc_id = t.proc_id
    WHERE t.active AND t.ts IS NOT NULL AND coalesce(last_day(t.ts) >= s.enabled_on, true)"""

OUTCOMES = """
    SELECT t.*,
           CASE WHEN t.active IS NOT TRUE THEN 'INACTIVE_TX'
                WHEN t.ts IS NULL THEN 'NO_TS'
                WHEN p.proc_id IS NULL THEN 'UNKNOWN_PROC'
                WHEN p.active IS NOT TRUE THEN 'INACTIVE_PROC'
                WHEN b.block_id IS NULL THEN 'UNKNOWN_BLOCK'
                WHEN b.active IS NOT TRUE THEN 'INACTIVE_BLOCK'
                WHEN last_day(t.ts) < p.enabled_on THEN 'BEFORE_ENABLEMENT'
                ELSE 'COUNTED'
           END AS outcome
    FROM proc_tx t
    LEFT JOIN procs p ON p.proc_id = t.proc_id
    LEFT JOIN proc_blocks b ON b.block_id = p.block_id"""

CLASSIFIED_LINES = r"""
    WITH split AS (
        SELECT *, [nullif(nullif(trim(field, ' '), ''), 'NULL')
                   FOR field IN string_split(raw_line, ',')] AS f
        FROM proc_tx_lines
    ), typed AS (
        SELECT *, try_cast(f[1] AS BIGINT) AS tx_id, try_cast(f[2] AS BIGINT) AS proc_id,
               try_strptime(f[3], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) AS ts,
               f[4] = '1' AS active
        FROM split
    ), checked AS (
        SELECT *,
               CASE WHEN raw_line = 'tx_id,proc_id,ts,active' THEN 'HEADER'
                    WHEN len(f) != 4 THEN 'FIELD_COUNT'
                    WHEN regexp_full_match(f[1], '[0-9]{1,18}') IS NOT TRUE THEN 'BAD_TX_ID'
                    WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'BAD_PROC_ID'
                    WHEN f[3] IS NOT NULL AND (ts IS NULL OR year(ts) < 1 OR NOT regexp_full_match(
                        f[3], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{3})?)?')) THEN 'BAD_TS'
                    WHEN f[4] NOT IN ('0', '1') THEN 'BAD_FLAG'
               END AS defect
        FROM typed
    )
    SELECT *, coalesce(defect, IF(row_number() OVER (
                  PARTITION BY defect, tx_id ORDER BY file_name DESC, line_no DESC) = 1,
                  'LOADED', 'SUPERSEDED')) AS verdict
    FROM checked"""
