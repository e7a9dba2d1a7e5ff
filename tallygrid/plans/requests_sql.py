"""DuckDB reference queries for the jobs in `plans.requests`."""

from tallygrid.plans.common_sql import (
    COUNTED,
    cells,
    history_range,
    matches_list,
    report,
    visible_procs,
)

_MATCHES_LISTS = f"{matches_list('block_name', 'block_list')} AND {matches_list('proc_name', 'proc_list')}"


def _requests_with_status(requests_table: str, key_col: str) -> str:
    return f"""
        SELECT {key_col},
               CASE WHEN start_date IS NULL AND end_date IS NOT NULL THEN 'RANGE_START_MISSING'
                    WHEN start_date IS NOT NULL AND end_date IS NULL THEN 'RANGE_END_MISSING'
                    WHEN start_date IS NULL AND h.range_start IS NULL THEN 'NO_ACTIVE_TRANSACTIONS'
                    WHEN start_date > end_date THEN 'RANGE_INVERTED'
                    WHEN end_date = DATE '9999-12-31' THEN 'RANGE_END_TOO_LATE'
                    ELSE 'OK'
               END AS status,
               IF(status = 'OK', coalesce(start_date, h.range_start), NULL) AS range_start,
               IF(status = 'OK', coalesce(end_date, h.range_end), NULL) AS range_end,
               nullif(trim(block_list, ' '), '') AS block_list,
               nullif(trim(proc_list, ' '), '') AS proc_list
        FROM {requests_table}, ({history_range()}) h"""


def _valid_requests(requests_table: str, key_col: str) -> str:
    return f"SELECT * FROM ({_requests_with_status(requests_table, key_col)}) WHERE status = 'OK'"


REPORT_CALL_VALIDATION = f"""
    SELECT call_id, status, range_start, range_end,
           (datediff('month', range_start, range_end) + 1)::INTEGER AS n_months,
           block_list, proc_list
    FROM ({_requests_with_status("report_calls", "call_id")})"""

REPORT_CALL_NAME_MATCHES = f"""
    WITH lists AS (
        SELECT call_id, 'block' AS list_kind, block_list AS list FROM report_calls
        UNION ALL
        SELECT call_id, 'proc', proc_list FROM report_calls
    ), asked AS (
        SELECT list_kind, trim(token, ' ') AS token, count(DISTINCT call_id) AS n_calls
        FROM (SELECT *, unnest(string_split(list, '|')) AS token FROM lists
              WHERE trim(list, ' ') != '')
        GROUP BY ALL
    ), known AS (
        SELECT 'block' AS list_kind, block_name AS name FROM proc_blocks WHERE active
        UNION ALL
        SELECT 'proc', proc_name FROM ({visible_procs()})
    )
    SELECT a.*, count(*) FILTER (name = token) AS n_matches, count(name) AS n_loose_matches
    FROM asked a
    LEFT JOIN known k
           ON k.list_kind = a.list_kind AND rtrim(lower(name), ' ') = rtrim(lower(token), ' ')
    GROUP BY ALL"""


def _call_totals(normalize_template: str) -> str:
    """Return SQL for request totals; `normalize_template` wraps each name or list given as `{}`."""
    list_exprs = ", ".join(
        f"{normalize_template.format(c)} AS {c}" for c in ("block_list", "proc_list")
    )
    name_exprs = ", ".join(
        f"{normalize_template.format(c)} AS {c}" for c in ("block_name", "proc_name")
    )
    return f"""
    WITH calls AS (SELECT * REPLACE ({list_exprs}) FROM ({_valid_requests("report_calls", "call_id")})),
    picks AS (
        SELECT * FROM calls, (SELECT * REPLACE ({name_exprs}) FROM ({visible_procs()})) WHERE {_MATCHES_LISTS}
    ),
    display_keys AS (
        SELECT call_id, count(*) AS n_keys
        FROM (SELECT DISTINCT call_id, block_order, block_name, proc_order, proc_name FROM picks)
        GROUP BY ALL
    ), totals AS (
        SELECT call_id, count(*) AS total
        FROM picks JOIN ({COUNTED}) USING (proc_id)
        WHERE ts::DATE BETWEEN range_start AND range_end
        GROUP BY ALL
    )
    SELECT call_id, coalesce(n_keys, 0) * (year(range_end) - year(range_start) + 1) AS n_rows,
           coalesce(total, 0) AS total
    FROM calls LEFT JOIN display_keys USING (call_id) LEFT JOIN totals USING (call_id)"""


REPORT_CALL_TOTALS = _call_totals("{}")

REPORT_CALL_COLLATION_IMPACT = f"""
    SELECT e.*, l.n_rows AS n_rows_loose, l.total AS total_loose
    FROM ({REPORT_CALL_TOTALS}) e JOIN ({_call_totals("rtrim(lower({}), ' ')")}) l USING (call_id)
    WHERE e.n_rows != l.n_rows OR e.total != l.total"""

SAVED_REPORTS_RUN = report(
    cells(ranges=_valid_requests("saved_reports", "report_id"), where=_MATCHES_LISTS),
    "report_id,",
)
