"""DuckDB reference queries for the jobs in `plans.reports`."""

from tallygrid.plans.common_sql import (
    CELLS,
    MONTH_CELLS,
    PROC_VALUES,
    TX_VALUES,
    cells,
    with_changes_applied,
    fixed_range,
    history_range,
    matches_list,
    expand_months,
    report,
    visible_procs,
)

STATUS_REPORT_FULL_HISTORY = report(CELLS)

STATUS_REPORT_DATE_RANGE = report(cells(ranges=fixed_range("2021-03-15", "2024-07-10")))

STATUS_REPORT_BY_BLOCKS = report(
    cells(
        where=matches_list(
            "block_name", "' Aduanas |Energía|Aduanas||salud|Minería|Otros'"
        )
    )
)

STATUS_REPORT_BY_BLOCKS_AND_PROCS = report(
    cells(
        ranges=fixed_range("2020-11-20", "2024-02-29"),
        where="""block_name IN ('Aduanas', 'Tributos', 'Construcción')
            AND proc_name IN ('Reexportación', 'Devolución', 'Visado', 'Interconexión')""",
    )
)

STATUS_REPORT_SQL_ENTRY = report(
    cells(
        where="proc_name IN ('Desalmacenaje', 'Fumigación', 'Zarpe', 'Arribo', 'Visado')"
    )
)


def _report_ignoring_case(
    cells_sql: str, name_col: str, filter_values: tuple[str, ...]
) -> str:
    return f"""
        SELECT block_order, min(block_name) AS block_name, proc_order, min(proc_name) AS proc_name,
               year, {MONTH_CELLS}, sum(n)::BIGINT AS total
        FROM ({cells_sql}) c
        WHERE rtrim(lower(c.{name_col}), ' ') IN {filter_values}
        GROUP BY block_order, rtrim(lower(c.block_name), ' '), proc_order,
                 rtrim(lower(c.proc_name), ' '), year"""


STATUS_REPORT_CASE_INSENSITIVE = _report_ignoring_case(
    CELLS, "block_name", ("aduanas", "salud", "energía", "tributos")
)

STATUS_REPORT_INSTALLED_CALL = _report_ignoring_case(
    cells(ranges=fixed_range("2019-06-10", "2025-02-14")),
    "proc_name",
    (
        "desalmacenaje",
        "devolución",
        "reexportación",
        "registro sanitario",
        "interconexión",
    ),
)

STATUS_REPORT_AS_OF = report(
    cells(tx="(SELECT * FROM proc_tx WHERE recorded_at < TIMESTAMP '2024-03-06')")
)

_CHANGES_AS_OF = "(SELECT * FROM {} WHERE changed_at < TIMESTAMP '2026-08-15')"
_TX_AS_OF = "(SELECT * FROM proc_tx WHERE recorded_at < TIMESTAMP '2026-08-15')"
STATUS_REPORT_EARLIER_EDITION = report(
    cells(
        tx=with_changes_applied(
            _TX_AS_OF, _CHANGES_AS_OF.format("proc_tx_changes"), "tx_id", TX_VALUES
        ),
        procs=with_changes_applied(
            "procs", _CHANGES_AS_OF.format("proc_changes"), "proc_id", PROC_VALUES
        ),
    )
)

STATUS_REPORT_EXPORT = f"""
    SELECT * FROM ({STATUS_REPORT_FULL_HISTORY}) AS exported(
        OrdenBloque, Bloque, OrdenTramite, Tramite, Anio,
        ENE, FEB, MAR, ABR, MAY, JUN, JUL, AGO, SEP, OCT, NOV, DIC, Cantidad)"""

ACTIVE_CATALOG = f"""
    SELECT * EXCLUDE (enabled_on), date_trunc('month', enabled_on)::DATE AS live_from
    FROM ({visible_procs()})"""

HISTORY_CALENDAR = f"""
    SELECT month_start, last_day(month_start) AS month_end, year(month_start)::INTEGER AS year,
           month(month_start)::INTEGER AS month,
           (row_number() OVER (ORDER BY month_start))::INTEGER AS month_no,
           (SELECT count(*) FROM proc_tx WHERE active AND last_day(ts) = month_end) AS n
    FROM ({expand_months(history_range())})"""

MONTHLY_COUNTS = """
    SELECT proc_id, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, count(*) AS n
    FROM proc_tx
    WHERE active AND ts::DATE BETWEEN DATE '2021-03-15' AND DATE '2024-07-10'
    GROUP BY ALL"""

STATUS_CELLS = f"""
    SELECT proc_id, block_id, month_start, last_day(month_start) AS month_end, cell, n AS cell_num
    FROM ({CELLS})"""
