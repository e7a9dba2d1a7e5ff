"""The status report as a table-valued function for SQL clients."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallygrid.errors import ReportError
from tallygrid.functions.cells import MONTHS, merged_cells_sql, merged_counts_sql
from tallygrid.functions.names import folded_sql, tokens_sql
from tallygrid.operators.report import REPORT_KEY, REPORT_ORDER, REPORT_SCHEMA
from tallygrid.sources.tables import Tables, table_path

_SOURCES = ("proc_tx", "procs", "proc_blocks")

# Selected procedure ids are broadcast modulo this value, which bounds the broadcast size.
# Unselected ids that collide are also counted, but are dropped by the join to the report rows.
_HASH_MODULUS = 2**20 - 3


def register_status_report(
    tables: Tables, name: str = "status_report", *, ignore_case: bool = False
) -> None:
    """Register `name(start_date, end_date, block_list, proc_list)` as a temporary SQL function.

    All four parameters default to null. They and `ignore_case` have the same meaning as in
    `status_report`:

        SELECT * FROM status_report(block_list => 'Customs|Health')

    Spark inlines the call, so date filters are pushed down to the scan, and the name lists filter
    transactions before aggregation. An invalid request fails with its error code in the message.
    Without dates, the call first scans the transactions' `ts` and `active` columns to find the
    history span, because a SQL function cannot checkpoint.
    """
    views = {table: f"{_identity(name)}_{table}" for table in _SOURCES}
    for table, view in views.items():
        df = tables.activity if table == "proc_tx" else tables.read(table)
        df.createOrReplaceTempView(view)
    tables.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{_function_definition_sql(views, ignore_case)}"
    )


def install_status_report(
    spark: SparkSession,
    name: str = "status_report",
    *,
    database: str | None = None,
    data_dir: str | None = None,
    ignore_case: bool = False,
) -> None:
    """Create or replace a persistent version of the function from `register_status_report`.

    The function is stored in `database` (the current one by default), and any session using that
    database can call it from plain SQL. Each call reads the current contents of the database's
    tables or, if `data_dir` is set, the Parquet files in that directory.
    """
    quoted_db = _quote_identifier(database or spark.catalog.currentDatabase())
    sources = {
        table: (
            f"parquet.{_quote_identifier(table_path(data_dir, table))}"
            if data_dir
            else f"{quoted_db}.{table}"
        )
        for table in _SOURCES
    }
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {quoted_db}.{_identity(name)}{_function_definition_sql(sources, ignore_case)}"
    )


def _identity(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _raise_error_sql(code: str) -> str:
    return f"raise_error('{ReportError(code)}')"


def _validated_bound_sql(date_param: str, agg_func: str, tx_table: str) -> str:
    """Return SQL that validates the date range and yields a date in its first or last month."""
    return f"""
        CASE WHEN start_date IS NULL AND end_date IS NULL
             THEN coalesce((SELECT date({agg_func}(ts)) FROM {tx_table} WHERE active),
                           {_raise_error_sql("NO_ACTIVE_TRANSACTIONS")})
             WHEN start_date IS NULL THEN {_raise_error_sql("RANGE_START_MISSING")}
             WHEN end_date IS NULL THEN {_raise_error_sql("RANGE_END_MISSING")}
             WHEN start_date > end_date THEN {_raise_error_sql("RANGE_INVERTED")}
             WHEN end_date >= DATE '9999-12-31' THEN {_raise_error_sql("RANGE_END_TOO_LATE")}
             ELSE {date_param}
        END"""


def _function_definition_sql(sources: Mapping[str, str], ignore_case: bool) -> str:
    tx_table = sources["proc_tx"]
    normalise = folded_sql if ignore_case else str
    first_day = _validated_bound_sql("start_date", "min", tx_table)
    last_day = _validated_bound_sql("end_date", "max", tx_table)
    blank_predicates = {
        kind: f"coalesce(trim({kind}_list), '') = ''" for kind in ("block", "proc")
    }
    is_unfiltered = " AND ".join(blank_predicates.values())
    name_filter = " AND ".join(
        f"({is_blank} OR array_contains("
        f"{tokens_sql(normalise(f'{kind}_list'))}, {normalise(f'{kind}_name')}))"
        for kind, is_blank in blank_predicates.items()
    )
    counts_sql = ", ".join(f"count_if(month = {m}) AS c{m}" for m in MONTHS)
    live_counts_sql = ", ".join(
        f"IF({m} >= first_live, coalesce(c{m}, 0), 0) AS n{m}" for m in MONTHS
    )
    name_columns = ("block_name", "proc_name")
    display_names_sql = ", ".join(
        f"min({name}) AS {name}" if ignore_case else name for name in name_columns
    )
    return f"""(
            start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL,
            block_list STRING DEFAULT NULL, proc_list STRING DEFAULT NULL)
        RETURNS TABLE ({REPORT_SCHEMA})
        RETURN
        WITH selected AS (
            SELECT proc_id, block_order, block_name, proc_order, proc_name, enabled_on
            FROM {sources["procs"]} p JOIN {sources["proc_blocks"]} b USING (block_id)
            WHERE p.active AND b.active AND {name_filter}
        ), years AS (
            SELECT *,
                   (year(first_day) - year) * 12 + month(first_day) AS first_in_range,
                   (year(last_day) - year) * 12 + month(last_day) AS last_in_range,
                   coalesce((year(enabled_on) - year) * 12 + month(enabled_on), 1) AS first_live
            FROM (SELECT *, explode(sequence(year(first_day), year(last_day))) AS year
                  FROM (SELECT *, {first_day} AS first_day, {last_day} AS last_day FROM selected))
        ), in_range AS (
            SELECT proc_id, ts FROM {tx_table}
            WHERE active AND ts IS NOT NULL
              AND (start_date IS NULL OR (ts >= start_date AND ts < date_add(end_date, 1)))
        ), wanted AS (
            SELECT * FROM in_range WHERE {is_unfiltered}
            UNION ALL
            SELECT /*+ BROADCAST(chosen) */ * FROM in_range
            LEFT SEMI JOIN (SELECT DISTINCT pmod(proc_id, {_HASH_MODULUS}) AS remainder
                            FROM selected) chosen ON pmod(proc_id, {_HASH_MODULUS}) = remainder
            WHERE NOT ({is_unfiltered})
        ), counts AS (
            SELECT proc_id, year, {counts_sql}
            FROM (SELECT proc_id, year(ts) AS year, month(ts) AS month FROM wanted)
            GROUP BY proc_id, year
        ), merged AS (
            SELECT block_order, proc_order, year, {display_names_sql}, {", ".join(merged_counts_sql())}
            FROM (SELECT years.*, {live_counts_sql} FROM years LEFT JOIN counts USING (proc_id, year))
            GROUP BY block_order, proc_order, year, {", ".join(map(normalise, name_columns))}
        )
        SELECT {", ".join([*REPORT_KEY, *merged_cells_sql()])}, total FROM merged
        UNION ALL
        -- Never yields a row, but checks the request even when it selects no procedure.
        SELECT {", ".join(["NULL"] * (len(REPORT_KEY) + len(MONTHS) + 1))}
        WHERE {first_day} > DATE '9999-12-31'
        ORDER BY {", ".join(REPORT_ORDER)}
    """
