"""Helpers to build input tables and to compare results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallygrid.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def write_rows(path, table, rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table].items()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows_by_table):
    for table in SCHEMAS:
        write_rows(table_path(folder, table), table, rows_by_table.get(table, []))
    return str(folder)


def transactions(events):
    """Build active transaction rows with no recording delay from (proc_id, timestamp) pairs."""
    return [
        (tx_id, proc_id, ts, True, ts) for tx_id, (proc_id, ts) in enumerate(events, 1)
    ]


def monthly_tables(counts_by_proc, first_year=2020):
    """Build tables with one always-enabled procedure per list of monthly counts.

    Each list starts in January of `first_year`.
    """
    events = [
        (proc_id, datetime(first_year + month // 12, month % 12 + 1, 10, 9))
        for proc_id, counts in counts_by_proc.items()
        for month, count in enumerate(counts)
        for _ in range(count)
    ]
    return {
        "proc_blocks": [(1, 1, "Block", True)],
        "procs": [
            (proc_id, 1, proc_id, f"Form {proc_id}", True, None)
            for proc_id in counts_by_proc
        ],
        "proc_tx": transactions(events),
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query on the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(sql))


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows_by_key(result, n_key_columns):
    """Map the first `n_key_columns` values of each row to the rest. Keys must be unique."""
    rows = collect_rows(result)
    by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_same_rows(actual, expected):
    """Assert that both results have the same rows, including duplicates, in any order.

    Floats are compared to nine decimal places.
    """

    def normalise(value):
        if isinstance(value, float):
            return f"{value:.9f}"
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(result):
        rows = result if isinstance(result, list) else collect_rows(result)
        return Counter(tuple(map(normalise, row)) for row in rows)

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:5]}\nmissing: {missing[:5]}"


def data_file_mtimes(folder):
    """Map each data file under `folder` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def count_written_rows(folder):
    """Count the rows in all data files under `folder`, including stale files."""
    return sum(pq.read_metadata(path).num_rows for path in data_file_mtimes(folder))


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metric(df, node_prefix, metric):
    """Sum a metric over the plan nodes whose names start with `node_prefix`.

    The DataFrame must already have been executed.
    """

    def sum_metric(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan())
