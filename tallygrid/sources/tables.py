"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallygrid.errors import SchemaError

_TX_VALUES = {"proc_id": "bigint", "ts": "timestamp_ntz", "active": "boolean"}
_PROC_COLUMNS = {
    "proc_id": "bigint",
    "block_id": "bigint",
    "proc_order": "int",
    "proc_name": "string",
    "active": "boolean",
    "enabled_on": "date",
}
_CHANGE_COLUMNS = {"change_id": "bigint", "op": "string"}
_REQUEST_COLUMNS = {
    "start_date": "date",
    "end_date": "date",
    "block_list": "string",
    "proc_list": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "proc_blocks": {
        "block_id": "bigint",
        "block_order": "int",
        "block_name": "string",
        "active": "boolean",
    },
    "procs": _PROC_COLUMNS,
    "proc_tx": {"tx_id": "bigint", **_TX_VALUES, "recorded_at": "timestamp_ntz"},
    "proc_tx_changes": {
        **_CHANGE_COLUMNS,
        "tx_id": "bigint",
        **_TX_VALUES,
        "changed_at": "timestamp_ntz",
    },
    "proc_changes": {**_CHANGE_COLUMNS, **_PROC_COLUMNS, "changed_at": "timestamp_ntz"},
    "proc_tx_lines": {"file_name": "string", "line_no": "bigint", "raw_line": "string"},
    "report_calls": {
        "call_id": "bigint",
        "called_at": "timestamp_ntz",
        **_REQUEST_COLUMNS,
    },
    "saved_reports": {"report_id": "bigint", "title": "string", **_REQUEST_COLUMNS},
}


def ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


class Tables:
    """A job's input tables, loaded lazily and validated against their declared schemas."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = cache(load_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Load tables from `<data_dir>/<table>.parquet`."""
        return cls(spark, lambda table: spark.read.parquet(table_path(data_dir, table)))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Tables:
        """Load tables or views from a database in the session's catalog."""
        return cls(spark, lambda table: spark.table(f"{database}.{table}"))

    @classmethod
    def of(cls, spark: SparkSession, **dfs: DataFrame) -> Tables:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(spark, dfs.__getitem__)

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark, lambda name: dfs[name] if name in dfs else self._open(name)
        )

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all declared columns by default.

        Raises `SchemaError` if any of them is missing or has the wrong type.
        """
        df = self._open(table)
        expected, actual = SCHEMAS[table], dict(df.dtypes)
        selected_columns = columns or tuple(expected)
        mismatches = [
            f"{column} must be {expected[column]} but is {actual.get(column, 'missing')}"
            for column in selected_columns
            if actual.get(column) != expected[column]
        ]
        if mismatches:
            raise SchemaError(f"{table}: {'; '.join(mismatches)}")
        return df.selectExpr(*selected_columns)

    @property
    def activity(self) -> DataFrame:
        """The transaction columns needed for counting: `proc_id`, `ts` and `active`."""
        return self.read("proc_tx", *_TX_VALUES)
