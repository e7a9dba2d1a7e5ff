"""CSV export of the status report for a reporting service."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.store import Store, StoredTable

# The column names that the reporting service expects, in the order of the report's columns.
EXPORT_COLUMNS = {
    "OrdenBloque": "int",
    "Bloque": "string",
    "OrdenTramite": "int",
    "Tramite": "string",
    "Anio": "int",
    **dict.fromkeys(
        "ENE FEB MAR ABR MAY JUN JUL AGO SEP OCT NOV DIC".split(), "string"
    ),
    "Cantidad": "bigint",
}

EXPORT = StoredTable("export", ", ".join(map(" ".join, EXPORT_COLUMNS.items())))

# Escape quotes by doubling and preserve whitespace. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_report(report: DataFrame, root: str) -> str:
    """Write a sorted report as the current export under `root`, and return its folder.

    Reading the files in name order preserves the sort order. The previous export is replaced
    atomically, so the service never reads partial output. The service looks up the current
    folder in `CURRENT.json` under `root`.
    """
    store = Store(report.sparkSession, root)
    store.commit(
        store.stage_part(
            EXPORT, report.toDF(*EXPORT_COLUMNS), format="csv", **_CSV_OPTIONS
        )
    )
    store.announce()
    return store.path(EXPORT)


def current_export(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed export."""
    return Store(spark, root).path(EXPORT)


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the current export, preserving all values exactly."""
    # Spark reads any string equal to nullValue as null, and the default is the empty string.
    # Use a sentinel that appears in no file, so only unquoted empty fields become null.
    reader = spark.read.schema(EXPORT.schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.csv(current_export(spark, root))
