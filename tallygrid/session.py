"""SparkSession setup for the CLI, tests and notebooks."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code, but a single job can fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULTS`, overridden by `conf`.

    The jobs also run on any other Spark 4.1 session. Leave `master` unset under spark-submit,
    which supplies it along with the cluster's resource settings.
    """
    builder = SparkSession.builder.appName("tallygrid").config(
        map=DEFAULTS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
