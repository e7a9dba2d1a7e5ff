"""Window frame bounds for `rowsBetween`."""

from pyspark.sql import Window

ROWS_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
ROWS_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
