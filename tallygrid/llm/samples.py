"""Bounded, deterministic sampling for training models on the driver."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, pmod, xxhash64

from tallygrid.sources.workspace import checkpoint

_OVERSAMPLING_MARGIN = 50


def turn(*columns: str, among: Column | int) -> Column:
    """Estimate a row's rank in a group of `among` rows ordered by the hash of `columns`."""
    return (pmod(xxhash64(*columns), 2**52) / 2**52 * among).alias("turn")


def collect_sample(df: DataFrame, size: int) -> list[Row]:
    """Collect up to `size` distinct rows with the lowest estimated rank (the `turn` column).

    Rows above a rank cutoff are filtered out during the scan and the limit is applied on the
    executors, so the data sent to the driver doesn't grow with the number of tasks.
    """
    candidates_df = df.filter(col("turn") < 2 * size + _OVERSAMPLING_MARGIN).distinct()
    return checkpoint(candidates_df.orderBy("turn", *df.columns).limit(size)).collect()
