"""Skew-resistant joins and running sums for data with hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallygrid.functions.frames import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT
from tallygrid.operators.sizing import repartition_by_key, repartitioned_join
from tallygrid.sources.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tallygrid.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_HOT_KEY_SAMPLE_FRACTION = 0.01
_FIXED_WIDTH = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per `key`, for joins with a much larger, possibly skewed table.

    It is checkpointed, and broadcast only if its estimated size, strings included, `fits` the limit.
    """

    rows: DataFrame
    key: list[str]
    fits: bool

    @classmethod
    def of(cls, df: DataFrame, *key_cols: str) -> Lookup:
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        df, metrics = checkpoint_with_metrics(df, size=F.sum(_estimate_row_bytes(df)))
        return cls(df, list(key_cols), (metrics["size"] or 0) <= int(limit))

    @property
    def side(self) -> DataFrame:
        """The lookup rows, with a broadcast hint if they fit, for joins with unskewed data."""
        return broadcast(self.rows) if self.fits else self.rows

    def join(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join `df` to the lookup with an inner or left join.

        If the lookup is too large to broadcast, keys that would overfill a shuffle partition are
        salted: their rows are distributed by the hash of the `spread_by` columns across as many
        partitions as needed, and their lookup rows are replicated for each salt value.
        """
        if self.fits:
            return df.join(self.side, self.key, how)
        if df.select(self.key).dtypes != self.rows.select(self.key).dtypes:
            raise TypeError(
                f"{self.key} must have the same types on both sides to hash alike"
            )
        hot_keys = broadcast(_find_hot_keys(df, self.key))
        is_hot = xxhash64(*self.key) == col("key_hash")
        num_salts = coalesce("ways", lit(1))
        salted = df.join(hot_keys, is_hot, "left").select(
            *df.columns, pmod(xxhash64(*spread_by), num_salts).alias("salt")
        )
        replicated_lookup = self.rows.join(hot_keys, is_hot, "left").select(
            *self.rows.columns, explode(sequence(lit(0), num_salts - 1)).alias("salt")
        )
        return salted.join(replicated_lookup, [*self.key, "salt"], how).drop("salt")

    def tally(
        self,
        df: DataFrame,
        how: str = "inner",
        least: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup, adding a row count `n` for downstream aggregation.

        Each output row represents `n` input rows and holds their minimum for each `least` column.
        A broadcast join needs no shuffle. Otherwise, `df` is pre-aggregated by its other columns
        to remove skew before the join. If given, `tasks` sets the number of shuffle partitions.
        """
        if self.fits:
            return df.selectExpr("*", "1L AS n").join(self.side, self.key, how)
        group_cols = [column for column in df.columns if column not in least]
        aggregated = (
            repartition_by_key(df, group_cols, tasks)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("n"),
                *(F.min(column).alias(column) for column in least),
            )
        )
        return repartitioned_join(aggregated, self.rows, self.key, how, tasks)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size: 8 bytes per column and per row, plus variable-width values as strings."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype not in _FIXED_WIDTH
    ]
    lengths = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols
    ]
    return F.expr(" + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths]))


def _find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `key_hash` and salt count `ways` for keys exceeding one partition's share of `df`.

    There cannot be more hot keys than partitions. Key frequencies are estimated from a sample;
    they affect only partitioning, never the join result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_counts = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*key_cols).alias("key_hash"))
        .count()
    )
    sample_counts, metrics = checkpoint_with_metrics(
        sample_counts, total=F.sum("count")
    )
    num_salts = ceil(col("count") * num_partitions / (metrics["total"] or 1))
    return sample_counts.select("key_hash", num_salts.alias("ways")).filter("ways > 1")


def range_partitioned_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    leads: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates and lead values per group, without shuffling a group into one task.

    Rows are range-partitioned into evenly sized slices. The window is evaluated within each slice,
    then combined with the group's other slices using one summary row per slice.

    `order` lists ascending sort columns that are unique within a group. `sums` maps output columns
    to SQL expressions to sum through the current row. `leads` and `maxima` map output columns to
    source columns, giving the next row's value and the running maximum respectively.
    """
    sums, leads, maxima = sums or {}, leads or {}, maxima or {}
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "slice", spark_partition_id()
    )
    partitioned, metrics = checkpoint_with_metrics(
        partitioned, slices=F.expr("coalesce(max(slice), 0) + 1")
    )

    summary_window = Window.partitionBy(*by).orderBy("slice")
    preceding_window = summary_window.rowsBetween(*ROWS_BEFORE_CURRENT)
    summaries = partitioned.groupBy(*by, "slice").agg(
        *(F.expr(f"sum({expr})").alias(name) for name, expr in sums.items()),
        *(min_by(column, struct(*order)).alias(name) for name, column in leads.items()),
        *(F.max(column).alias(name) for name, column in maxima.items()),
    )
    # Only a slice's first and last groups can span other slices, so at most two rows per slice remain.
    carryover = summaries.select(
        struct(*by, "slice").alias("carried_to"),
        count("*").over(Window.partitionBy(*by)).alias("slices"),
        *(F.sum(name).over(preceding_window).alias(f"carried_{name}") for name in sums),
        *(lead(name).over(summary_window).alias(f"carried_{name}") for name in leads),
        *(
            F.max(name).over(preceding_window).alias(f"carried_{name}")
            for name in maxima
        ),
    ).filter("slices > 1")

    slice_window = Window.partitionBy(*by, "slice").orderBy(*order)
    running_window = slice_window.rowsBetween(*ROWS_THROUGH_CURRENT)
    is_last_in_slice = lead("slice").over(slice_window).isNull()
    partitioned_by_slice = partitioned.repartitionById(metrics["slices"], "slice")
    join_condition = struct(*by, "slice") == col("carried_to")
    return partitioned_by_slice.join(
        broadcast(carryover), join_condition, "left"
    ).select(
        *df.columns,
        *(
            (
                F.sum(F.expr(expr)).over(running_window)
                + coalesce(f"carried_{name}", lit(0))
            ).alias(name)
            for name, expr in sums.items()
        ),
        *(
            when(is_last_in_slice, col(f"carried_{name}"))
            .otherwise(lead(column).over(slice_window))
            .alias(name)
            for name, column in leads.items()
        ),
        *(
            greatest(F.max(column).over(running_window), f"carried_{name}").alias(name)
            for name, column in maxima.items()
        ),
    )
