"""Helpers for running Python functions on bounded-size batches and for joining on skewed keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    explode,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallygrid.llm.arrays import SLICE_BYTES, slices
from tallygrid.operators.skew import Lookup
from tallygrid.sources.workspace import checkpoint

_ROWS_PER_BATCH = 8192
_MAX_SALTS = 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def make_text_udf(
    func: Callable[..., pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func` on about `slice_bytes` of whole texts at a time.

    `func` receives an Arrow array for the text and for each additional column. Invalid UTF-8 bytes
    are replaced with U+FFFD first.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(c[row_slice] for c in columns))
            for row_slice in slices(columns[0], slice_bytes)
        )
        return pa.chunked_array(
            [pa.array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser doesn't duplicate it into filters on its result.
    udf = arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda text, *extra_columns: udf(make_valid_utf8(text), *extra_columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a column, replacing any column of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    nested_df = df.select(
        F.struct(df.drop(*field_names)["*"]).alias("given"), struct.alias("added")
    )
    return nested_df.select("given.*", "added.*")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    output_schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call `func` with each group's key and the tuples of its other columns, sorted by `order_by`.

    Designed for millions of small groups, where the per-group overhead of `applyInArrow` would
    dominate. The caller must bound the group size. Values must not be null.
    """
    arrow_schema = ddl_to_arrow_schema(output_schema)
    n_keys = len(keys)

    def to_key_value_pairs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
        values = [
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        ]
        return zip(zip(*values[:n_keys]), zip(*values[n_keys:]))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(to_key_value_pairs, batches)), lambda row: row[0]
        )
        results = (
            func(key, [row[1] for row in group_rows]) for key, group_rows in groups
        )
        for chunk in batched(chain.from_iterable(results), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    value_columns = [column for column in df.columns if column not in keys]
    partitioned_df = df.select(*keys, *value_columns).repartition(
        get_shuffle_partitions(df), *keys
    )
    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_groups, output_schema
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting hot keys across many tasks.

    `df` is scanned twice, so it should be cheap to read.
    """
    return Lookup(lookup_df, [key], fits=False).join(df, how, spread_by)


def with_group_totals(
    df: DataFrame, key: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-`key` aggregates to `df`, like a window function but without one task per group.

    Rows are salted by the hash of `spread_by`, and a key's aggregates are replicated to each of
    its salts.
    """
    n_salts = min(get_shuffle_partitions(df), _MAX_SALTS)
    salted_df = checkpoint(df).withColumn(
        "salt", pmod(xxhash64(spread_by), n_salts).cast("short")
    )
    totals_df = salted_df.groupBy(key).agg(
        collect_set("salt").alias("salt"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_df.join(
        totals_df.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")
