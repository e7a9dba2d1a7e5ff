"""A bucketed copy of a corpus that results can be joined back to without shuffling any text.

Deduplication reads the texts, shuffles small fingerprints, and then needs the texts again. A join
on the document id would shuffle the whole corpus each time. Instead, every task writes its input
partition as shards of a bucketed table, and only the results are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructType

from tallygrid.llm.arrays import iter_equal_runs, slices
from tallygrid.llm.tasks import ddl_to_arrow_schema
from tallygrid.sources.buckets import bucket_count
from tallygrid.sources.workspace import new_scratch_path

SHARD_BYTES = 8 << 20

_ROW_BITS = 20
_SHARD_BITS = 18

Columns = dict[str, object]


@dataclass(frozen=True)
class Shards:
    """Persisted rows with a `shard` id and a unique `row` id that preserves the input order.

    `row` identifies a document even when document ids are null or duplicated.
    """

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, text: Column, **extra_columns: Column) -> Shards:
        """Write `doc_id`, `text` and `extra_columns` to the shared scratch directory."""
        spark = docs.sparkSession
        columns = {"doc_id": col("doc_id").cast("long"), "text": text, **extra_columns}
        docs = docs.select(*(column.alias(name) for name, column in columns.items()))
        schema = StructType(list(docs.schema)).add("shard", "long").add("row", "long")
        table_name = f"tallygrid_shards_{uuid4().hex}"
        writer = docs.mapInArrow(_assign_shard_and_row_ids, schema).write.bucketBy(
            bucket_count(spark), "shard"
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "shards"),
            compression="zstd",
        )
        # Dropping the table is safe: the DataFrame keeps the bucket spec and the files remain.
        sharded_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return cls(sharded_df)

    def scan(
        self,
        func: Callable[[pa.RecordBatch], Iterable[Columns]],
        output_schema: str,
        *extra_columns: str,
    ) -> DataFrame:
        """Apply `func` to batches of consecutive rows, each from a single shard."""
        arrow_schema = ddl_to_arrow_schema(output_schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_slice in iter_equal_runs(batch["shard"].to_numpy()):
                    for columns in func(batch[shard_slice]):
                        yield pa.record_batch(columns, schema=arrow_schema)

        return self.rows.select("shard", "row", "text", *extra_columns).mapInArrow(
            process_batches, output_schema
        )

    def revisit(
        self,
        results_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        output_schema: str,
        *extra_columns: str,
    ) -> DataFrame:
        """Cogroup with `results_df` and apply `func` to each shard's sorted rows and results.

        `results_df` must have a `shard` column, or a `row` column to derive it from.
        """
        arrow_schema = ddl_to_arrow_schema(output_schema)
        if "shard" not in results_df.columns:
            results_df = results_df.withColumn("shard", shiftright("row", _ROW_BITS))

        def process_shard(docs: pa.Table, results: pa.Table) -> pa.Table:
            tables = [
                pa.table(columns, schema=arrow_schema)
                for columns in func(docs.sort_by("row"), results)
            ]
            return pa.concat_tables(tables) if tables else arrow_schema.empty_table()

        grouped_docs = self.rows.select("shard", "row", "text", *extra_columns).groupBy(
            "shard"
        )
        return grouped_docs.cogroup(results_df.groupBy("shard")).applyInArrow(
            process_shard, output_schema
        )


def find_row_positions(docs: pa.Table, results: pa.Table) -> np.ndarray:
    """Return the index of each result's document in `docs`, a shard sorted by `row`."""
    return np.searchsorted(docs["row"].to_numpy(), results["row"].to_numpy())


def _assign_shard_and_row_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], SHARD_BYTES)
    )
    for shard_id, chunk in enumerate(
        chunks, TaskContext.get().partitionId() << _SHARD_BITS
    ):
        chunk = chunk.append_column("shard", pa.array(np.full(len(chunk), shard_id)))
        yield chunk.append_column(
            "row", pa.array(np.arange(len(chunk)) + (shard_id << _ROW_BITS))
        )
