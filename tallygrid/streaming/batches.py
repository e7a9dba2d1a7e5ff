"""Read tables as streams and process each micro-batch exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.sources.store import StagedWrite, Store, StoredTable
from tallygrid.sources.tables import SCHEMAS, Tables, ddl, table_path

BatchStep = Callable[[Store, DataFrame], list[StagedWrite]]


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, using the table's declared schema."""
    reader = spark.readStream.schema(ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).select(*SCHEMAS[table])


def replay_table(
    spark: SparkSession, data_dir: str, table: str, scratch: str, num_batches: int = 3
) -> DataFrame:
    """Replay an input table unchanged as a stream of `num_batches` batches, or slightly more.

    A micro-batch reads at least one whole file. A table with enough files is streamed in place;
    otherwise it is first split into smaller files under `scratch`.
    """
    df = Tables.in_folder(spark, data_dir).read(table)
    folder = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        store = Store(spark, scratch)
        scratch_table = StoredTable(table, ddl(table))
        if not store.version:
            # Small row groups let many tasks read a batch's few files in parallel.
            write_options = {
                "maxRecordsPerFile": math.ceil(df.count() / num_batches),
                "parquet.block.size": 4 * 1024 * 1024,
            }
            store.commit(store.stage_part(scratch_table, df, **write_options))
        folder = store.path(scratch_table)
        num_files = len(store.read(scratch_table).inputFiles())
    files_per_batch = min(
        math.ceil(num_files / num_batches), (num_files - 1) // max(num_batches - 1, 1)
    )
    return read_folder_stream(spark, folder, table, max(files_per_batch, 1))


def idempotent_batch_writer(
    stream: DataFrame, root: str, stage_batch: BatchStep
) -> DataStreamWriter:
    """Return a writer that runs `stage_batch` on each micro-batch and commits under `root`.

    Writes are committed atomically with the batch ID. When Spark replays the last batch after a
    restart, it is skipped if already committed and reprocessed otherwise. Batch IDs are only
    unique within one streaming query, so the store rejects batches from any other query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if store.progress.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{root} was filled by a stream whose checkpoint is gone"
            )
        if batch_id > store.progress.get("batch_no", -1):
            store.commit(
                *stage_batch(store, batch_df), stream_id=stream_id, batch_no=batch_id
            )

    return stream.writeStream.option(
        "checkpointLocation", f"{root}/_stream"
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
