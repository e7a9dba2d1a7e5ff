"""Parquet tables with atomic partition-level updates.

Overwriting Parquet in place deletes before it writes, so a failure in between loses data and can
leave a table out of sync with its progress metadata. Instead, a job *stages* data in new folders
and then *commits* a small manifest that maps each partition to its current folder:

    <root>/<table>/<commit number>-<write id>/part=<value>/*.parquet
    <root>/_commits/0000000007.json

Uncommitted folders are invisible to readers. Nothing is ever deleted, so concurrent reads are
safe. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrid.sources.buckets import write_bucketed

DEFAULT_PARTITION = "all"
CURRENT = "CURRENT.json"

_PARTITION_GLOB = f"*/{'[0-9]' * 10}-*/part=*"


@dataclass(frozen=True)
class StoredTable:
    """A table's name, DDL schema and optional SQL partition expression (`divided_by`)."""

    name: str
    schema: str
    divided_by: str | None = None

    @property
    def part_sql(self) -> str:
        return (
            f"string({self.divided_by})"
            if self.divided_by
            else f"'{DEFAULT_PARTITION}'"
        )


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted partitions, the partitions they replace (None for all), and progress metadata."""

    table: StoredTable
    folders: dict[str, str]
    replacing: Collection[str] | None
    notes: dict[str, Any] = field(default_factory=dict)


class Store:
    """The tables under one root folder, with the `progress` metadata from their last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._state = self._state_at(self._last_version())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def progress(self) -> dict[str, Any]:
        return dict(self._state["progress"])

    def folders(self, table: StoredTable) -> dict[str, str]:
        """Map each of the table's partitions to its current folder, relative to the root."""
        return dict(self._state["tables"].get(table.name, {}))

    def read(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read committed rows. If `partitions` is given, no other folder is listed or opened."""
        folders = self.folders(table)
        return self._scan(
            table,
            [folders[p] for p in folders if partitions is None or p in partitions],
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read an uncommitted write so that another table can be derived from it."""
        return self._scan(staged.table, staged.folders.values())

    def path(self, table: StoredTable, partition: str = DEFAULT_PARTITION) -> str:
        """Return the full path of a partition's current folder."""
        if partition not in self.folders(table):
            raise FileNotFoundError(
                f"{self.root} holds no part {partition!r} of {table.name}"
            )
        return f"{self.root}/{self.folders(table)[partition]}"

    def stage(
        self,
        table: StoredTable,
        df: DataFrame,
        replacing: Collection[str] | None = None,
        retained_df: DataFrame | None = None,
        append_to: StagedWrite | None = None,
    ) -> StagedWrite:
        """Stage an overwrite of the partitions in `replacing`, or of the whole table by default.

        For partitioned tables, `df` is rebalanced to avoid small files while splitting large
        partitions across tasks. `retained_df` holds rows from the table's existing files, which
        are already clustered and skip the rebalance. `append_to` is an uncommitted write of a
        partitioned table to append these rows to.
        """
        partition_col = expr(table.part_sql)
        output_df = df.withColumn("part", partition_col)
        if table.divided_by:
            output_df = output_df.hint("rebalance", "part")
        if retained_df is not None:
            output_df = output_df.unionByName(
                retained_df.withColumn("part", partition_col)
            )
        if not table.divided_by:
            return self.stage_part(table, output_df.drop("part"))
        return self.stage_labelled(table, output_df, replacing, append_to)

    def stage_labelled(
        self,
        table: StoredTable,
        df: DataFrame,
        replacing: Collection[str] | None,
        append_to: StagedWrite | None = None,
    ) -> StagedWrite:
        """Stage `df` partitioned by its existing `part` column, without a shuffle."""
        folder, writer = self._new_folder(table), df.write.partitionBy("part")
        if append_to and append_to.folders:
            folder = min(append_to.folders.values()).rpartition("/")[0]
            writer = writer.mode("append")
        writer.parquet(f"{self.root}/{folder}")
        names = [entry.getPath().getName() for entry in self._glob(f"{folder}/part=*")]
        folders = {name.removeprefix("part="): f"{folder}/{name}" for name in names}
        return StagedWrite(table, folders, replacing)

    def stage_part(
        self,
        table: StoredTable,
        df: DataFrame,
        partition: str = DEFAULT_PARTITION,
        replacing: Collection[str] = (),
        **options: Any,
    ) -> StagedWrite:
        """Stage `df` as one partition, without a shuffle. A new partition appends to the table."""
        folder = f"{self._new_folder(table)}/part={partition}"
        df.write.format("parquet").save(f"{self.root}/{folder}", **options)
        return StagedWrite(table, {partition: folder}, replacing)

    def stage_bucketed(
        self,
        table: StoredTable,
        df: DataFrame,
        key: str,
        num_buckets: int,
        partition: str = DEFAULT_PARTITION,
        replacing: Collection[str] | None = (),
    ) -> StagedWrite:
        """Stage `df` as one partition for shuffle-free joins via `buckets.read_bucketed`."""
        folder = f"{self._new_folder(table)}/part={partition}"
        write_bucketed(df, f"{self.root}/{folder}", key, num_buckets)
        return StagedWrite(table, {partition: folder}, replacing)

    def commit(self, *writes: StagedWrite, **progress: Any) -> None:
        """Atomically commit the staged writes and progress metadata."""
        tables = dict(self._state["tables"])
        metadata = self.progress
        for write in writes:
            existing = tables.get(write.table.name, {})
            replaced = existing if write.replacing is None else write.replacing
            retained = {
                p: folder for p, folder in existing.items() if p not in replaced
            }
            tables[write.table.name] = retained | write.folders
            metadata |= write.notes
        state = {
            "version": self.version,
            "tables": tables,
            "progress": metadata | progress,
        }
        if state == self._state:
            return
        state["version"] += 1

        temp_path = self._draft(state)
        commit_path = self._commit_path(state["version"])
        if self._fs.exists(commit_path) or not self._fs.rename(temp_path, commit_path):
            raise RuntimeError(
                f"another job has committed to {self.root}; run this one again"
            )
        self._state = state

    def announce(self) -> None:
        """Publish the latest manifest to `CURRENT`, a fixed path where services look up folders."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        gateway = self.spark.sparkContext._gateway
        rename_options = gateway.new_array(hadoop_fs.Options.Rename, 1)
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(
            self._draft(self._state), self._path(CURRENT), rename_options
        )

    def superseded(self, keep_commits: int = 2) -> list[str]:
        """List folders not used by the last `keep_commits` commits or by an in-progress write."""
        latest = self._last_version()
        recent_states = map(
            self._state_at, range(max(latest - keep_commits, 0) + 1, latest + 1)
        )
        in_use = {
            folder
            for state in [self._state, *recent_states]
            for folders in state["tables"].values()
            for folder in folders.values()
        }
        split_paths = (
            entry.getPath().toString().split("/")[-3:]
            for entry in self._glob(_PARTITION_GLOB)
        )
        candidates = {
            "/".join(segments)
            for segments in split_paths
            if int(segments[1][:10]) <= self.version
        }
        return [f"{self.root}/{folder}" for folder in sorted(candidates - in_use)]

    def _new_folder(self, table: StoredTable) -> str:
        return f"{table.name}/{self.version + 1:010d}-{uuid4().hex[:12]}"

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self._fs.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _state_at(self, version: int) -> dict[str, Any]:
        if not version:
            return {"version": 0, "tables": {}, "progress": {}}
        with closing(self._fs.open(self._commit_path(version))) as stream:
            return json.loads(stream.readAllBytes())

    def _draft(self, state: dict[str, Any]) -> Any:
        temp_path = self._path(f"_commits/{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(state, indent=1, sort_keys=True).encode())
        return temp_path

    def _commit_path(self, version: int) -> Any:
        return self._path(f"_commits/{version:010d}.json")

    def _scan(self, table: StoredTable, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _path(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.root}/{relative_path}")

    def _glob(self, pattern: str) -> Any:
        """Return the entries under the root that match `pattern`, sorted by name."""
        return self._fs.globStatus(self._path(pattern)) or []
