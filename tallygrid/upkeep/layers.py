"""Merge-on-read tables, where each batch writes only the keys that it changes.

A table has one base partition per year, plus a small delta *layer* for each recent batch. Rows are
merged by key on read. Layers are periodically compacted into the year partitions they affect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tallygrid.operators.skew import Lookup
from tallygrid.sources.store import StagedWrite, Store, StoredTable
from tallygrid.upkeep.writes import list_appended_partitions, stage_append

LAYERS_PER_COMPACTION = 32


@dataclass(frozen=True, kw_only=True)
class LayeredTable(StoredTable):
    """A merge-on-read table.

    `combine` maps each value column to a SQL aggregate over a key's rows. Keys whose merged row
    fails the `keep` predicate are treated as deleted.
    """

    keys: Sequence[str]
    combine: Mapping[str, str]
    keep: str = "true"

    @classmethod
    def of_latest(
        cls,
        name: str,
        schema: str,
        year_expr: str,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> LayeredTable:
        """Define a last-write-wins table. A null in the last value column deletes the key."""
        return cls(
            name,
            f"{schema}, layer bigint",
            year_expr,
            keys=keys,
            combine={
                column: f"max_by({column}, coalesce(layer, 0))" for column in values
            },
            keep=f"{values[-1]} IS NOT NULL",
        )

    def stage_layer(self, store: Store, df: DataFrame) -> StagedWrite:
        """Stage `df` as a new layer. It must contain at most one row per key."""
        return stage_append(
            store, self, df.selectExpr("*", f"{store.version + 1}L AS layer")
        )

    def read(
        self, store: Store, years: range | None = None, among: Lookup | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to `years` and semi-joined with `among`.

        Partitions for other years are pruned. If `among` can be broadcast, only matching rows are
        shuffled.
        """
        layers = list_appended_partitions(store, self)
        partitions = [
            p
            for p in store.folders(self)
            if p in layers or years is None or int(p) in years
        ]
        df = store.read(self, partitions)
        if among is not None:
            df = df.join(among.side, among.key, "left_semi")
        df = self.combined(df) if layers else df.select(*self.keys, *self.combine)
        if years is None:
            return df
        return df.filter(
            f"{self.divided_by} BETWEEN {years.start} AND {years.stop - 1}"
        )

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key, dropping deleted keys."""
        aggregations = (expr(sql).alias(name) for name, sql in self.combine.items())
        return df.groupBy(*self.keys).agg(*aggregations).filter(self.keep)

    def compact_if_due(self, store: Store) -> None:
        """Compact once the layer count reaches the threshold. Call this before staging a batch."""
        if len(list_appended_partitions(store, self)) >= LAYERS_PER_COMPACTION:
            self.compact(store)

    def compact(self, store: Store) -> None:
        """Merge the layers into their keys' current and previous year partitions, and commit."""
        layers = list_appended_partitions(store, self)
        key_partitions = store.read(self).select(
            struct(*self.keys).alias("key"), expr(self.part_sql)
        )
        changed_keys = store.read(self, layers).select(struct(*self.keys).alias("key"))
        affected_years = (
            key_partitions.join(changed_keys, "key", "left_semi")
            .drop("key")
            .dropna()
            .distinct()
        )
        partitions = [*layers, *(year for (year,) in affected_years.collect())]
        store.commit(
            store.stage(self, self.combined(store.read(self, partitions)), partitions)
        )
