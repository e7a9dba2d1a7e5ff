"""Incremental table writes that rewrite only the affected partitions. The caller commits."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, collect_set, expr

from tallygrid.operators.sizing import repartitioned_join, task_count
from tallygrid.operators.skew import Lookup
from tallygrid.sources.store import StagedWrite, Store, StoredTable
from tallygrid.sources.workspace import checkpoint_with_metrics

APPENDS_PER_COMPACTION = 64

_SET_ASIDE = "set-aside"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# With Spark's default split sizes, no task reads more files than this.
_OPEN_FILES = 32


def stage_totals(
    store: Store,
    table: StoredTable,
    increments_df: DataFrame,
    parts: Collection[str],
    combine: Mapping[str, str],
    keep: str = "true",
) -> StagedWrite:
    """Merge `increments_df`, whose rows belong to partitions `parts`, into an aggregate table.

    `combine` maps each measure to its aggregate function; the other columns are the grouping key.
    Totals that no longer satisfy the `keep` predicate are deleted.
    """
    keys = [column for column in increments_df.columns if column not in combine]
    totals_df = (
        store.read(table, parts)
        .unionByName(increments_df)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in combine.items()
            )
        )
    )
    return store.stage(table, totals_df.filter(keep), parts)


def stage_upsert(
    store: Store,
    table: StoredTable,
    source_df: DataFrame,
    keys: list[str],
    update_condition: str,
    position: str | None = None,
) -> StagedWrite:
    """Stage an upsert on `keys`, which must be non-null and unique in `source_df`.

    An existing row is replaced only if `update_condition`, a SQL predicate over the aliases `new`
    and `old`, holds. If the batch is small enough to broadcast, the table is not shuffled. A larger
    batch uses a single shuffle join, whose result is regrouped by table partition for writing.

    `position` optionally names an integer column holding each row's log offset. Partitions that
    receive rows above the high-water mark of earlier batches are then rewritten without a
    change-detection scan. This is only an optimization and does not affect the resulting rows.
    """
    if not store.folders(table):
        return store.stage(table, source_df)

    batch = Lookup.of(source_df, *keys)
    insert_parts, progress = (
        _find_insert_partitions(store, table, batch, position)
        if position
        else (set(), {})
    )
    if batch.fits:
        staged = _stage_broadcast_upsert(
            store, table, batch, update_condition, insert_parts
        )
    else:
        staged = _stage_merged(
            store,
            table,
            merged_rows(store, table, batch, update_condition),
            insert_parts,
        )
    return replace(staged, notes=progress) if staged.replacing else staged


def _find_insert_partitions(
    store: Store, table: StoredTable, batch: Lookup, position: str
) -> tuple[set[str], dict[str, int]]:
    """Return the partitions of rows above the `position` high-water mark, and the updated mark."""
    progress_key = f"{table.name}_merged_up_to"
    high_water_mark = store.progress.get(progress_key)
    new_df = (
        batch.rows
        if high_water_mark is None
        else batch.rows.filter(col(position) > high_water_mark)
    )
    max_offset_by_part = dict(
        new_df.groupBy(expr(table.part_sql)).agg(F.max(position)).collect()
    )
    offsets = [offset for offset in max_offset_by_part.values() if offset is not None]
    return set(max_offset_by_part), {progress_key: max(offsets)} if offsets else {}


def _stage_broadcast_upsert(
    store: Store,
    table: StoredTable,
    batch: Lookup,
    update_condition: str,
    insert_parts: set[str],
) -> StagedWrite:
    """Stage an upsert using broadcast joins, scanning `insert_parts` only once."""
    keys = batch.key
    columns = batch.rows.columns
    parts = store.folders(table).keys()
    staged_copy, matched_df = _copy_unmatched(store, table, batch, parts & insert_parts)
    remaining_parts = parts - set(staged_copy.replacing)
    existing_df = (
        store.read(table, remaining_parts)
        .join(batch.side, keys, "left_semi")
        .unionByName(matched_df)
    )
    joined_df = _with_partition_label(table, batch.rows, "new").join(
        _with_partition_label(table, existing_df, "old"), keys, "left"
    )
    changes_df = joined_df.filter(f"old.part IS NULL OR {update_condition}").selectExpr(
        *(f"new.{column}" for column in columns),
        "new.part AS new_part",
        "old.part AS old_part",
    )
    changes_df, metrics = checkpoint_with_metrics(
        changes_df, touched=_affected_partitions()
    )
    affected_parts = set(metrics["touched"])
    if not affected_parts:
        return StagedWrite(table, {}, affected_parts)
    updated_keys = Lookup.of(
        changes_df.filter("old_part IS NOT NULL").select(*keys), *keys
    )
    uncopied_df = store.read(table, remaining_parts & affected_parts).unionByName(
        matched_df
    )
    unchanged_df = uncopied_df.join(updated_keys.side, keys, "left_anti")
    return _restrict_to_partitions(
        store.stage(
            table,
            changes_df.select(*columns),
            affected_parts,
            unchanged_df,
            staged_copy,
        ),
        affected_parts,
    )


def _copy_unmatched(
    store: Store, table: StoredTable, batch: Lookup, parts: set[str]
) -> tuple[StagedWrite, DataFrame]:
    """In one scan, stage the rows of `parts` with no match in `batch` and split off the matches."""
    if not (parts and table.divided_by):
        return StagedWrite(table, {}, ()), store.read(table, ())
    old_df = _with_partition_label(table, store.read(table, parts), "old")
    joined_df = old_df.join(
        batch.side.select(batch.key).alias("new"), batch.key, "left"
    )
    part_col = expr(f"IF(new.{batch.key[0]} IS NULL, part, '{_SET_ASIDE}')")
    with _concurrent_output_writers(store.spark):
        staged_copy = store.stage_labelled(
            table, joined_df.withColumn("part", part_col), parts
        )
    return staged_copy, store.read_staged(
        _restrict_to_partitions(staged_copy, {_SET_ASIDE})
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so tasks writing few partitions can skip the sort.

    If the session already configures a writer limit, it is left unchanged.
    """
    if int(spark.conf.get(_OPEN_FILES_SETTING)):
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def merged_rows(
    store: Store, table: StoredTable, batch: Lookup, update_condition: str
) -> DataFrame:
    """Return the full table after an upsert, scanning and shuffling it once.

    Changed rows carry their destination partition in `new_part` and their previous one in
    `old_part`. Join parallelism is based on the row count, regardless of the number of input files.
    """
    existing_df = store.read(table)
    new_df = _with_partition_label(table, batch.rows, "new")
    old_df = _with_partition_label(table, existing_df, "old")
    is_changed = f"new.part IS NOT NULL AND (old.part IS NULL OR {update_condition})"
    value_columns = (
        column for column in existing_df.columns if column not in batch.key
    )
    return repartitioned_join(
        new_df, old_df, batch.key, "full", task_count(existing_df, batch.rows)
    ).selectExpr(
        *batch.key,
        *(
            f"IF({is_changed}, new.{column}, old.{column}) AS {column}"
            for column in value_columns
        ),
        *(
            f"IF({is_changed}, {side}.part, NULL) AS {side}_part"
            for side in ("new", "old")
        ),
    )


def _stage_merged(
    store: Store, table: StoredTable, merged_df: DataFrame, insert_parts: set[str]
) -> StagedWrite:
    """Stage the output of `merged_rows`. Unchanged partitions keep their existing files.

    `insert_parts` are already known to have changed, so Parquet predicate pushdown can skip change
    markers that refer only to those partitions.
    """
    staged = store.stage(table, merged_df)
    change_markers = replace(
        staged, table=replace(table, schema="new_part string, old_part string")
    )
    candidate_parts = sorted({*store.folders(table), *staged.folders} - insert_parts)
    affects_candidate = col("new_part").isin(candidate_parts) | col("old_part").isin(
        candidate_parts
    )
    [(affected_parts,)] = (
        store.read_staged(change_markers)
        .filter(affects_candidate)
        .agg(_affected_partitions())
        .collect()
    )
    return _restrict_to_partitions(staged, insert_parts.union(affected_parts))


def _restrict_to_partitions(staged: StagedWrite, parts: set[str]) -> StagedWrite:
    """Return a staged write that contains and replaces only the partitions in `parts`."""
    folders = {part: folder for part, folder in staged.folders.items() if part in parts}
    return StagedWrite(staged.table, folders, parts)


def _with_partition_label(table: StoredTable, df: DataFrame, alias: str) -> DataFrame:
    """Alias `df` and add a `part` column, null only on the unmatched side of an outer join."""
    return df.selectExpr("*", f"{table.part_sql} AS part").alias(alias)


def _affected_partitions() -> Column:
    return array_union(collect_set("new_part"), collect_set("old_part"))


def stage_append(store: Store, table: StoredTable, df: DataFrame) -> StagedWrite:
    """Stage `df` as a new partition of the table."""
    return store.stage_part(table, df, f"append-{store.version + 1}")


def list_appended_partitions(store: Store, table: StoredTable) -> list[str]:
    """Return the partitions added by `stage_append` since the last compaction."""
    return [part for part in store.folders(table) if part.startswith("append-")]


def compact_appends(store: Store, table: StoredTable) -> None:
    """Compact appended partitions into one and commit, once their count reaches the threshold."""
    appended_parts = list_appended_partitions(store, table)
    if len(appended_parts) >= APPENDS_PER_COMPACTION:
        df = store.read(table, appended_parts).hint("rebalance")
        store.commit(
            store.stage_part(table, df, f"compact-{store.version + 1}", appended_parts)
        )
