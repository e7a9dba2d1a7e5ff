from dataclasses import replace

import pytest

from tallygrid.sources.store import Store, StoredTable
from tallygrid.upkeep import writes
from tallygrid.upkeep.layers import LayeredTable
from tests.support import assert_same_rows, data_file_mtimes

SCORES = StoredTable("scores", "id bigint, year int, score bigint", "year")
NOTES = StoredTable("notes", "id bigint")


@pytest.fixture
def scores(spark):
    def make_df(*rows):
        values = ", ".join(str(row).replace("None", "NULL") for row in rows)
        return spark.sql(f"""SELECT bigint(id) AS id, year, bigint(score) AS score
                FROM VALUES {values} AS scores(id, year, score)""")

    return make_df


@pytest.fixture
def store(spark, root, scores):
    store = Store(spark, root)
    store.commit(
        store.stage(SCORES, scores((1, 2020, 5), (2, 2021, 5), (None, 2022, 5))), step=1
    )
    return store


def test_unwritten_table_is_empty_with_declared_schema(spark, root):
    df = Store(spark, root).read(SCORES)
    assert (df.columns, df.count()) == (["id", "year", "score"], 0)


def test_staged_rows_and_progress_are_committed_atomically(spark, root, store, scores):
    staged = [
        store.stage(SCORES, scores((9, 2020, 1))),
        store.stage(NOTES, spark.range(2)),
    ]
    staged[1] = replace(staged[1], notes={"step": 2})

    def read_committed_state():
        reader = Store(spark, root)
        return reader.read(SCORES).count(), reader.read(NOTES).count(), reader.progress

    assert read_committed_state() == (3, 0, {"step": 1})
    store.commit(*staged)
    assert read_committed_state() == (1, 2, {"step": 2})


def test_partition_overwrite_preserves_other_partitions_and_old_files(
    root, store, scores
):
    mtimes_before = data_file_mtimes(root)
    snapshot_df = store.read(SCORES)
    store.commit(store.stage(SCORES, scores((7, 2020, 1)), replacing=["2020", "2021"]))
    assert_same_rows(store.read(SCORES), [(7, 2020, 1), (None, 2022, 5)])
    assert mtimes_before.items() <= data_file_mtimes(root).items()
    assert snapshot_df.count() == 3


def test_superseded_folders_exclude_recent_commits_and_staged_writes(store, scores):
    replaced_path = store.path(SCORES, "2020")
    store.commit(store.stage(SCORES, scores((7, 2020, 1)), replacing=["2020"]))
    store.stage(SCORES, scores((8, 2021, 1)))
    assert store.superseded() == []
    assert store.superseded(keep_commits=1) == [replaced_path]


def test_conflicting_commit_is_rejected(spark, root, store):
    Store(spark, root).commit(step=2)
    with pytest.raises(RuntimeError, match="another job"):
        store.commit(step=3)


def test_upsert_moves_rows_between_partitions(store, scores):
    unchanged_folder = store.folders(SCORES)["2021"]
    updates_df = scores((1, 2023, 6), (2, 2021, 4), (4, 2022, 1))
    store.commit(
        writes.stage_upsert(store, SCORES, updates_df, ["id"], "new.score > old.score")
    )
    expected = [(1, 2023, 6), (2, 2021, 5), (None, 2022, 5), (4, 2022, 1)]
    assert_same_rows(store.read(SCORES), expected)
    assert store.folders(SCORES).keys() == {"2021", "2022", "2023"}
    assert store.folders(SCORES)["2021"] == unchanged_folder


def test_layers_replace_move_and_delete_rows_and_match_null_keys(store, scores):
    table = LayeredTable.of_latest(
        "scores", SCORES.schema, "year", ["id"], ["year", "score"]
    )
    unchanged_folder = store.folders(table)["2021"]
    store.commit(
        table.stage_layer(store, scores((1, 2020, 6), (None, 2023, 7), (3, 2020, 1)))
    )
    store.commit(table.stage_layer(store, scores((1, 2020, None))))
    expected = [(2, 2021, 5), (None, 2023, 7), (3, 2020, 1)]
    assert_same_rows(table.read(store), expected)
    assert_same_rows(table.read(store, range(2021, 2023)), expected[:1])
    table.compact(store)
    assert_same_rows(table.read(store), expected)
    assert store.folders(table).keys() == {"2020", "2021", "2023"}
    assert store.folders(table)["2021"] == unchanged_folder


def test_latest_commit_is_found_without_directory_listing(spark, root, monkeypatch):
    monkeypatch.delattr(Store, "_glob")
    for step in range(10):
        store = Store(spark, root)
        assert store.version == step == store.progress.get("step", 0)
        store.commit(step=step + 1)


def test_stage_totals_applies_deltas_and_drops_zero_totals(store, scores):
    deltas = scores((1, 2020, -5), (None, 2022, 1))
    years = ["2020", "2022"]
    store.commit(
        writes.stage_totals(
            store, SCORES, deltas, years, {"score": "sum"}, "score != 0"
        )
    )
    assert_same_rows(store.read(SCORES), [(2, 2021, 5), (None, 2022, 6)])


def test_appends_are_compacted_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(writes, "APPENDS_PER_COMPACTION", 3)
    for i in range(4):
        store.commit(writes.stage_append(store, NOTES, spark.range(i, i + 1)))
        writes.compact_appends(store, NOTES)
    assert len(store.folders(NOTES)) == 2
    assert_same_rows(store.read(NOTES), [(0,), (1,), (2,), (3,)])
