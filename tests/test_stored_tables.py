from pathlib import Path

import pytest

from leafcast.runtime import create_small_dataframe
from leafcast.sources import stored
from leafcast.sources.stored import DatedTable, KeyedTable, StoredTable
from tests.comparing import assert_same_rows
from tests.stopping import stop_at_publishing


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key string, value int"
    )


def test_append_is_idempotent_after_failed_commit(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows(("a", 1)), "load/1")
    with stop_at_publishing("manifests"):
        table.append(rows(("b", 2)), "1")
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.append(rows(("b", 2)), "1")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read_load("load/1"), [("a", 1)])
    assert len(table.obsolete_folders()) == 1


def test_upserts_insert_update_and_delete_across_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_FOLDERS", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)), "1")
    table.upsert(rows(("a", 5), ("d", 6)), "2", touched=rows(("a", 0), ("b", 0)))
    assert_same_rows(table.read(), [("a", 5), ("c", 4), ("d", 6)])
    table.upsert(rows(), "3")
    assert len(table.manifest().folders) == 1
    table.upsert(rows(("b", 7)), "4", touched=rows(("c", 0)))
    table.upsert(rows(("a", 99)), "2")
    assert_same_rows(table.read(), [("a", 5), ("b", 7), ("d", 6)])


def test_compaction_skips_large_directory_and_preserves_deletes(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_FOLDERS", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"), "backfill"
    )
    (backfill_dir,) = table.manifest().folders
    table.upsert(rows(("1", 1)), "1", touched=rows(("2", 0)))
    table.upsert(rows(("1", 2)), "2")
    assert table.manifest().folders[:-1] == [backfill_dir]
    assert_same_rows(
        table.read().filter("key IN ('1', '2', '3')"), [("1", 2), ("3", 0)]
    )


def test_replace_days_preserves_other_days_and_existing_files(spark, tmp_path, rows):
    table = DatedTable(spark, tmp_path, ["key"])
    days = ["2016-01-01", "2016-01-02", "2016-01-03"]
    table.replace_days(rows(*zip(days, (1, 2, 3))), days)
    original_paths = set(Path(tmp_path).rglob("*"))
    snapshot_df = table.read()

    table.replace_days(rows((days[1], 9)), days[1:])
    assert_same_rows(table.read(), [(days[0], 1), (days[1], 9)])
    assert_same_rows(snapshot_df, zip(days, (1, 2, 3)))
    assert table.loaded_days() == set(days) and original_paths <= set(
        Path(tmp_path).rglob("*")
    )
    with pytest.raises(ValueError, match="not among the days"):
        table.replace_days(rows((days[0], 5)), days[1:])
    table.replace_days(rows(), days)
    assert table.read().collect() == [] and table.read().columns == ["key", "value"]
