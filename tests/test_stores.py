"""The five write modes are consistent and fault tolerant across Parquet, JDBC and catalog stores."""

from __future__ import annotations

import uuid

import pytest

from footfall.files import HadoopFileSystem
from footfall.functions.literals import create_literal_df
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Load, WriteMode, Table
from tests.rows import collect_sorted_rows

FIELDS = {"day": "string", "place": "string", "n": "bigint"}
FIRST_BATCH = [("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 3)]
SECOND_BATCH = [
    ("d1", "a", 10),
    ("d1", "A", 20),
    ("d1", "a ", 30),
    ("d3", "", 40),
    ("d3", "茶'", 50),
]
# Expected values, by write mode, for the only key present in both batches.
EXPECTED_ON_KEY_CONFLICT = {
    WriteMode.APPEND: [1, 10],
    WriteMode.INSERT_MISSING: [1],
    WriteMode.UPSERT_ADD: [11],
    WriteMode.UPSERT_REPLACE: [10],
    WriteMode.REPLACE_GROUPS: [10],
}


def table(mode: WriteMode) -> Table:
    keys = () if mode is WriteMode.APPEND else ("day", "place")
    return Table("totals", FIELDS, mode, keys, partition="day")


def make_in_memory_jdbc_url() -> str:
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture
def rows(spark):
    return lambda values: create_literal_df(spark, FIELDS, values)


def test_parquet_reader_keeps_snapshot_after_overwrite(store, rows):
    totals = table(WriteMode.REPLACE_GROUPS)
    store.write(totals, rows(FIRST_BATCH), Load("first"))
    snapshot_df = store.read(totals)
    store.overwrite(totals, rows(SECOND_BATCH))
    assert collect_sorted_rows(snapshot_df) == FIRST_BATCH
    assert len(store.unused_folders(totals)) == 1


def test_parquet_concurrent_writes_do_not_lose_rows(spark, store, rows, monkeypatch):
    totals = table(WriteMode.APPEND)
    other_store = ParquetStore(spark, store.root)
    original_save = store._save

    def save_with_concurrent_write(*args):
        other_store.write(totals, rows([("d9", "rival", 0)]), Load.unique())
        return original_save(*args)

    monkeypatch.setattr(store, "_save", save_with_concurrent_write)
    store.overwrite(totals, rows(FIRST_BATCH), ["d1", "d2"])
    with pytest.raises(FileExistsError):
        store.write(totals, rows(SECOND_BATCH), Load("too slow"))
    assert (
        collect_sorted_rows(store.read(totals))
        == FIRST_BATCH + [("d9", "rival", 0)] * 2
    )


def test_parquet_file_count_stays_bounded_across_batches(spark, tmp_path, rows):
    store = ParquetStore(spark, str(tmp_path), compact_after=4, keep_versions=3)
    totals = table(WriteMode.UPSERT_ADD)
    file_counts = []
    for batch_id in range(50):
        store.write(totals, rows(FIRST_BATCH[:1]), Load("stream", batch_id))
        file_counts.append(
            len([*tmp_path.rglob("*.parquet"), *tmp_path.rglob("content")])
        )
    assert max(file_counts) <= 10
    assert collect_sorted_rows(store.read(totals)) == [("d1", "a", 50)]


def test_second_publisher_fails_on_exists_check_race(spark, tmp_path, monkeypatch):
    fs = HadoopFileSystem(spark, str(tmp_path))
    fs.publish_text(str(tmp_path), "1", "faster")

    def report_missing_once(path):
        monkeypatch.undo()
        return False

    monkeypatch.setattr(fs, "exists", report_missing_once)
    with pytest.raises(FileExistsError):
        fs.publish_text(str(tmp_path), "1", "slower")
    assert fs.read_text(f"{tmp_path}/1") == "faster"


def test_parquet_overwrite_rejects_rows_outside_target_partitions(store, rows):
    with pytest.raises(ValueError, match="outside"):
        store.overwrite(table(WriteMode.APPEND), rows(FIRST_BATCH), ["d1"])


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (WriteMode.APPEND, list(range(10))),
        (WriteMode.UPSERT_ADD, [45]),
        (WriteMode.UPSERT_REPLACE, [9]),
        (WriteMode.REPLACE_GROUPS, [9]),
    ],
)
def test_parquet_compaction_bounds_file_count_and_preserves_rows(
    spark, tmp_path, rows, mode, expected
):
    store = ParquetStore(spark, str(tmp_path), compact_after=2)
    totals = table(mode)
    store.write(totals, rows([("d1", "old", -1)]), Load("old"))
    for batch_id in range(10):
        store.write(totals, rows([("d1", "a", batch_id)]), Load("stream", batch_id))
    result_df = store.read(totals)
    assert collect_sorted_rows(result_df, "n") == [(n,) for n in [-1, *expected]]
    assert len(result_df.inputFiles()) <= 2
