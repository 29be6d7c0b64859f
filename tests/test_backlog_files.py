"""Backlogs are partitioned by date without a shuffle; live batches are still consolidated."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from footfall.jobs.action_log import ingest_files
from footfall.streaming.archive import read_archive, start_archive
from tests.measures import measured
from tests.rows import make_action, at, click, make_input_table, collect_sorted_rows

DAY = 86_400
FILES = 4


def write_action_files(folder: Path, actions: list[dict]) -> str:
    folder.mkdir()
    for i in range(FILES):
        (folder / f"{i}.json").write_text("\n".join(map(json.dumps, actions[i::FILES])))
    return str(folder)


def write_click_files(folder: Path, num_users: int, num_days: int) -> str:
    folder.mkdir()
    clicks = [click(at(user % num_days * DAY), user, 1) for user in range(num_users)]
    for i in range(FILES):
        messages = make_input_table("ad_click_log", clicks[i::FILES])
        pq.write_table(messages, folder / f"{i}.parquet")
    return str(folder)


def test_valid_actions_are_neither_shuffled_nor_sorted(spark, tmp_path):
    actions = [
        make_action("s", at(page % 5 * DAY), page_id=page) for page in range(600)
    ]
    source = write_action_files(tmp_path / "in", [*actions, make_action(None, at(0))])
    with measured(spark) as metrics:
        loaded_df = ingest_files(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(loaded_df, "page_id", "date") == [
        (n, at(n % 5 * DAY).date()) for n in range(600)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "action_quarantine"))
    assert collect_sorted_rows(quarantine_df, "reason") == [("no_session",)]
    assert (metrics["shuffled_rows"], metrics["working_bytes"]) == (1, 0)


def test_ingest_is_complete_and_idempotent_with_more_dates_than_open_files(
    spark, tmp_path
):
    actions = [
        make_action("s", at(page % 45 * DAY), page_id=page) for page in range(360)
    ]
    source = write_action_files(tmp_path / "in", actions)
    original_conf = spark.conf.getAll
    for _ in range(2):
        loaded_df = ingest_files(spark, source, str(tmp_path / "out"))
    times = [at(page % 45 * DAY) for page in range(360)]
    expected = [(page, time.date(), time) for page, time in enumerate(times)]
    assert collect_sorted_rows(loaded_df, "page_id", "date", "action_time") == expected
    assert spark.conf.getAll == original_conf
