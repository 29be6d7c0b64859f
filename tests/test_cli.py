"""End-to-end CLI tests covering each type of job, source and sink."""

from __future__ import annotations

import json
import os
import re
import shlex
import uuid

import pyarrow.parquet as pq
import pytest

from footfall.cli import main
from footfall.jobs.action_loads import DAILY_CATEGORY
from footfall.sinks import tables
from footfall.sinks.catalog import CatalogStore
from footfall.streaming.actions import HOURLY_TOP_CATEGORY
from footfall.streaming.archive import AD_DISTINCT_CLICK, read_archive
from footfall.streaming.conversions import AD_CONVERSION
from tests.rows import (
    make_action,
    at,
    click,
    make_input_df,
    make_input_table,
    collect_sorted_rows,
    write_tables,
)

ACTION_LOG = [
    make_action("s", at(9), user_id=1, click_category_id=3, order_category_ids="3")
]
AD_FEED = [click(at(0), 1, 7), click(at(0), 1, 7), click(at(5), 1, 7)]


def run(command: str) -> int:
    return main(shlex.split(command))


@pytest.fixture
def inputs(spark, tmp_path) -> str:
    for folder, name, rows in [
        ("feed", "ad_click_log", AD_FEED),
        ("log", "user_visit_action", ACTION_LOG),
    ]:
        (tmp_path / folder).mkdir()
        pq.write_table(make_input_table(name, rows), tmp_path / folder / "0.parquet")
    return write_tables(
        tmp_path,
        user_visit_action=ACTION_LOG,
        user_info=[{"user_id": 1}],
        stored_ad_blacklist=[{"user_id": 2}],
    )


def test_unknown_task_is_reported(inputs, store, capsys):
    assert run(f"analyse --inputs {inputs} --output {store.root} --task 4") == 1
    assert "Task 4 does not exist." in capsys.readouterr().err


def test_ad_job_resumes_from_imported_state(inputs, store):
    assert run(f"import-state --inputs {inputs} --output {store.root}") == 0
    path_args = (
        f"--feed {inputs}/feed --output {store.root} --checkpoints {inputs}/progress"
    )
    assert run(f"ad-stats {path_args} --catch-up --limit 1") == 0
    assert collect_sorted_rows(store.read(tables.AD_BLACKLIST)) == [
        (1, at(5)),
        (2, None),
    ]
    assert collect_sorted_rows(store.read(tables.AD_STAT)) == [
        ("2024-01-01", "P1", "C1", 7, 2)
    ]


def test_text_feed_is_archived(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    # The last line is deliberately malformed.
    (tmp_path / "lines" / "0.log").write_text("0,P,C,1,7\n0,P,C,1,7\nnot a click\n")
    feed_args = (
        f"--feed text:{tmp_path}/lines --checkpoints {tmp_path}/progress --catch-up"
    )
    assert run(f"archive {tmp_path}/archive {feed_args}") == 0
    assert collect_sorted_rows(read_archive(spark, f"{tmp_path}/archive"), "ad_id") == [
        (7,),
        (7,),
    ]


def test_watch_commands_write_output_tables(inputs, store):
    feed_arg = f"--feed {inputs}/feed"
    actions_arg = f"--actions {inputs}/log"
    common_args = f"--output {store.root} --checkpoints {inputs}/progress --catch-up"
    assert run(f"watch-ads trend distinct-clicks {feed_arg} {common_args}") == 0
    assert run(f"watch-actions top-categories {actions_arg} {common_args}") == 0
    assert run(f"watch-conversions {feed_arg} {actions_arg} {common_args}") == 0
    output_tables = [
        tables.AD_CLICK_TREND,
        AD_DISTINCT_CLICK,
        HOURLY_TOP_CATEGORY,
        AD_CONVERSION,
    ]
    assert [store.read(table).count() for table in output_tables] == [1, 2, 1, 3]


def test_equivalent_paths_are_loaded_only_once(inputs, store, caplog):
    for path_template in (f"{inputs}/{{}}", f"file://{inputs}/./{{}}/"):
        assert (
            run(
                f"load-ads user-counts {path_template.format('feed')} --output {store.root}"
            )
            == 0
        )
        assert (
            run(
                f"load-actions categories {path_template.format('log')} --output {store.root}"
            )
            == 0
        )
    assert caplog.text.count("Skipped") == 2
    assert collect_sorted_rows(
        store.read(tables.AD_USER_CLICK_COUNT), "click_count"
    ) == [(3,)]
    assert collect_sorted_rows(store.read(DAILY_CATEGORY), "click_count") == [(1,)]


def test_export_overwrites_previous_export(spark, inputs, store):
    output_arg = f"--output {store.root}"
    for load_name in ("first", "second"):
        assert (
            run(
                f"load-ads user-counts {inputs}/feed {output_arg} --load-name {load_name}"
            )
            == 0
        )
        assert run(f"export {inputs}/export {output_arg}") == 0
    for table in (tables.AD_USER_CLICK_COUNT, tables.SESSION_DETAIL):
        exported_df = spark.read.parquet(f"{inputs}/export/{table.name}")
        assert dict(exported_df.dtypes) == table.fields
        assert collect_sorted_rows(exported_df) == collect_sorted_rows(
            store.read(table)
        )
    assert collect_sorted_rows(
        store.read(tables.AD_USER_CLICK_COUNT), "click_count"
    ) == [(6,)]


def test_purge_removes_anonymous_rows_in_deleted_account_sessions(
    spark, tmp_path, capsys
):
    visits = [("a", 1), ("a", 2), ("a", None), ("b", None), ("", 2), ("", None)]
    actions = [make_action(session, at(0), user_id=user) for session, user in visits]
    inputs = write_tables(
        tmp_path, user_visit_action=actions, user_info=[{"user_id": 1}]
    )
    assert run(f"purge {inputs}/purged --inputs {inputs}") == 0
    purged_df = spark.read.parquet(f"{inputs}/purged/user_visit_action.parquet")
    assert collect_sorted_rows(purged_df, "session_id", "user_id") == [
        ("", None),
        ("a", 1),
        ("b", None),
    ]

    assert "_replaced" not in capsys.readouterr().out
    assert run(f"purge {inputs}/purged --inputs {inputs}") == 0
    assert (
        f"{inputs}/purged/_replaced/user_visit_action.parquet-"
        in capsys.readouterr().out
    )


def test_query_result_is_saved(spark, inputs):
    assert run(f"query category_ranking {inputs} --save {inputs}/saved") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{inputs}/saved")) == [
        (3, 1, 1, 0, 1, 1)
    ]


def test_partitioned_text_feed_is_buffered_until_end_of_feed(store, tmp_path, capsys):
    for partition in (0, 1):
        (folder := tmp_path / "lines" / f"partition={partition}").mkdir(parents=True)
        (folder / "0.log").write_text(f"0,P,C,{partition},7\n")
        os.utime(folder / "0.log", (10**9, 10**9))
    path_args = f"--feed text:{tmp_path}/lines --output {store.root} --checkpoints {tmp_path}/progress"
    for end_flag, expected_count in [("", 0), ("--end-of-feed", 2)]:
        assert (
            run(
                f"ad-stats {path_args} --catch-up --shared-totals --partitions 2 {end_flag}"
            )
            == 0
        )
        assert store.read(tables.AD_USER_CLICK_COUNT).count() == expected_count
    assert run(f"deliveries --output {store.root}") == 0
    assert re.search(r"\|2 +\|0 +\|0 +\|2 +\|", capsys.readouterr().out)


def test_load_counts_adds_to_totals_and_pardon_unblocks_users(tmp_path, store):
    count_row = {"date": "2024-01-01", "user_id": 1, "ad_id": 7, "click_count": 500}
    blacklist = [{"user_id": user} for user in (1, 2, 3)]
    inputs = write_tables(
        tmp_path, stored_ad_blacklist=blacklist, stored_ad_user_count=[count_row]
    )
    assert run(f"import-state --inputs {inputs} --output {store.root}") == 0
    assert (
        run(f"load-counts {inputs}/stored_ad_user_count.parquet --output {store.root}")
        == 0
    )
    assert collect_sorted_rows(
        store.read(tables.AD_USER_CLICK_COUNT), "click_count"
    ) == [(1000,)]
    for user_args, remaining in [("--users 1 3", [(2,)]), ("--everybody", [])]:
        assert run(f"pardon {user_args} --output {store.root}") == 0
        assert (
            collect_sorted_rows(store.read(tables.AD_BLACKLIST), "user_id") == remaining
        )


def test_reports_are_refreshed_in_catalog(spark, inputs):
    namespace = CatalogStore(
        spark, f"test_{uuid.uuid4().hex}", f"{inputs}/catalog"
    ).namespace
    dates = json.dumps({"startDate": ["2024-01-01"], "endDate": ["2024-01-01"]})
    seed_rows = {
        "analysis_task": {"task_id": 4, "task_param": dates},
        "user_info": {"user_id": 1},
    }
    for name, row in seed_rows.items():
        make_input_df(spark, name, [row]).write.saveAsTable(f"{namespace}.{name}")
    for command in (
        f"refresh-reports {namespace} {inputs}/log --buckets 2",
        f"analyse --inputs catalog:{namespace} --output catalog:{namespace} --task 4",
    ):
        assert run(command) == 0
        assert collect_sorted_rows(
            spark.table(f"{namespace}.top10_category"), "task_id", "category_id"
        ) == [(4, 3)]
