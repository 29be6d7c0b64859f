"""Tests for reading tables, tasks and feeds, and for scratch space on shared storage."""

from __future__ import annotations

import json
import os
from datetime import date
from types import SimpleNamespace

import pytest

from footfall.files import HadoopFileSystem
from footfall.operators.clicks import parse_clicks
from footfall.plans.shop.queries import category_ranking
from footfall.plans.streams.queries import stream_top_categories
from footfall.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    own_scratch,
    run_concurrently,
    get_shared_folder,
)
from footfall.sources.schemas import USER_FIELDS
from footfall.sources.tasks import Task, parse_tasks, get_task
from footfall.sources.warehouse import CatalogWarehouse, FolderWarehouse
from tests.rows import (
    make_action,
    at,
    click,
    make_input_df,
    collect_sorted_rows,
    write_tables,
)


def test_task_parameters_are_parsed_to_typed_values(spark):
    parameters = {
        "startDate": ["2024-02-29", "second elements are ignored"],
        "endDate": ["2024-03-01"],
        "startAge": [18],
        "endAge": [],
        "cities": [",a, b,a"],
        "sex": [None],
        "keywords": [""],
        "categoryIds": ["007,-1"],
        "unknown": None,
    }
    tasks_df = make_input_df(
        spark, "analysis_task", [{"task_id": 5, "task_param": json.dumps(parameters)}]
    )
    assert get_task(tasks_df, 5) == Task(
        5,
        date(2024, 2, 29),
        date(2024, 3, 1),
        18,
        cities=["a", " b", "a"],
        category_ids=[7, -1],
    )


def test_task_json_parsing_is_strict_and_preserves_numeric_literals(spark):
    dates = '"startDate": ["2024-01-01"], "endDate": ["2024-01-01"]'
    # The suffixes are synthetic corruption that makes the JSON invalid.
    payloads = [f"{{{dates}}}{suffix}" for suffix in ("]", "] junk", ",0]", "{}", " x")]
    literals = ["1.50", "1e3", "-0", r'"a\" 1.0"', "01", "true"]
    payloads += [f'{{"sex": [{literal}, 2], {dates}}}' for literal in literals]
    rows = [
        {"task_id": task_id, "task_param": payload}
        for task_id, payload in enumerate(payloads)
    ]
    tasks_df = make_input_df(spark, "analysis_task", rows)
    parsed = collect_sorted_rows(parse_tasks(tasks_df), "task_id", "runnable", "sex")
    expected = [None] * 5 + ["1.50", "1e3", "-0", 'a" 1.0', None, "true"]
    assert [row[1:] for row in parsed] == [
        (text is not None, text) for text in expected
    ]


def test_catalog_tables_conform_to_declared_schema(spark):
    source_df = make_input_df(
        spark, "user_info", [{"user_id": 1, "age": 30}]
    ).selectExpr("'x' AS extra", "bigint(age) AS age", "* EXCEPT (age)")
    source_df.write.saveAsTable("default.user_info")
    users_df = CatalogWarehouse(spark, "default").users()
    assert users_df.dtypes == list(USER_FIELDS.items())
    assert collect_sorted_rows(users_df, "user_id", "age") == [(1, 30)]


def test_reads_log_partitioned_by_date(spark, tmp_path):
    log = [make_action("s", at(second), click_category_id=1) for second in (-1, 0, 1)]
    log_df = make_input_df(spark, "user_visit_action", [*log, log[0] | {"date": None}])
    log_df.write.partitionBy("date").parquet(
        str(tmp_path / "user_visit_action.parquet")
    )
    assert collect_sorted_rows(
        category_ranking(spark, str(tmp_path)), "click_count"
    ) == [(3,)]
    assert collect_sorted_rows(
        stream_top_categories(spark, str(tmp_path)), "click_count"
    ) == [(1,), (2,)]


def test_dates_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    folder = write_tables(tmp_path, ad_click_log=[click(at(-1), 1, 1)])
    warehouse = FolderWarehouse(tokyo_session, folder)
    assert collect_sorted_rows(parse_clicks(warehouse.ad_messages()), "click_date") == [
        (date(2023, 12, 31),)
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_cleanup_removes_only_files_from_its_scope(spark):
    before_df = materialize(spark.range(1))
    with own_scratch(spark) as cleanup:
        scoped_df = materialize(spark.range(1))
    after_df = materialize(scoped_df)
    cleanup()
    files = [df.inputFiles()[0] for df in (before_df, scoped_df, after_df)]
    assert [HadoopFileSystem(spark, file).exists(file) for file in files] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_all_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
