"""Tests for session analysis on a small log with hand-computed expected results."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from footfall.functions.buckets import rounded_ratio
from footfall.functions.literals import create_literal_df
from footfall.operators.audience import Audience
from footfall.operators.sessions import with_buckets
from footfall.plans.tasks import queries
from footfall.sinks import tables
from footfall.sources.tasks import Task
from footfall.sources.warehouse import FolderWarehouse
from tests.rows import make_action, at, collect_sorted_rows, write_tables

HOUR, DAY = 3600, 86_400
TASK = Task(1, date(2024, 1, 1), date(2024, 1, 2))


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> FolderWarehouse:
    dates = {"startDate": ["2024-01-01"], "endDate": ["2024-01-02"]}
    folder = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        user_info=[
            {
                "user_id": 1,
                "age": 20,
                "professional": "teacher",
                "city": "A",
                "sex": "male",
            },
            {
                "user_id": 2,
                "age": 35,
                "professional": "doctor",
                "city": "B",
                "sex": "female",
            },
            {
                "user_id": 3,
                "age": 50,
                "professional": "teacher",
                "city": "B",
                "sex": "female",
            },
        ],
        user_visit_action=[
            make_action("s1", at(7 * HOUR), user_id=1, search_keyword="green tea"),
            make_action("s1", at(7 * HOUR + 1), user_id=1, search_keyword="tea"),
            make_action("s1", at(7 * HOUR + 3), user_id=1, click_category_id=12),
            make_action("s1", at(7 * HOUR + 2), user_id=1, click_category_id=1),
            make_action("s2", at(7 * HOUR + 600), user_id=2, click_category_id=1),
            make_action("s2", at(7 * HOUR + 610), user_id=2, click_category_id=1),
            make_action("s2", at(7 * HOUR + 631), user_id=2, order_category_ids="1,2"),
            make_action("s3", at(8 * HOUR), user_id=3, order_category_ids="2,2,"),
            make_action("s3", at(8 * HOUR + 1801), user_id=3, pay_category_ids="2,3"),
            make_action("s4", at(DAY - 2), user_id=1, click_category_id=12),
            make_action("s4", at(DAY + 2), user_id=1, pay_category_ids="12"),
            make_action(
                "unknown user", at(DAY + 9 * HOUR), user_id=9, click_category_id=1
            ),
            make_action("out of range", at(2 * DAY), user_id=2, click_category_id=3),
            make_action("s1", at(0), user_id=1, pay_category_ids="x"),
            make_action("s1", at(0), user_id=1, date=None),
            make_action("", at(2 * DAY), user_id=1),
        ],
        analysis_task=[
            {"task_id": 1, "task_param": json.dumps(dates)},
            {"task_id": 2, "task_param": "{"},
            {"task_id": 3, "task_param": json.dumps(dates | {"sex": ["male"]})},
        ],
    )
    return FolderWarehouse(spark, folder)


def test_each_filter_selects_matching_sessions(warehouse):
    cases = [
        ({}, "s1 s2 s3 s4"),
        ({"start_age": 20, "end_age": 35}, "s1 s2 s4"),
        ({"start_age": 40}, "s1 s2 s3 s4"),
        ({"professionals": ["teacher"]}, "s1 s3 s4"),
        ({"cities": ["B", "Z"]}, "s2 s3"),
        ({"sex": "male"}, "s1 s4"),
        ({"keywords": ["tea"]}, "s1"),
        ({"keywords": ["green"]}, ""),
        ({"category_ids": [12]}, "s1 s4"),
        ({"category_ids": [12], "start_date": date(2024, 1, 2)}, ""),
        ({"category_ids": [1], "sex": "female"}, "s2"),
    ]
    tasks = [
        replace(TASK, task_id=n, **filters) for n, (filters, _) in enumerate(cases)
    ]
    sessions_df = Audience(warehouse.action_log(), warehouse.users(), tasks).sessions
    assert collect_sorted_rows(sessions_df, "task_id", "session_id") == [
        (n, session)
        for n, (_, sessions) in enumerate(cases)
        for session in sessions.split()
    ]


def test_bucket_bounds_are_inclusive(spark):
    seconds = [
        0,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        10**9,
    ]
    visit_buckets = "1s_3s 4s_6s 7s_9s 10s_30s 30s_60s 1m_3m 3m_10m 10m_30m 30m".split()
    step_buckets = "1_3 4_6 7_9 10_30 30_60 60 60 60 60".split()
    fields = {"visit_length": "bigint", "step_length": "bigint"}
    bucketed_df = with_buckets(
        create_literal_df(spark, fields, [(n, n) for n in seconds])
    )
    assert collect_sorted_rows(bucketed_df) == [
        (n, n, visit_buckets[i // 2], step_buckets[i // 2])
        for i, n in enumerate(seconds)
    ]


def test_ratio_rounds_half_up(spark):
    cases = [(0, 0, 0.0), (1, 3, 0.33), (3, 40, 0.08), (7, 7, 1.0), (29, 200, 0.15)]
    counts_df = create_literal_df(
        spark, {"n": "bigint", "total": "bigint"}, [case[:2] for case in cases]
    )
    assert (
        collect_sorted_rows(counts_df.withColumn("share", rounded_ratio("n", "total")))
        == cases
    )
