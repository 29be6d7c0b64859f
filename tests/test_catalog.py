"""Test storing reports and the bucketed action log as catalog tables."""

from __future__ import annotations

import json
import re
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from footfall.functions.literals import create_literal_df
from footfall.operators.audience import Audience
from footfall.operators.categories import aggregate_audience_activity
from footfall.runtime import configure_session
from footfall.sinks.bucketed_log import BucketedLog
from footfall.sinks.catalog import CatalogStore
from footfall.sinks.store import Load
from footfall.sinks.tables import AD_PROVINCE_TOP3, AD_USER_CLICK_COUNT
from footfall.sources.tasks import Task
from footfall.sources.warehouse import CatalogWarehouse, FolderWarehouse
from tests.failures import InjectedFailure
from tests.rows import make_action, at, make_input_df, collect_sorted_rows, write_tables

DAY = 86_400
ACTION_LOG = [
    make_action(
        f"s{n % 7}", at(n % 3 * DAY + n), user_id=n % 7 % 3, click_category_id=n % 4
    )
    for n in range(60)
]
TASK_DAY_RANGES = {1: (1, 1), 2: (1, 3), 3: (3, 3), 4: (9, 9)}
LAYOUT = BucketedLog(buckets=2, busy_rows=4)


@pytest.fixture
def catalog(spark, tmp_path) -> CatalogStore:
    return CatalogStore(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "catalog"))


@pytest.fixture
def shop(spark, catalog, tmp_path) -> FolderWarehouse:
    """Return a folder warehouse whose user and task tables are also saved to the catalog."""

    def make_task(task_id: int, days: tuple[int, int]) -> dict:
        dates = dict(
            zip(
                ["startDate", "endDate"], ([f"2024-01-0{d}"] for d in days), strict=True
            )
        )
        return {"task_id": task_id, "task_param": json.dumps(dates)}

    folder = write_tables(
        tmp_path / "inputs",
        user_visit_action=[*ACTION_LOG, make_action(None, at(8 * DAY))],
        user_info=[{"user_id": 0}, {"user_id": 1}],
        analysis_task=[
            *map(make_task, TASK_DAY_RANGES, TASK_DAY_RANGES.values()),
            {"task_id": 5},
        ],
    )
    warehouse = FolderWarehouse(spark, folder)
    for name in ("user_info", "analysis_task"):
        warehouse.table(name).write.saveAsTable(f"{catalog.namespace}.{name}")
    return warehouse


def _fail_once(monkeypatch, method_name: str, table_name: str) -> None:
    original = getattr(CatalogStore, method_name)

    def inject_failure(store, table, *args):
        if table.name != table_name:
            return original(store, table, *args)
        monkeypatch.undo()
        raise InjectedFailure(table_name)

    monkeypatch.setattr(CatalogStore, method_name, inject_failure)


def test_replacing_group_does_not_rewrite_other_date_partitions(spark, catalog):
    def write_and_list_files(load_name: str, *rows: tuple) -> set[str]:
        top_ads_df = create_literal_df(spark, AD_PROVINCE_TOP3.fields, rows)
        catalog.write(AD_PROVINCE_TOP3, top_ads_df, Load(load_name))
        return set(catalog.read(AD_PROVINCE_TOP3).inputFiles())

    before = write_and_list_files(
        "a", ("d1", "P", 1, 5), ("d1", "P", 2, 4), ("d1", "Q", 1, 3), ("d2", "P", 1, 2)
    )
    after = write_and_list_files("b", ("d1", "P", 9, 9))
    assert before & after == {file for file in before if "date=d2" in file} != set()
    published_df = spark.sql(
        f"SELECT date, province, ad_id FROM {catalog.namespace}.ad_province_top3"
    )
    assert collect_sorted_rows(published_df) == [
        ("d1", "P", 9),
        ("d1", "Q", 1),
        ("d2", "P", 1),
    ]


def test_merge_interrupted_after_being_recorded_is_applied_exactly_once(
    spark, catalog, monkeypatch
):
    counts_df = create_literal_df(
        spark, AD_USER_CLICK_COUNT.fields, [("", 1, 1, 5), ("o'/\\", 1, 1, 7)]
    )
    catalog.write(AD_USER_CLICK_COUNT, counts_df, Load("first"))
    _fail_once(monkeypatch, "_insert", AD_USER_CLICK_COUNT.name)
    with pytest.raises(InjectedFailure):
        catalog.write(AD_USER_CLICK_COUNT, counts_df, Load("second"))
    catalog.write(AD_USER_CLICK_COUNT, counts_df, Load("second"))
    assert collect_sorted_rows(catalog.read(AD_USER_CLICK_COUNT)) == [
        ("", 1, 1, 10),
        ("o'/\\", 1, 1, 14),
    ]
    assert [t.name for t in spark.catalog.listTables(catalog.namespace)] == [
        "ad_user_click_count"
    ]
    catalog.overwrite(AD_USER_CLICK_COUNT, counts_df.limit(0))
    assert catalog.read(AD_USER_CLICK_COUNT).isEmpty()


def test_bucketed_log_avoids_shuffle_and_splits_skewed_session(spark, catalog):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    unbucketed_df = session.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 4000) AS user_id",
        "string(user_id) AS session_id",
        "string(timestamp_seconds(id * 5)) AS action_time",
        "left(action_time, 10) AS date",
        "id % 5 AS click_category_id",
    )
    unbucketed_df = make_input_df(session, "user_visit_action", []).unionByName(
        unbucketed_df, allowMissingColumns=True
    )
    BucketedLog(16, busy_rows=1000).store(
        unbucketed_df, f"{catalog.namespace}.user_visit_action", "all"
    )
    bucketed_df = CatalogWarehouse(session, catalog.namespace).session_log()
    bucket = regexp_extract(input_file_name(), r"_(\d{5})\.c000", 1).alias("bucket")
    assert max(
        collect_sorted_rows(
            bucketed_df.select(bucket).groupBy("bucket").count(), "count"
        )
    ) < (6000,)

    users_df = make_input_df(
        session, "user_info", [{"user_id": n} for n in range(0, 4000, 3)]
    )
    tasks = [
        Task(1, date(1970, 1, 1), date(1970, 1, 2)),
        Task(2, *[date(1970, 1, 2)] * 2),
    ]
    audiences = [
        Audience(log_df, users_df, tasks) for log_df in (bucketed_df, unbucketed_df)
    ]

    def count_clicks_per_session(audience: Audience):
        activity_df = aggregate_audience_activity(audience.actions, audience.sessions)
        return activity_df.groupBy("task_id", "session_id").sum("click_count")

    for report in (Audience.all_actions, count_clicks_per_session):
        actual_df, expected_df = map(report, audiences)
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
        plan = (
            actual_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )
        *above_scans, _ = re.split(r"FileScan parquet \S*user_visit_action", plan)
        # Each log scan must feed a join or a complete aggregation before any exchange.
        stages = [fragment.rpartition("Exchange")[2] for fragment in above_scans]
        assert stages and all(
            "Join" in s or s.count("HashAggregate") >= 2 for s in stages
        )


def test_bucket_count_scales_with_log_size(spark):
    cores = spark.sparkContext.defaultParallelism
    layouts = [
        BucketedLog.sized_for(spark.range(cores * rows), 10) for rows in (0, 10, 55)
    ]
    assert [layout.buckets for layout in layouts] == [cores, cores, 6 * cores]
