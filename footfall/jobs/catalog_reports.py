"""Incremental refresh of the action log and session reports in a catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from footfall.functions.literals import create_literal_df
from footfall.jobs.session_analysis import run_tasks
from footfall.operators.actions import filter_valid_rows
from footfall.sinks.bucketed_log import BucketedLog, list_stored_deliveries
from footfall.sinks.catalog import CatalogStore
from footfall.sinks.store import Store, Table
from footfall.sources.tasks import Task, get_runnable_tasks
from footfall.sources.warehouse import CatalogWarehouse

REPORT_RUN = Table("report_run", {"delivery": "string", "run": "int"})
TASK_RUN = Table("task_run", {"task_id": "bigint", "written_by": "int"})


def refresh_reports(
    namespace: str,
    delivery_df: DataFrame,
    delivery_name: str,
    layout: BucketedLog = BucketedLog(),
) -> int:
    """Ingest a named delivery of the raw log into a namespace and recompute stale reports.

    The namespace must contain ``user_info`` and ``analysis_task``. Valid actions are written to its
    ``user_visit_action`` table. A task is run if it has no report yet or its date range includes a
    date in the delivery; ``task_run`` then records this run's number, which is also returned.

    A failed run resumes on retry, and any later run also recomputes the tasks it left stale.
    Reapplying a fully processed delivery is a no-op.
    """
    spark = delivery_df.sparkSession
    log_table = f"{namespace}.user_visit_action"
    warehouse = CatalogWarehouse(spark, namespace)
    store = CatalogStore(spark, namespace)
    run_by_delivery, run_by_task = (
        dict(store.read(table).collect()) for table in (REPORT_RUN, TASK_RUN)
    )
    if delivery_name not in run_by_delivery:
        layout.store(
            filter_valid_rows(delivery_df),
            log_table,
            delivery_name,
            keys_like=delivery_df,
        )
        run_by_delivery[delivery_name] = len(run_by_delivery) + 1
        _replace(store, REPORT_RUN, run_by_delivery.items())
    changes = [
        (date, run_by_delivery.get(name, 0))
        for date, name in list_stored_deliveries(spark, log_table)
    ]
    current_run = len(run_by_delivery)

    def is_stale(task: Task) -> bool:
        start_date = task.start_date.isoformat()
        end_date = task.end_date.isoformat()
        latest_run = max(
            (run for date, run in changes if start_date <= date <= end_date), default=1
        )
        return run_by_task.get(task.task_id, 0) < latest_run

    stale_tasks = list(filter(is_stale, get_runnable_tasks(warehouse.tasks())))
    for analysis in run_tasks(stale_tasks, warehouse, store, is_valid=True):
        run_by_task |= dict.fromkeys(analysis.task_ids, current_run)
        _replace(store, TASK_RUN, run_by_task.items())
    return current_run


def _replace(store: Store, table: Table, rows: Iterable[tuple]) -> None:
    store.overwrite(table, create_literal_df(store.spark, table.fields, rows))
