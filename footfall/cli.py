"""Command-line interface for the batch jobs, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.files import HadoopFileSystem
from footfall.functions.literals import create_literal_df
from footfall.jobs import (
    action_loads,
    action_log,
    ad_loads,
    ad_stats,
    purge,
    session_analysis,
)
from footfall.jobs.catalog_reports import refresh_reports
from footfall.operators.blacklist import DAILY_LIMIT
from footfall.operators.sampling import DEFAULT_SEED
from footfall.plans.catalog import discover_queries
from footfall.runtime import build_session
from footfall.sinks.bucketed_log import BucketedLog
from footfall.sinks.catalog import CatalogStore
from footfall.sinks.export import export_tables
from footfall.sinks.jdbc import JdbcStore, read_database_table
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Load, Store
from footfall.sinks.tables import AD_REPORTS, AD_USER_CLICK_COUNT, SESSION_REPORTS
from footfall.sources.feeds import action_files, kafka_feed, line_files, message_files
from footfall.sources.schemas import ACTION_FIELDS, MESSAGE_FIELDS
from footfall.sources.tasks import TaskError, get_task
from footfall.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    Warehouse,
    read_parquet,
)
from footfall.streaming import actions as action_streams
from footfall.streaming import ad_stats as ad_streams
from footfall.streaming import archive, bursts, conversions, feed_health, trends
from footfall.streaming.holdback import HoldBack
from footfall.streaming.progress import STREAM_DELIVERY, BatchProgressLog
from footfall.streaming.runner import StreamConfig, await_all_queries
from footfall.streaming.watch import Watch

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_REPORTS = {table.name: table for table in (*SESSION_REPORTS, *AD_REPORTS)}
_AD_LOADS = {
    "all": ad_stats.apply_messages,
    "user-counts": ad_loads.add_user_counts,
    "region-counts": ad_loads.overwrite_region_counts,
    "offenders": ad_loads.add_offenders,
    "top-ads": ad_loads.replace_top_ads,
}
_ACTION_LOADS = {
    "sessions": action_loads.merge_sessions,
    "categories": action_loads.merge_categories,
}
_AD_STREAMS = {
    "trend": trends.start_click_trend,
    "last-hour": trends.start_last_hour_trend,
    "filtered-totals": ad_streams.start_filtered_stats,
    "closing-totals": ad_streams.start_closing_stats,
    "distinct-clicks": archive.start_deduplication,
    "bursts": bursts.start_bursts,
    "health": feed_health.start_feed_health,
}
_ACTION_STREAMS = {
    "distribution": action_streams.start_session_distribution,
    "top-categories": action_streams.start_hourly_top_categories,
}


def _read_jdbc_properties(options: Options) -> dict[str, str]:
    return (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    if options.inputs.startswith("catalog:"):
        return CatalogWarehouse(spark, options.inputs.removeprefix("catalog:"))
    return FolderWarehouse(spark, options.inputs)


def _store(spark: SparkSession, options: Options) -> Store:
    if options.output.startswith("jdbc:"):
        return JdbcStore(spark, options.output, _read_jdbc_properties(options))
    if options.output.startswith("catalog:"):
        return CatalogStore(spark, options.output.removeprefix("catalog:"))
    return ParquetStore(spark, options.output)


def _read_feed(spark: SparkSession, options: Options) -> DataFrame:
    if options.feed.startswith("kafka://"):
        brokers, _, topics = options.feed.removeprefix("kafka://").partition("/")
        settings = (
            json.loads(options.broker_options.read_text())
            if options.broker_options
            else {}
        )
        if options.delivery_size:
            settings["maxOffsetsPerTrigger"] = str(options.delivery_size)
        return kafka_feed(spark, brokers, topics.split(","), settings)
    if options.feed.startswith("text:"):
        return line_files(
            spark, options.feed.removeprefix("text:"), options.delivery_size
        )
    return message_files(spark, options.feed, options.delivery_size)


def _build_schedule(
    options: Options, progress_log: BatchProgressLog | None = None
) -> StreamConfig:
    interval = None if options.catch_up else options.every
    return StreamConfig(
        options.checkpoints, interval, options.state_partitions, progress_log
    )


def _build_load(spark: SparkSession, options: Options) -> Load:
    return Load(
        options.load_name or HadoopFileSystem(spark, options.files).uri(options.files)
    )


def _run_session_reports(spark: SparkSession, options: Options) -> None:
    """Publish the five session reports for one task or for all pending tasks."""
    warehouse = _create_warehouse(spark, options)
    if options.task_database:
        tasks_df = read_database_table(
            spark, options.task_database, "task", _read_jdbc_properties(options)
        )
    else:
        tasks_df = warehouse.tasks()
    if options.task is None:
        session_analysis.run_open_tasks(
            tasks_df, warehouse, _store(spark, options), options.seed
        )
    else:
        task = get_task(tasks_df, options.task)
        session_analysis.run_task(task, warehouse, _store(spark, options), options.seed)


def _run_ad_stats(spark: SparkSession, options: Options) -> None:
    """Keep the blacklist, user and regional totals, top ads and per-minute trend up to date."""
    feed_df = _read_feed(spark, options)
    store = _store(spark, options)
    reports = ad_stats.ALL_REPORTS + (ad_stats.AUDIT_TRAIL if options.audit else ())
    watch = None if options.shared_totals else Watch(options.retention_days)
    max_wait = None if options.max_wait is None else timedelta(seconds=options.max_wait)
    hold_back = HoldBack(options.partitions, max_wait) if options.partitions else None
    config = _build_schedule(options, BatchProgressLog(store))
    await_all_queries(
        ad_streams.start_ad_stats(
            feed_df, store, config, options.limit, reports, watch, hold_back
        )
    )
    if options.end_of_feed:
        ad_streams.finish_ad_stats(store, config, options.limit, reports)
    config.log.wait()


def _show_batches(spark: SparkSession, options: Options) -> None:
    """Show the ad job's latest micro-batches: message count, duration and whether they lagged."""
    progress_df = _store(spark, options).read(STREAM_DELIVERY)
    progress_df.orderBy("started_at", ascending=False).show(truncate=False)


def _unban_users(spark: SparkSession, options: Options) -> None:
    """Remove users from the blacklist without resetting their click totals."""
    users_df = create_literal_df(spark, {"user_id": "bigint"}, zip(options.users or []))
    ad_stats.pardon(_store(spark, options), None if options.everybody else users_df)


def _load_counts(spark: SparkSession, options: Options) -> None:
    """Add pre-aggregated click counts to the per-user totals without updating the blacklist."""
    counts_df = read_parquet(spark, options.files, AD_USER_CLICK_COUNT.fields)
    ad_loads.add_counted_clicks(
        counts_df, _build_load(spark, options), _store(spark, options)
    )


def _refresh_reports(spark: SparkSession, options: Options) -> None:
    """Append a batch to a catalog's action log and recompute the affected session reports."""
    log_df = read_parquet(spark, options.files, ACTION_FIELDS)
    load_name = _build_load(spark, options).source
    refresh_reports(options.namespace, log_df, load_name, BucketedLog(options.buckets))


def _import_state(spark: SparkSession, options: Options) -> None:
    """Bootstrap the ad tables from a legacy system's blacklist and totals."""
    ad_stats.import_stored_state(
        _create_warehouse(spark, options), _store(spark, options)
    )


def _load_ads(spark: SparkSession, options: Options) -> None:
    """Merge archived ad messages into all ad tables (a backfill) or into one of them."""
    messages_df = read_parquet(spark, options.files, MESSAGE_FIELDS)
    _AD_LOADS[options.into](
        messages_df, _build_load(spark, options), _store(spark, options)
    )


def _load_actions(spark: SparkSession, options: Options) -> None:
    """Merge an action log batch into the session table or the daily category table."""
    log_df = read_parquet(spark, options.files, ACTION_FIELDS)
    _ACTION_LOADS[options.into](
        log_df, _build_load(spark, options), _store(spark, options)
    )


def _stream_ads(spark: SparkSession, options: Options) -> None:
    """Run additional streaming reports on the ad feed."""
    feed_df = _read_feed(spark, options)
    store = _store(spark, options)
    await_all_queries(
        *[
            _AD_STREAMS[name](feed_df, store, _build_schedule(options))
            for name in options.reports
        ]
    )


def _stream_actions(spark: SparkSession, options: Options) -> None:
    """Run streaming reports on the action log."""
    log_df = action_files(spark, options.actions)
    store = _store(spark, options)
    await_all_queries(
        *[
            _ACTION_STREAMS[name](log_df, store, _build_schedule(options))
            for name in options.reports
        ]
    )


def _stream_conversions(spark: SparkSession, options: Options) -> None:
    """Track which ad clicks convert to orders."""
    feed_df = _read_feed(spark, options)
    log_df = action_files(spark, options.actions)
    await_all_queries(
        conversions.start_conversions(
            feed_df, log_df, _store(spark, options), _build_schedule(options)
        )
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Archive the ad feed as typed click records, partitioned by date."""
    await_all_queries(
        *archive.start_archive(
            _read_feed(spark, options), options.folder, _build_schedule(options)
        )
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest new JSON Lines action log files into a typed table partitioned by date."""
    action_log.ingest_files(spark, options.files, options.folder)


def _export(spark: SparkSession, options: Options) -> None:
    """Export result tables as plain Parquet directories that other tools can read."""
    tables = [_REPORTS[name] for name in options.tables or _REPORTS]
    export_tables(_store(spark, options), tables, options.folder)


def _purge(spark: SparkSession, options: Options) -> None:
    """Write copies of the logs and click totals that exclude deleted accounts."""
    purge.purge(_create_warehouse(spark, options), options.folder).show(truncate=False)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and show or save its result."""
    result_df = discover_queries()[options.name](spark, options.folder)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    parsers = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("inputs", "output", "feed", "actions", "schedule", "load")
    }
    parsers["inputs"].add_argument(
        "--inputs", required=True, help="folder of Parquet tables, or catalog:DATABASE"
    )
    parsers["output"].add_argument(
        "--output", required=True, help="folder, jdbc: address, or catalog:DATABASE"
    )
    parsers["output"].add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file of connection properties, such as the user",
    )
    parsers["feed"].add_argument(
        "--feed",
        required=True,
        help="kafka://BROKERS/TOPICS, a folder of Parquet messages, or text:FOLDER of plain lines",
    )
    parsers["feed"].add_argument(
        "--broker-options",
        type=Path,
        help="JSON file of Kafka options, such as kafka.group.id",
    )
    parsers["feed"].add_argument(
        "--delivery-size",
        type=int,
        help="most messages (broker) or files (folder) per delivery",
    )
    parsers["actions"].add_argument(
        "--actions", required=True, help="folder of Parquet log files"
    )
    parsers["schedule"].add_argument(
        "--checkpoints", required=True, help="folder on shared storage"
    )
    parsers["schedule"].add_argument(
        "--every", default="5 seconds", help="time between deliveries"
    )
    parsers["schedule"].add_argument(
        "--catch-up", action="store_true", help="work off what has arrived, then stop"
    )
    parsers["schedule"].add_argument(
        "--state-partitions",
        type=int,
        help="of a new stream's state; default: one per core",
    )
    parsers["load"].add_argument(
        "--load-name", help="a name is taken once; default: the full path"
    )
    return parsers


def _add_ad_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--limit", type=int, default=DAILY_LIMIT, help="clicks per ad and day"
    )
    parser.add_argument(
        "--audit", action="store_true", help="also keep every ban and verdict"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="of the feed; messages wait for the slowest of them",
    )
    parser.add_argument(
        "--max-wait", type=int, help="seconds to wait for a silent partition"
    )
    parser.add_argument(
        "--end-of-feed",
        action="store_true",
        help="after catching up, settle all that still waits",
    )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--retention-days", type=int, help="keep state only for so many past days"
    )
    group.add_argument(
        "--shared-totals",
        action="store_true",
        help="others add to the totals too; keep no state",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Command, *option_groups: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in option_groups]
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    analyse_parser = add_command("analyse", _run_session_reports, "inputs", "output")
    analyse_parser.add_argument(
        "--task", type=int, help="task id; without it, all open tasks"
    )
    analyse_parser.add_argument(
        "--task-database", help="jdbc: address of a database with a task table"
    )
    analyse_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the sample"
    )

    refresh_parser = add_command("refresh-reports", _refresh_reports, "load")
    refresh_parser.add_argument(
        "namespace", help="database with the tables user_info and analysis_task"
    )
    refresh_parser.add_argument("files", help="Parquet file or folder")
    refresh_parser.add_argument(
        "--buckets", type=int, default=BucketedLog.buckets, help="of a new log"
    )

    _add_ad_job_options(
        add_command("ad-stats", _run_ad_stats, "feed", "output", "schedule")
    )
    add_command("deliveries", _show_batches, "output")
    unban_group = add_command(
        "pardon", _unban_users, "output"
    ).add_mutually_exclusive_group(required=True)
    unban_group.add_argument("--users", nargs="+", type=int, help="their ids")
    unban_group.add_argument("--everybody", action="store_true")
    add_command("load-counts", _load_counts, "output", "load").add_argument(
        "files", help="Parquet totals"
    )
    add_command("import-state", _import_state, "inputs", "output")

    for name, handler, loaders in [
        ("load-ads", _load_ads, _AD_LOADS),
        ("load-actions", _load_actions, _ACTION_LOADS),
    ]:
        load_parser = add_command(name, handler, "output", "load")
        load_parser.add_argument("into", choices=loaders)
        load_parser.add_argument("files", help="Parquet file or folder")

    watch_parser = add_command("watch-ads", _stream_ads, "feed", "output", "schedule")
    watch_parser.add_argument("reports", nargs="+", choices=_AD_STREAMS)
    watch_parser = add_command(
        "watch-actions", _stream_actions, "actions", "output", "schedule"
    )
    watch_parser.add_argument("reports", nargs="+", choices=_ACTION_STREAMS)
    add_command(
        "watch-conversions",
        _stream_conversions,
        "feed",
        "actions",
        "output",
        "schedule",
    )

    add_command("archive", _archive, "feed", "schedule").add_argument(
        "folder", help="where to write"
    )
    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("files", help="folder in which the log files arrive")
    ingest_parser.add_argument("folder", help="where to write")

    export_parser = add_command("export", _export, "output")
    export_parser.add_argument("folder", help="where to write")
    export_parser.add_argument(
        "--tables", nargs="+", choices=_REPORTS, help="default: all ten"
    )
    add_command("purge", _purge, "inputs").add_argument("folder", help="where to write")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("folder", help="folder of Parquet tables")
    query_parser.add_argument(
        "--save", help="new folder to write the result to as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(build_session("footfall"), options)
    except TaskError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
