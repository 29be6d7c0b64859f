"""Incremental loads of action log batches into the session and category tables.

A merge reads only the new batch and the target tables; it never reprocesses earlier batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, md5

from footfall.functions.clock import seconds_between
from footfall.operators.actions import parse_actions
from footfall.operators.categories import count_category_events
from footfall.operators.sessions import aggregate_sessions
from footfall.runtime import cached
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sinks.tables import CATEGORY_COUNT_FIELDS, counts

# ``home_date`` is a session's earliest log date in the first batch containing it. It never changes.
SESSION = Table(
    "session_summary",
    {
        "session_id": "string",
        "user_id": "bigint",
        "start_time": "timestamp",
        "end_time": "timestamp",
        **counts("visit_length", "step_length", "keyword_count", "category_count"),
        "last_date": "date",
        "home_date": "date",
    },
    WriteMode.UPSERT_REPLACE,
    keys=("session_id",),
    lookup="session_id",
)
# One row per distinct keyword or category in a session, so that each is counted only once without
# storing the full set in the session row.
SESSION_INTEREST = Table(
    "session_interest",
    {"home_date": "date", "session_id": "string", "kind": "string", "digest": "string"},
    WriteMode.INSERT_MISSING,
    keys=("home_date", "session_id", "kind", "digest"),
    partition="home_date",
)
DAILY_CATEGORY = Table(
    "daily_category",
    {"action_date": "date", **CATEGORY_COUNT_FIELDS, "late_count": "bigint"},
    WriteMode.UPSERT_ADD,
    keys=("action_date", "category_id"),
    partition="action_date",
)


def deliveries(
    log: DataFrame, split_dates: Sequence[date]
) -> Iterator[tuple[DataFrame, Load]]:
    """Split a stored log by log date; each of the ascending ``split_dates`` starts a new batch."""
    for start, end in pairwise([None, *split_dates, None]):
        batch_df = (
            log if start is None else log.filter(col("date") >= start.isoformat())
        )
        batch_df = (
            batch_df if end is None else batch_df.filter(col("date") < end.isoformat())
        )
        yield batch_df, Load(
            f"filed from {start or 'the start'} up to {end or 'the end'}"
        )


def merge_sessions(log: DataFrame, load: Load, store: Store) -> None:
    """Upsert the batch's sessions, inserting new ones and extending existing ones.

    Sessions are looked up by key; only a very large batch triggers a full table scan. Reads of
    the much larger interest table are pruned to those sessions' ``home_date`` partitions.

    Every attempt inserts missing interests first and then recounts them from the table. This
    prevents double counting even if a merge fails and other batches are loaded before the retry.
    """
    with cached(_aggregate_actions(parse_actions(log))) as summary_df:
        spans_df = summary_df.filter("kind = 'span'")
        existing_df = store.read(SESSION, matching=spans_df.select("session_id"))
        with cached(_merge_session_spans(existing_df, spans_df)) as sessions_df:
            keys_df = sessions_df.select("home_date", "session_id")
            if not store.has_load(SESSION, load):
                batch_interests_df = summary_df.filter("kind <> 'span'").withColumn(
                    "digest", md5("interest")
                )
                store.write(
                    SESSION_INTEREST,
                    batch_interests_df.join(keys_df, "session_id"),
                    Load.unique(),
                )
            interests_df = store.read(
                SESSION_INTEREST,
                collect_partition_values(keys_df, "home_date"),
                keys_df,
            )
            store.write(SESSION, _with_interest_counts(sessions_df, interests_df), load)


def _aggregate_actions(actions_df: DataFrame) -> DataFrame:
    """Aggregate each session in one pass into a span row and one row per keyword or category."""
    stack_args = "'span', 'all', 'keyword', search_keyword, 'category', string(click_category_id)"
    return aggregate_sessions(
        actions_df.selectExpr(
            "*", f"stack(3, {stack_args}) AS (kind, interest)"
        ).filter("interest <> ''"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        within=["kind", "interest"],
    )


def _merge_session_spans(existing_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(spans_df, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            expr("min(user_id) AS user_id"),
            expr("min(start_time) AS start_time"),
            expr("max(end_time) AS end_time"),
            expr("sum(step_length) AS step_length"),
            expr("max(last_date) AS last_date"),
            expr("coalesce(min(home_date), min(first_date)) AS home_date"),
        )
        .withColumn("visit_length", seconds_between("start_time", "end_time"))
    )


def _with_interest_counts(sessions_df: DataFrame, interests_df: DataFrame) -> DataFrame:
    counts_df = interests_df.groupBy("session_id").agg(
        expr("count_if(kind = 'keyword') AS keyword_count"),
        expr("count_if(kind = 'category') AS category_count"),
    )
    return sessions_df.join(counts_df, "session_id", "left").fillna(
        0, counts_df.columns[1:]
    )


def merge_categories(log: DataFrame, load: Load, store: Store) -> None:
    """Add the batch's category counts to the daily totals by event date."""
    counts_df = count_category_events(
        parse_actions(log),
        [expr("to_date(action_time) AS action_date")],
        expr("count_if(date > to_date(action_time)) AS late_count"),
    )
    store.write(DAILY_CATEGORY, counts_df, load)
