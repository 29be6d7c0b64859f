"""Result tables for the session analysis and ad statistics jobs."""

from __future__ import annotations

from footfall.functions.buckets import BUCKET_COLUMNS
from footfall.sinks.store import WriteMode, Table
from footfall.sources.schemas import ACTION_FIELDS, AD_STAT_FIELDS, USER_COUNT_FIELDS


def counts(*names: str) -> dict[str, str]:
    """Return ``bigint`` field definitions for id or count columns."""
    return dict.fromkeys(names, "bigint")


def _task_partitioned_table(name: str, fields: dict[str, str]) -> Table:
    return Table(name, {"task_id": "bigint", **fields}, partition="task_id")


CATEGORY_COUNT_FIELDS = counts("category_id", "click_count", "order_count", "pay_count")
TREND_FIELDS = {
    "date": "string",
    "hour": "string",
    "minute": "string",
    **counts("ad_id", "click_count"),
}

SESSION_AGGR_STAT = Table(
    "session_aggr_stat",
    counts("task_id", "session_count") | dict.fromkeys(BUCKET_COLUMNS, "double"),
    partition="task_id",
    labels={column: column.partition("_")[2] for column in BUCKET_COLUMNS},
)
SESSION_RANDOM_EXTRACT = _task_partitioned_table(
    "session_random_extract",
    {
        "start_date": "date",
        "start_hour": "int",
        "draw": "int",
        "session_id": "string",
        "start_time": "string",
        "search_keywords": "string",
        "click_category_ids": "string",
    },
)
SESSION_DETAIL = _task_partitioned_table(
    "session_detail",
    {
        name: dtype
        for name, dtype in ACTION_FIELDS.items()
        if name not in ("date", "city_id")
    },
)
TOP10_CATEGORY = _task_partitioned_table("top10_category", CATEGORY_COUNT_FIELDS)
TOP10_CATEGORY_SESSION = _task_partitioned_table(
    "top10_category_session",
    {"category_id": "bigint", "session_id": "string", "click_count": "bigint"},
)
AUDIENCE_ACTION = _task_partitioned_table("audience_action", ACTION_FIELDS)
TASK_ACTION_QUARANTINE = _task_partitioned_table(
    "task_action_quarantine", {**ACTION_FIELDS, "reason": "string"}
)
TASK_STATUS = Table(
    "task_status",
    {
        "task_id": "bigint",
        "status": "string",
        **counts("session_count", "sample_rows", "category_rows", "top_session_rows"),
    },
    WriteMode.UPSERT_REPLACE,
    keys=("task_id",),
)

AD_BLACKLIST = Table(
    "ad_blacklist",
    {"user_id": "bigint", "banned_at": "timestamp"},
    WriteMode.INSERT_MISSING,
    keys=("user_id",),
    lookup="user_id",
)
AD_USER_CLICK_COUNT = Table(
    "ad_user_click_count",
    USER_COUNT_FIELDS,
    WriteMode.UPSERT_ADD,
    keys=("date", "user_id", "ad_id"),
    partition="date",
    lookup="user_id",
)
AD_STAT = Table(
    "ad_stat",
    AD_STAT_FIELDS,
    WriteMode.UPSERT_REPLACE,
    keys=("date", "province", "city", "ad_id"),
    partition="date",
)
# The job's own running totals. They overwrite ``ad_stat``, which may be seeded with imported rows.
AD_ACCEPTED_STAT = Table(
    "ad_accepted_stat",
    AD_STAT_FIELDS,
    WriteMode.UPSERT_ADD,
    keys=AD_STAT.keys,
    partition="date",
)
AD_PROVINCE_TOP3 = Table(
    "ad_province_top3",
    {"date": "string", "province": "string", **counts("ad_id", "click_count")},
    WriteMode.REPLACE_GROUPS,
    keys=("date", "province"),
    partition="date",
)
AD_CLICK_TREND = Table(
    "ad_click_trend",
    TREND_FIELDS,
    WriteMode.UPSERT_ADD,
    keys=("date", "hour", "minute", "ad_id"),
    partition="date",
    short_keys=("hour", "minute"),
)
AD_BLOCKED_CLICKS = Table(
    "ad_blocked_clicks",
    counts("user_id", "blocked_clicks"),
    WriteMode.UPSERT_ADD,
    keys=("user_id",),
)
AD_LINE_QUARANTINE = Table(
    "ad_line_quarantine",
    {
        "message_id": "bigint",
        "value": "string",
        "field_count": "int",
        "reason": "string",
    },
)
# History of all automatic bans, including those of users who were later unbanned.
AD_BAN = Table("ad_ban", AD_BLACKLIST.fields)
AD_MESSAGE_VERDICT = Table(
    "ad_message_verdict",
    {
        "message_id": "bigint",
        "settled_in": "int",
        "verdict": "string",
        "user_id": "bigint",
        "arrival_date": "date",
    },
    partition="arrival_date",
)

SESSION_REPORTS = (
    SESSION_AGGR_STAT,
    SESSION_RANDOM_EXTRACT,
    SESSION_DETAIL,
    TOP10_CATEGORY,
    TOP10_CATEGORY_SESSION,
)
AD_REPORTS = (
    AD_BLACKLIST,
    AD_USER_CLICK_COUNT,
    AD_STAT,
    AD_PROVINCE_TOP3,
    AD_CLICK_TREND,
)
