"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

ACTION_FIELDS = {
    "date": "string",
    "user_id": "bigint",
    "session_id": "string",
    "page_id": "bigint",
    "action_time": "string",
    "search_keyword": "string",
    "click_category_id": "bigint",
    "click_product_id": "bigint",
    "order_category_ids": "string",
    "order_product_ids": "string",
    "pay_category_ids": "string",
    "pay_product_ids": "string",
    "city_id": "bigint",
}

# A log bucketed by session has this extra column, which splits large sessions to reduce skew.
SUB_BUCKET_COLUMN = "lane"

USER_FIELDS = {
    "user_id": "bigint",
    "username": "string",
    "name": "string",
    "age": "int",
    "professional": "string",
    "city": "string",
    "sex": "string",
}

PRODUCT_FIELDS = {
    "product_id": "bigint",
    "product_name": "string",
    "extend_info": "string",
}

TASK_FIELDS = {
    "task_id": "bigint",
    "task_name": "string",
    "create_time": "string",
    "start_time": "string",
    "finish_time": "string",
    "task_type": "string",
    "task_status": "string",
    "task_param": "string",
}

MESSAGE_FIELDS = {
    "message_id": "bigint",
    "arrival_time": "timestamp",
    "message_key": "string",
    "value": "string",
}

# A live feed also includes each message's source partition.
FEED_FIELDS = {**MESSAGE_FIELDS, "feed_partition": "bigint"}

USER_COUNT_FIELDS = {
    "date": "string",
    "user_id": "bigint",
    "ad_id": "bigint",
    "click_count": "bigint",
}

AD_STAT_FIELDS = {
    "date": "string",
    "province": "string",
    "city": "string",
    "ad_id": "bigint",
    "click_count": "bigint",
}

INPUT_TABLES = {
    "user_visit_action": ACTION_FIELDS,
    "audited_visit_action": ACTION_FIELDS,
    "user_info": USER_FIELDS,
    "product_info": PRODUCT_FIELDS,
    "analysis_task": TASK_FIELDS,
    "ad_click_log": MESSAGE_FIELDS,
    "stored_ad_blacklist": {"user_id": "bigint"},
    "stored_ad_user_count": USER_COUNT_FIELDS,
    "stored_ad_stat": AD_STAT_FIELDS,
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
