"""Fuzz the strict parsers against a plain Python reference using mutated synthetic values."""

from __future__ import annotations

import random
from datetime import datetime

from footfall.operators.actions import filter_rejected_rows, parse_actions
from footfall.operators.clicks import malformed_messages, parse_clicks
from tests.rows import (
    START,
    make_action,
    make_input_df,
    make_message,
    collect_sorted_rows,
)

_NOISE = [*"0123456789", *"-+:,. T\n\te٣", "", ""]


def damaged(text: str, rng: random.Random) -> str:
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position] + rng.choice(_NOISE) + text[position + rng.randrange(2) :]
        )
    return text


def is_number(text: str, max_digits: int) -> bool:
    return text.isascii() and text.isdigit() and len(text) <= max_digits


def is_id(text: str) -> bool:
    return is_number(text.removeprefix("-"), 18)


def is_time(text: str) -> bool:
    try:
        formatted = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").isoformat(" ")
    except ValueError:
        return False
    return text in (formatted, formatted.replace(" 0", " "))


def test_actions_are_parsed_or_rejected_with_first_error(spark):
    rng = random.Random(0)
    log = []
    expected_valid = []
    expected_rejected = []
    for i in range(5000):
        day = damaged(rng.choice(["2024-02-29", "1900-02-28", "0001-12-31"]), rng)
        time = damaged(f"{rng.choice([day, '2024-04-30'])} 23:50:59", rng)
        ids = damaged(f"-1,,{'9' * 18}", rng)
        raw_fields = {"date": day, "action_time": time, "pay_product_ids": ids}
        log.append(make_action("s", START, page_id=i, **raw_fields))
        tokens = [token for token in ids.split(",") if token]
        if not is_time(f"{day} 10:00:00"):
            expected_rejected.append((i, "bad_date"))
        elif not is_time(time):
            expected_rejected.append((i, "bad_time"))
        elif not all(map(is_id, tokens)):
            expected_rejected.append((i, "bad_list"))
        else:
            expected_valid.append((i, [int(token) for token in tokens]))
    log_df = make_input_df(spark, "user_visit_action", log)
    assert (
        collect_sorted_rows(parse_actions(log_df), "page_id", "pay_product_ids")
        == expected_valid
    )
    assert (
        collect_sorted_rows(filter_rejected_rows(log_df), "page_id", "reason")
        == expected_rejected
    )


def test_messages_are_parsed_or_reported_as_malformed(spark):
    rng = random.Random(1)
    expected_clicks = []
    expected_malformed = []
    line = f'1709553600172,省,"c,-7,{"9" * 18}'
    messages = [make_message(damaged(line, rng), START) for _ in range(5000)]
    for row in messages:
        fields = row["value"].split(",")
        if (
            len(fields) == 5
            and is_number(fields[0], 13)
            and all(map(is_id, fields[3:]))
        ):
            expected_clicks.append(
                (row["message_id"], *fields[1:3], *map(int, fields[3:]))
            )
        else:
            expected_malformed.append((row["message_id"], len(fields)))
    messages_df = make_input_df(spark, "ad_click_log", messages)
    parsed = collect_sorted_rows(
        parse_clicks(messages_df), "message_id", "province", "city", "user_id", "ad_id"
    )
    assert parsed == expected_clicks
    assert (
        collect_sorted_rows(
            malformed_messages(messages_df), "message_id", "field_count"
        )
        == expected_malformed
    )


def test_long_id_list_is_fully_validated(spark):
    long_list = ",".join(map(str, range(100_000)))
    log = [
        make_action("s", START, order_product_ids=long_list + suffix)
        for suffix in ("", "x")
    ]
    actions_df = parse_actions(make_input_df(spark, "user_visit_action", log))
    assert collect_sorted_rows(actions_df.selectExpr("size(order_product_ids)")) == [
        (100_000,)
    ]
