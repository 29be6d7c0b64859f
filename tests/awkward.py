"""Small edge-case tables covering ties, boundary values, duplicates and malformed values.

All data is synthetic, including the corrupt lines and the SQL injection attempt.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime
from pathlib import Path

from tests.rows import make_action, at, click, make_message, write_tables

_START = datetime(2024, 3, 6, 22, tzinfo=UTC)
_DAY = 86_400

_USERS = [-3, 0, *range(1, 25), 999_999_999_999_999_999]
_KEYWORDS = [
    "tea",
    "Tea",
    " tea ",
    "green tea",
    "",
    " ",
    "a,b",
    'q"\\\n\t',
    "é",
    "é",
    "😀",
]
_LISTS = ["1", "1,2", "2,1,1", "1,2,3", "1,2,3,4,12", ",3,,", ",", "", "-1,007", "-0"]
_PAUSES = [0, 0, 1, 1, 2, 3, 6, 9, 30, 31, 60, 600, 1799, 1800, 1801, 3600]
_PLACES = ["P1,C1", "P1,C2", "p1,C1", "P1 ,C1", "P2,C1", ",", "all,all", '省_a,"x']

_INVALID_VALUES = {
    "date": [
        None,
        "",
        "2024-3-7",
        "2024-02-30",
        "20240307",
        "2024-03-07\n",
        "２024-03-07",
    ],
    "session_id": [None, ""],
    "action_time": [
        None,
        "",
        "2024-03-07",
        "2024-03-07 24:00:00",
        "2024-03-07 23:59:60",
        "2024-03-07 7:5:09",
        "2024-03-07T07:05:09",
        "2024-03-07 07:05:09.5",
        "2024-03-07 07:05:09\n",
        "2023-02-29 07:05:09",
    ],
    "order_category_ids": ["1, 2", "1;2", "+1", "-", "1.0", "1\n", "1" * 19],
    "pay_product_ids": ["x", "1,,2-", "١"],
}
_MALFORMED_LINES = [
    None,
    "",
    ",,,,",
    "1,a,b,1",
    "1,a,b,1,2,",
    '1,"a,b",c,1,2',
    "-1,a,b,1,2",
    "17098272000000,a,b,1,2",
    "1,a,b, 1,2",
    "1,a,b,1,2\n",
    "1,a,b,1," + "9" * 19,
]
_DATES = {"startDate": ["2024-03-06"], "endDate": ["2024-03-11"]}
_TASKS = [
    _DATES | {"startAge": [20], "endAge": ["40"]},
    _DATES | {"targetPageFlow": ["1,2,2,3,99,1"], "other": None},
    {
        "startDate": ["2024-03-08", "ignored"],
        "endDate": ["2024-03-08"],
        "startAge": ["90"],
    },
    _DATES | {"professionals": ["cook,,Cook "], "sex": ["female"], "cities": []},
    _DATES | {"cities": ["x,茶"], "sex": [""], "targetPageFlow": ["2"]},
    {"startDate": ["2024-03-07"], "endDate": ["2024-03-09"], "keywords": ["tea,é,"]},
    {"startDate": ["0001-01-01"], "endDate": ["9999-12-31"], "categoryIds": ["012,-1"]},
    _DATES | {"keywords": [","]},
    {"startDate": ["2024-03-09"], "endDate": ["2024-03-07"]},
    _DATES | {"other": "not an array"},
    _DATES | {"endAge": [1.5]},
    _DATES | {"targetPageFlow": ["1, 2"]},
    _DATES | {"endDate": ["2024-03-11' or ''='"]},
    [_DATES],
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables. The data is deterministic for a given seed."""
    rng = random.Random(seed)
    task_params = [
        *map(json.dumps, _TASKS),
        None,
        "",
        json.dumps(_DATES) + " x",
        str(_DATES),
    ]
    statuses = [
        '{"product_status": %s}' % value for value in ("0", "1", '"1"', "1.5", "true")
    ]
    return write_tables(
        data_dir,
        user_visit_action=_generate_action_log(rng),
        audited_visit_action=_generate_action_log(random.Random(9)),
        ad_click_log=_generate_ad_feed(rng),
        analysis_task=[
            {"task_id": n - 1, "task_param": text} for n, text in enumerate(task_params)
        ],
        user_info=[
            {
                "user_id": user,
                "age": rng.choice([None, -1, 0, 19, 20, 30, 40, 41]),
                "professional": rng.choice(
                    [None, "", "cook", "cook", "Cook ", "unknown"]
                ),
                "city": rng.choice([None, "x", "X", "茶"]),
                "sex": rng.choice([None, "male", "female", "female", "all"]),
            }
            for user in _USERS[:-4]
        ],
        product_info=[
            {
                "product_id": n,
                "product_name": rng.choice([None, "mug"]),
                "extend_info": text,
            }
            for n, text in enumerate(
                [*statuses, None, '{"product_status": 1', f"[{statuses[0]}]"]
            )
        ],
        stored_ad_blacklist=[{"user_id": user} for user in (None, 2, 2, 5, 404)],
        stored_ad_user_count=[
            {
                "date": f"2024-03-0{day}",
                "user_id": user,
                "ad_id": 1,
                "click_count": clicks,
            }
            for day in (5, 7)
            for user, clicks in ((1, 99), (3, 100), (4, 150), (5, 150), (77, 150))
        ],
        stored_ad_stat=[
            {
                "date": day,
                "province": province,
                "city": "C1",
                "ad_id": ad,
                "click_count": 500,
            }
            for day in ("2024-03-01", "2024-03-07", "", "a/b*")
            for province in ("P1", "P1 ", "")
            for ad in range(1, 6)
        ],
    )


def _generate_action_log(rng: random.Random) -> list[dict]:
    def sample_or_none(probability: float, values: list) -> object:
        return rng.choice(values) if rng.random() < probability else None

    rows = []
    for session_index, num_actions in enumerate(
        [600, 61, 60, 31, *rng.choices(range(1, 13), k=150)]
    ):
        offset_seconds = (
            rng.randrange(4) * _DAY + rng.choice([0, 3599, 7190, 7200])
            if session_index
            else 0
        )
        session_user = sample_or_none(0.9, _USERS)
        for _ in range(num_actions):
            time = at(offset_seconds, _START)
            row = make_action(
                f"s{session_index}",
                time,
                user_id=sample_or_none(0.005, _USERS)
                or sample_or_none(0.9, [session_user]),
                page_id=sample_or_none(0.95, [1, 2, 2, 3, 4]),
                search_keyword=sample_or_none(0.4, _KEYWORDS),
                click_category_id=sample_or_none(0.5, [-1, *range(1, 14)]),
                click_product_id=sample_or_none(0.6, list(range(10))),
                order_category_ids=sample_or_none(0.3, _LISTS),
                order_product_ids=sample_or_none(0.3, _LISTS),
                pay_category_ids=sample_or_none(0.1, _LISTS),
                pay_product_ids=sample_or_none(0.2, _LISTS),
                city_id=sample_or_none(0.9, list(range(12))),
            )
            if rng.random() < 0.1:
                row["date"] = (
                    f"{at(rng.choice([-_DAY, _DAY, 2 * _DAY]), time):%Y-%m-%d}"
                )
            if rng.random() < 0.3:
                row["action_time"] = row["action_time"].replace(" 0", " ")
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
            offset_seconds += rng.choice(
                _PAUSES[: 4 + session_index % 13] if session_index else _PAUSES
            )
    for time in ("0001-01-01 0:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"):
        outlier_fields = {
            "session_id": "far off",
            "date": time[:10],
            "action_time": time,
        }
        rows += [row | outlier_fields for row in rows[:5]]
    for column, values in _INVALID_VALUES.items():
        rows += [rng.choice(rows) | {column: value} for value in values] * 2
    rng.shuffle(rows)
    return [*rows, {}, {}]


def _generate_ad_feed(rng: random.Random) -> list[dict]:
    delays = [0, 0, 0, 0.0005, 4.999, 5, -1, 3600, 3600.001, _DAY, 2 * _DAY]
    rows = []
    for user in _USERS:
        offset_seconds = rng.randrange(4) * _DAY + rng.choice([0, 5400, 7100])
        for _ in range(rng.choice([3, 19, 20, 60, 130, 260])):
            time = at(offset_seconds, _START)
            ad = 1 if rng.random() < 0.9 else rng.choice([-2, 2, 3, 4])
            rows.append(
                click(time, user, ad, rng.choice(_PLACES), at(rng.choice(delays), time))
            )
            offset_seconds += rng.choice([0, 0.001, 0.999, 1, 5, 30] * 5 + [30.001])
    for first_user, second_user in [(1, 2), (2, 3), (3, 4), (10, 11)]:
        for repetition in range(3):
            time = at(first_user * 100 + repetition, _START)
            rows += [click(time, first_user, 7), click(at(0.999, time), second_user, 7)]
    rows += [click(at(0, _START), user, 8) for user in _USERS]
    rows += [
        make_message(row["value"], at(60, row["arrival_time"]))
        for row in rng.sample(rows, 40)
    ]
    rows += [
        make_message(line, at(rng.randrange(3 * _DAY), _START))
        for line in _MALFORMED_LINES
    ]
    rows += [
        make_message("0,a\nb,c,007,-0", _START),
        make_message("9999999999999,a,b,1,1", _START),
    ]
    rng.shuffle(rows)
    return rows
