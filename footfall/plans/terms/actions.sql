-- Every row of the log with its parsed date and time, its list entries and its first fault.
checked_log AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
             THEN try_strptime(date, '%Y-%m-%d')::DATE END AS filed,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                  AND action_time >= '0001'
             THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
        regexp_extract_all(coalesce(order_category_ids, ''), '[^,]+') AS order_categories,
        regexp_extract_all(coalesce(order_product_ids, ''), '[^,]+') AS order_products,
        regexp_extract_all(coalesce(pay_category_ids, ''), '[^,]+') AS pay_categories,
        regexp_extract_all(coalesce(pay_product_ids, ''), '[^,]+') AS pay_products,
        CASE WHEN filed IS NULL THEN 'bad_date'
             WHEN coalesce(session_id, '') = '' THEN 'no_session'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN len(list_filter(order_categories || order_products || pay_categories || pay_products,
                                  lambda entry: NOT regexp_full_match(entry, '-?\d{1,18}'))) > 0
             THEN 'bad_list' END AS reason
    FROM user_visit_action
),
actions AS (
    SELECT *,
        coalesce(search_keyword <> '', false) AS is_search,
        len(order_categories) > 0 AS is_order,
        len(pay_categories) > 0 AS is_payment
    FROM checked_log
    WHERE reason IS NULL
),
sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
        date_diff('second', min(ts), max(ts)) AS visit_length, count(*) AS step_length,
        bool_or(is_payment) AS paid
    FROM actions
    GROUP BY session_id
),
buckets(measure, bucket, low, high) AS (
    VALUES ('visit', '1s_3s', 0, 3), ('visit', '4s_6s', 4, 6), ('visit', '7s_9s', 7, 9),
        ('visit', '10s_30s', 10, 30), ('visit', '30s_60s', 31, 60), ('visit', '1m_3m', 61, 180),
        ('visit', '3m_10m', 181, 600), ('visit', '10m_30m', 601, 1800), ('visit', '30m', 1801, 1e18),
        ('step', '1_3', 1, 3), ('step', '4_6', 4, 6), ('step', '7_9', 7, 9),
        ('step', '10_30', 10, 30), ('step', '30_60', 31, 60), ('step', '60', 61, 1e18)
),
category_events AS (
    SELECT session_id, filed, ts, click_category_id AS category_id, 1 AS clicks, 0 AS orders, 0 AS pays
    FROM actions WHERE click_category_id IS NOT NULL
    UNION ALL
    SELECT session_id, filed, ts, unnest(order_categories)::BIGINT, 0, 1, 0 FROM actions
    UNION ALL
    SELECT session_id, filed, ts, unnest(pay_categories)::BIGINT, 0, 0, 1 FROM actions
),
page_views AS (
    SELECT DISTINCT session_id, ts, page_id FROM actions WHERE page_id IS NOT NULL
)
