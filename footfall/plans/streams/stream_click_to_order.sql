SELECT message_id, c.user_id, ad_id, click_time, ts AS first_order_time
FROM clicks c
ASOF JOIN (SELECT DISTINCT user_id, ts FROM actions WHERE is_order) o
    ON o.user_id = c.user_id AND click_time <= ts
WHERE ts <= click_time + INTERVAL 1800 SECOND
