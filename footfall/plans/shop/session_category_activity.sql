SELECT session_id, category_id, sum(clicks)::BIGINT AS click_count, sum(orders)::BIGINT AS order_count,
    sum(pays)::BIGINT AS pay_count, min(ts) AS first_time
FROM category_events
GROUP BY ALL
