SELECT category_id, sum(clicks)::BIGINT AS click_count, sum(orders)::BIGINT AS order_count,
    sum(pays)::BIGINT AS pay_count, count(DISTINCT session_id) AS session_count,
    row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
        AS category_rank
FROM category_events
GROUP BY category_id
