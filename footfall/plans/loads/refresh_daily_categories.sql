SELECT ts::DATE AS action_date, category_id, sum(clicks)::BIGINT AS click_count,
    sum(orders)::BIGINT AS order_count, sum(pays)::BIGINT AS pay_count,
    count(*) FILTER (filed > ts::DATE) AS late_count
FROM category_events
GROUP BY ALL
