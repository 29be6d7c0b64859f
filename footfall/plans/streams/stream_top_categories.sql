WITH hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, category_id, sum(clicks)::BIGINT AS click_count,
        sum(orders)::BIGINT AS order_count, sum(pays)::BIGINT AS pay_count
    FROM category_events
    GROUP BY ALL
)
SELECT hour_start, category_id,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS category_rank,
    click_count, order_count, pay_count
FROM hours
QUALIFY category_rank <= 10
