WITH per_user AS (
    SELECT ad_id, date_trunc('minute', click_time) AS minute_start, user_id, count(*) AS n
    FROM clicks
    GROUP BY ALL
)
SELECT ad_id, minute_start, sum(n)::BIGINT AS click_count,
    coalesce(sum(sum(n)) OVER (
        PARTITION BY ad_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)::BIGINT AS previous_hour_count,
    count(*) AS user_count, max(n) AS top_user_clicks
FROM per_user
GROUP BY ad_id, minute_start
QUALIFY click_count >= 10 AND 12 * click_count > previous_hour_count
