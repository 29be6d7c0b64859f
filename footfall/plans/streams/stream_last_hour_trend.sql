SELECT date, strftime(click_time, '%H') AS hour, strftime(click_time, '%M') AS minute, ad_id,
    count(*) AS click_count
FROM clicks
WHERE arrival_time >= (
    SELECT time_bucket(INTERVAL 10 SECOND, max(arrival_time)) + INTERVAL 10 SECOND - INTERVAL 60 MINUTE
    FROM ad_click_log
)
GROUP BY ALL
