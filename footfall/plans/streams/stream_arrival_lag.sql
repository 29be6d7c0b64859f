WITH lags AS (
    SELECT m.arrival_time, epoch_us(m.arrival_time) // 1000 - epoch_ms(click_time) AS lag_ms,
        count(*) OVER (PARTITION BY time_bucket(INTERVAL 5 SECOND, m.arrival_time)) AS batch
    FROM ad_click_log m LEFT JOIN clicks USING (message_id)
)
SELECT date_trunc('hour', arrival_time) AS hour_start, count(*) AS messages,
    count(*) FILTER (lag_ms IS NULL) AS malformed, count(*) FILTER (lag_ms < 0) AS early_clicks,
    count(*) FILTER (lag_ms > 3600000) AS late_clicks, max(lag_ms) AS max_lag_ms, max(batch) AS peak_batch
FROM lags
GROUP BY ALL
