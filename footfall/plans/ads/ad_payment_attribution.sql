WITH credited AS (
    SELECT user_id, ts, first(ad_id ORDER BY click_time DESC, ad_id) AS ad_id
    FROM (SELECT DISTINCT user_id, ts FROM actions WHERE is_payment) JOIN unlisted_clicks USING (user_id)
    WHERE click_time BETWEEN ts - INTERVAL 3600 SECOND AND ts
    GROUP BY user_id, ts
)
SELECT ad_id, click_count, count(ts) AS purchases, count(DISTINCT user_id) AS buyers
FROM (SELECT ad_id, count(*) AS click_count FROM unlisted_clicks GROUP BY ad_id)
LEFT JOIN credited USING (ad_id)
GROUP BY ALL
