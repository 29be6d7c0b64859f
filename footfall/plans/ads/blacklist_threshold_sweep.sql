WITH thresholds AS (SELECT unnest([10, 20, 50, 100, 200]) AS threshold),
swept AS (
    SELECT threshold, user_id, min(interval_end) AS banned_at
    FROM thresholds JOIN click_totals ON total > threshold
    GROUP BY ALL
)
SELECT threshold, count(DISTINCT user_id) AS banned_users,
    count(*) FILTER (interval_end > banned_at) AS blocked_clicks,
    (SELECT count(*) FROM unlisted_clicks) - blocked_clicks AS accepted_clicks
FROM thresholds LEFT JOIN swept USING (threshold) LEFT JOIN unlisted_clicks USING (user_id)
GROUP BY threshold
