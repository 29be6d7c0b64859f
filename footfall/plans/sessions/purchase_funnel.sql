WITH searched AS (SELECT session_id, min(ts) AS since FROM actions WHERE is_search GROUP BY 1),
clicked AS (
    SELECT session_id, min(ts) AS since FROM actions JOIN searched USING (session_id)
    WHERE click_category_id IS NOT NULL AND ts >= searched.since GROUP BY 1
),
ordered AS (
    SELECT session_id, min(ts) AS since FROM actions JOIN clicked USING (session_id)
    WHERE is_order AND ts >= clicked.since GROUP BY 1
),
settled AS (
    SELECT session_id, min(ts) AS since FROM actions JOIN ordered USING (session_id)
    WHERE is_payment AND ts >= ordered.since GROUP BY 1
)
SELECT start_time::DATE AS start_date, count(*) AS sessions, count(searched.since) AS searched,
    count(clicked.since) AS clicked, count(ordered.since) AS ordered, count(settled.since) AS paid
FROM sessions
LEFT JOIN searched USING (session_id)
LEFT JOIN clicked USING (session_id)
LEFT JOIN ordered USING (session_id)
LEFT JOIN settled USING (session_id)
GROUP BY 1
