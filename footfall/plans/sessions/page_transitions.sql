WITH moves AS (
    SELECT session_id, page_id AS from_page, lead(page_id) OVER in_order AS to_page,
        date_diff('second', ts, lead(ts) OVER in_order) AS seconds
    FROM page_views
    WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, page_id)
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
    avg(seconds) AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
