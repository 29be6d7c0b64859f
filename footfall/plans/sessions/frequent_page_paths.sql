WITH RECURSIVE trails AS MATERIALIZED (
    SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS place
    FROM (
        SELECT * FROM page_views
        QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id)
    )
),
needed AS (SELECT greatest(5, (count(*) * 5 + 9999) // 10000) FROM sessions),
-- Every occurrence of a frequent path, grown by one page at a time.
occurrences(session_id, place, path, path_length) AS (
    SELECT session_id, place, page_id::VARCHAR, 1 FROM trails
    UNION ALL
    SELECT t.session_id, t.place, o.path || ',' || t.page_id, o.path_length + 1
    FROM occurrences o JOIN trails t ON t.session_id = o.session_id AND t.place = o.place + 1
    QUALIFY count(DISTINCT t.session_id) OVER (PARTITION BY o.path, t.page_id) >= (FROM needed)
)
SELECT path, path_length, count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (paid) AS paying_sessions
FROM occurrences JOIN sessions USING (session_id)
WHERE path_length >= 3
GROUP BY ALL
