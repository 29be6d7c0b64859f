WITH steps AS (
    SELECT task_id, step::INT AS step, page_flow[step]::BIGINT AS page_id,
        page_flow[step - 1]::BIGINT AS from_page
    FROM (SELECT task_id, page_flow, generate_subscripts(page_flow, 1) AS step FROM tasks)
),
moves AS (
    SELECT task_id, page_id,
        lag(page_id) OVER (PARTITION BY task_id, session_id ORDER BY ts, page_id) AS from_page
    FROM (SELECT DISTINCT task_id, session_id, ts, page_id FROM audience_actions WHERE page_id IS NOT NULL)
),
counted AS (
    SELECT task_id, step, page_id,
        (SELECT count(*) FROM moves m
         WHERE m.task_id = s.task_id AND m.page_id = s.page_id
             AND (s.step = 1 OR m.from_page = s.from_page)) AS hits
    FROM steps s
)
SELECT *, hits / nullif(lag(hits) OVER (PARTITION BY task_id ORDER BY step), 0) AS rate FROM counted
