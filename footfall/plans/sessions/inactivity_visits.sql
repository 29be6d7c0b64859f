WITH seconds AS (
    SELECT session_id, ts, count(*) AS steps,
        coalesce(ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts) > INTERVAL 1800 SECOND, true)
            AS opens
    FROM actions
    GROUP BY session_id, ts
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY ts) AS visit_no FROM seconds
)
SELECT session_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, sum(steps)::BIGINT AS step_length
FROM numbered
GROUP BY ALL
