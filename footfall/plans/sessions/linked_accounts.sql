WITH RECURSIVE sign_ins AS (SELECT DISTINCT session_id, user_id FROM actions WHERE user_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM sign_ins x JOIN sign_ins y USING (session_id)
),
reached(user_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE b > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
