WITH RECURSIVE attendance AS (
    SELECT DISTINCT ad_id, province, city, date_trunc('second', click_time) AS moment, user_id FROM clicks
),
links AS MATERIALIZED (
    SELECT x.user_id AS a, y.user_id AS b
    FROM attendance x JOIN attendance y USING (ad_id, province, city, moment)
    WHERE x.user_id <> y.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
reached(user_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE b > origin
)
SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size,
    (SELECT count(*) FROM links WHERE a = user_id) AS links
FROM reached
GROUP BY user_id
