WITH segmented AS (
    SELECT sessions.*, coalesce(sex, 'unknown') AS s,
        coalesce((floor(age / 10) * 10)::BIGINT::VARCHAR, 'unknown') AS a,
        coalesce(professional, 'unknown') AS p
    FROM sessions JOIN user_info USING (user_id)
)
SELECT grouping(s, a, p)::INT AS level, coalesce(s, 'all') AS sex, coalesce(a, 'all') AS age_band,
    coalesce(p, 'all') AS professional, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (paid) AS paying_sessions, avg(visit_length) AS mean_visit_length,
    avg(step_length) AS mean_step_length
FROM segmented
GROUP BY CUBE (s, a, p)
HAVING count(*) > 0
