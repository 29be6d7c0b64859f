SELECT task_id,
    (SELECT count(*) FROM task_sessions WHERE task_id = t.task_id) AS sessions,
    count(session_id) AS known_sessions,
    count(*) FILTER (pass_age) AS pass_age,
    count(*) FILTER (pass_professional) AS pass_professional,
    count(*) FILTER (pass_city) AS pass_city,
    count(*) FILTER (pass_sex) AS pass_sex,
    count(*) FILTER (pass_keyword) AS pass_keyword,
    count(*) FILTER (pass_category) AS pass_category,
    (SELECT count(*) FROM eligible WHERE task_id = t.task_id) AS eligible_sessions
FROM tasks t LEFT JOIN screened USING (task_id)
GROUP BY task_id
