SELECT task_id, session_count, category_id, c.click_count, order_count, pay_count, session_id,
    s.click_count AS session_clicks
FROM top_categories c
JOIN top_sessions s USING (task_id, category_id)
JOIN audience_histogram USING (task_id)
WHERE task_id = (SELECT min(task_id) FROM tasks)
