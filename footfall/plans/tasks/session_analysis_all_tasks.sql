SELECT task_id, 'done' AS status,
    (SELECT count(*) FROM eligible WHERE task_id = t.task_id) AS session_count,
    (SELECT coalesce(sum(quota), 0)::BIGINT FROM sample_quotas WHERE task_id = t.task_id) AS sample_rows,
    (SELECT count(*) FROM top_categories WHERE task_id = t.task_id) AS category_rows,
    (SELECT count(*) FROM top_sessions WHERE task_id = t.task_id) AS top_session_rows
FROM tasks t
UNION ALL
SELECT task_id, 'failed', NULL, NULL, NULL, NULL FROM analysis_task ANTI JOIN tasks USING (task_id)
