SELECT task_id, session_id, user_id, start_time, visit_length, step_length, age, professional, city, sex
FROM eligible
