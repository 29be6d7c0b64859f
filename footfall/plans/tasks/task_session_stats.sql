SELECT task_id, session_count,
    (1000 * COLUMNS('^(?:visit|step)_.*') // greatest(session_count, 1) + 5) // 10 / 100 AS '\0'
FROM audience_histogram
