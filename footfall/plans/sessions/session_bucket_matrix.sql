SELECT start_time::DATE AS start_date, v.bucket AS visit_bucket, s.bucket AS step_bucket,
    count(*) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY start_date) AS share
FROM sessions
JOIN buckets v ON v.measure = 'visit' AND visit_length BETWEEN v.low AND v.high
JOIN buckets s ON s.measure = 'step' AND step_length BETWEEN s.low AND s.high
GROUP BY start_date, visit_bucket, step_bucket
