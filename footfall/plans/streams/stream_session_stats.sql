SELECT measure, bucket,
    (SELECT count(*) FROM sessions
     WHERE CASE measure WHEN 'visit' THEN visit_length ELSE step_length END BETWEEN low AND high)
        AS session_count
FROM buckets
