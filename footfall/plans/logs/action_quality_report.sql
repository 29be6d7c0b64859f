SELECT coalesce(filed::VARCHAR, 'invalid') AS log_date,
    count(*) AS row_count,
    count(reason) AS invalid_rows,
    count(*) - count(DISTINCT log) AS repeated_rows,
    count(*) FILTER (reason IS NULL AND ts::DATE < filed) AS late_rows,
    count(*) FILTER (reason IS NULL AND user_id IS NULL) AS anonymous_rows,
    count(user_id) FILTER (reason IS NULL AND user_id NOT IN (SELECT user_id FROM user_info))
        AS unknown_user_rows,
    count(click_product_id)
        FILTER (reason IS NULL AND click_product_id NOT IN (SELECT product_id FROM product_info))
        AS unknown_product_rows
FROM checked_log log
GROUP BY log_date
