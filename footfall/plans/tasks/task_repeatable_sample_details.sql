WITH drawn AS (
    SELECT e.task_id, session_id, quota
    FROM eligible e
    JOIN sample_quotas q
        ON q.task_id = e.task_id AND start_date = start_time::DATE AND start_hour = hour(start_time)
    QUALIFY row_number() OVER (
        PARTITION BY e.task_id, start_date, start_hour ORDER BY md5('42:' || session_id), session_id
    ) <= quota
)
SELECT task_id, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
    click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM audience_actions SEMI JOIN drawn USING (task_id, session_id)
