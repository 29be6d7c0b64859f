WITH traces AS (
    SELECT 'user_visit_action' AS table_name, user_id, session_id FROM user_visit_action
    UNION ALL SELECT 'audited_visit_action', user_id, session_id FROM audited_visit_action
    UNION ALL SELECT 'stored_ad_user_count', user_id, NULL FROM stored_ad_user_count
    UNION ALL SELECT 'ad_click_log',
        try_cast(regexp_extract(value, '^(?:[^,]*,){3}(-?\d{1,18})(?:,|$)', 1) AS BIGINT), NULL
    FROM ad_click_log
), judged AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info) AS deleted
    FROM traces
), spread AS (
    SELECT *, bool_or(deleted AND session_id <> '') OVER (PARTITION BY table_name, session_id) AS shared
    FROM judged
)
SELECT table_name, count(deleted) AS rows_before,
    count(*) FILTER (NOT deleted AND (user_id IS NOT NULL OR shared IS NOT TRUE)) AS rows_after,
    count(DISTINCT user_id) FILTER (deleted) AS deleted_accounts
FROM unnest(['user_visit_action', 'audited_visit_action', 'stored_ad_user_count', 'ad_click_log'])
    AS purged(table_name)
LEFT JOIN spread USING (table_name)
GROUP BY table_name
