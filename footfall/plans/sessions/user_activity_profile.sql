WITH favourites AS (
    SELECT sessions.user_id, click_category_id AS favourite_category_id
    FROM sessions JOIN actions USING (session_id)
    WHERE click_category_id IS NOT NULL
    GROUP BY sessions.user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY sessions.user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, count(session_id) AS sessions, coalesce(sum(step_length), 0)::BIGINT AS actions,
    coalesce(sum(visit_length), 0)::BIGINT AS total_seconds, count(*) FILTER (paid) AS paying_sessions,
    max(end_time) AS last_seen, favourite_category_id,
    (SELECT count(*) FROM clicks WHERE clicks.user_id = user_info.user_id) AS ad_clicks
FROM user_info LEFT JOIN sessions USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, favourite_category_id
