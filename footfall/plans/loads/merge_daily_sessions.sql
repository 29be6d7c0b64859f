SELECT sessions.* EXCLUDE (paid), count(DISTINCT nullif(search_keyword, '')) AS keyword_count,
    count(DISTINCT click_category_id) AS category_count, max(filed) AS last_date
FROM sessions JOIN actions USING (session_id)
GROUP BY ALL
