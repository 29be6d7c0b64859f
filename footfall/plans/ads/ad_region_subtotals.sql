SELECT click_date, ad_id, level, province, city, count(*) AS click_count,
    count(DISTINCT user_id) AS user_count
FROM (
    SELECT click_date, ad_id, user_id, 'city' AS level, province, city FROM unlisted_clicks
    UNION ALL
    SELECT click_date, ad_id, user_id, 'province', province, 'all' FROM unlisted_clicks
    UNION ALL
    SELECT click_date, ad_id, user_id, 'total', 'all', 'all' FROM unlisted_clicks
)
GROUP BY ALL
