SELECT 'ad_user_click_count' AS table_name, date, NULL::VARCHAR AS province, NULL::VARCHAR AS city,
    user_id, ad_id, sum(click_count)::BIGINT AS click_count
FROM (FROM stored_ad_user_count UNION ALL SELECT date, user_id, ad_id, 1 FROM unlisted_clicks)
GROUP BY date, user_id, ad_id
UNION ALL
SELECT 'ad_stat', date, province, city, NULL, ad_id, coalesce(fresh.click_count, old.click_count)
FROM stored_ad_stat old FULL JOIN unlisted_regions fresh USING (date, province, city, ad_id)
UNION ALL
SELECT 'ad_province_top3', date, province, NULL, NULL, ad_id, count(*)
FROM unlisted_clicks
GROUP BY date, province, ad_id
QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY count(*) DESC, ad_id) <= 3
