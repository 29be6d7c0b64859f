SELECT user_id, false AS is_new FROM listed
UNION
SELECT user_id, true
FROM unlisted_clicks LEFT JOIN stored_ad_user_count USING (date, user_id, ad_id)
GROUP BY date, user_id, ad_id, click_count
HAVING count(*) + coalesce(click_count, 0) > 100
