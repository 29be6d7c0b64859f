SELECT click_date, user_id, ad_id, count(*) AS click_count, min(click_time) AS first_click,
    max(click_time) AS last_click, list(click_time ORDER BY click_time)[101] AS limit_passed_at,
    user_id IN (FROM listed) AS already_listed
FROM clicks
GROUP BY click_date, user_id, ad_id
HAVING count(*) > 100
