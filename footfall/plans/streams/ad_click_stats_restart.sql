SELECT date, user_id, ad_id, sum(click_count)::BIGINT AS click_count
FROM (FROM stored_ad_user_count UNION ALL SELECT date, user_id, ad_id, 1 FROM accepted)
GROUP BY ALL
