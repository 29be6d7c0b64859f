SELECT date, user_id, ad_id, coalesce(click_count, 0) + coalesce(added, 0) AS click_count,
    CASE WHEN added IS NULL THEN 'kept' WHEN s.click_count IS NULL THEN 'inserted' ELSE 'updated' END
        AS outcome
FROM stored_ad_user_count s
FULL JOIN (SELECT date, user_id, ad_id, count(*) AS added FROM unlisted_clicks GROUP BY ALL)
    USING (date, user_id, ad_id)
