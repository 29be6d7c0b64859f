SELECT date, ad_id, user_total, region_total,
    coalesce(region_total, 0) - coalesce(user_total, 0) AS difference,
    CASE WHEN user_total IS NULL THEN 'no_user_rows'
         WHEN region_total IS NULL THEN 'no_region_rows'
         WHEN user_total = region_total THEN 'equal' ELSE 'differs' END AS status,
    coalesce(missed_bans, 0) AS missed_bans
FROM (
    SELECT date, ad_id, sum(click_count)::BIGINT AS user_total,
        count(*) FILTER (click_count > 100 AND user_id NOT IN (FROM listed)) AS missed_bans
    FROM stored_ad_user_count GROUP BY ALL
)
FULL JOIN (SELECT date, ad_id, sum(click_count)::BIGINT AS region_total FROM stored_ad_stat GROUP BY ALL)
    USING (date, ad_id)
