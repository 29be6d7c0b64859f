WITH totals AS (
    SELECT date, user_id, ad_id, sum(click_count) AS total,
        max(sum(click_count)) OVER (PARTITION BY user_id) > 100 OR user_id IN (FROM listed) AS abusive
    FROM (FROM stored_ad_user_count UNION ALL SELECT date, user_id, ad_id, 1 FROM clicks)
    GROUP BY date, user_id, ad_id
)
SELECT date, ad_id, sum(total)::BIGINT AS gross_count,
    coalesce(sum(total) FILTER (abusive), 0)::BIGINT AS retracted_count,
    gross_count - retracted_count AS net_count, count(*) FILTER (abusive) AS abusive_users
FROM totals
GROUP BY date, ad_id
