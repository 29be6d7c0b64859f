SELECT user_id, (count(*) FILTER (verdict = 'accepted') + coalesce(earlier, 0))::BIGINT AS total_clicks,
    count(*) FILTER (verdict = 'banned') AS blocked_clicks, banned_at
FROM bans
JOIN verdicts USING (user_id)
LEFT JOIN (SELECT user_id, sum(click_count) AS earlier FROM stored_ad_user_count GROUP BY ALL) USING (user_id)
GROUP BY user_id, earlier, banned_at
