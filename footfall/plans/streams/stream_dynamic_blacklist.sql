SELECT user_id, banned_at, count(*) FILTER (verdict <> 'accepted') AS blocked_clicks
FROM (FROM bans UNION ALL SELECT user_id, NULL FROM listed) LEFT JOIN verdicts USING (user_id)
GROUP BY ALL
