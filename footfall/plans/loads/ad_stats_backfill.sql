SELECT message_id, coalesce(verdict, 'malformed') AS verdict, user_id, ad_id
FROM ad_click_log LEFT JOIN verdicts USING (message_id)
