SELECT date, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM clicks SEMI JOIN listed USING (user_id)
GROUP BY ALL
