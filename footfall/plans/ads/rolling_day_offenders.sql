WITH counted AS (
    SELECT user_id, ad_id, click_time,
        count(*) OVER (PARTITION BY user_id, ad_id ORDER BY epoch_ms(click_time)
                       RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS rolling,
        count(*) OVER (PARTITION BY user_id, ad_id, click_date) AS daily
    FROM clicks
)
SELECT user_id, ad_id, max(rolling) AS peak_count,
    first(click_time ORDER BY rolling DESC, click_time) AS peak_time,
    max(daily) AS best_day_count, max(daily) <= 100 AS evaded
FROM counted
GROUP BY user_id, ad_id
HAVING max(rolling) > 100
