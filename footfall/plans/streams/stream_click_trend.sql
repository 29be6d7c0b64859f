SELECT date, strftime(click_time, '%H') AS hour, strftime(click_time, '%M') AS minute, ad_id,
    count(*) AS click_count
FROM clicks
GROUP BY ALL
