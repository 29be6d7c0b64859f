SELECT date, province, city, ad_id, count(*) AS click_count,
    (SELECT max(arrival_time) FROM ad_click_log) >= click_date + INTERVAL 2 DAY AS closed
FROM clicks
WHERE arrival_time < click_date + INTERVAL 2 DAY
GROUP BY date, click_date, province, city, ad_id
