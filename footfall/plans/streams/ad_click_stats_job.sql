SELECT date, province, city, ad_id, coalesce(accepted_count, click_count) AS click_count
FROM stored_ad_stat
FULL JOIN (SELECT date, province, city, ad_id, count(*) AS accepted_count FROM accepted GROUP BY ALL)
    USING (date, province, city, ad_id)
