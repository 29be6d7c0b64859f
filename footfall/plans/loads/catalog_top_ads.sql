SELECT date, province, ad_id, sum(clicks)::BIGINT AS click_count,
    first(city ORDER BY clicks DESC, city) AS best_city
FROM (SELECT date, province, city, ad_id, count(*) AS clicks FROM accepted GROUP BY ALL)
GROUP BY date, province, ad_id
QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) <= 3
