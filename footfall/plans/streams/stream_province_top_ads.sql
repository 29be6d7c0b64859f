SELECT date, province, ad_id, count(*) AS click_count
FROM accepted
GROUP BY date, province, ad_id
QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY count(*) DESC, ad_id) <= 3
