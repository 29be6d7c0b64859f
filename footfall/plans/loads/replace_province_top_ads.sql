SELECT date, province, ad_id, sum(click_count)::BIGINT AS click_count, replaced
FROM (
    SELECT *, true AS replaced FROM unlisted_regions
    UNION ALL
    SELECT *, false FROM stored_ad_stat ANTI JOIN unlisted_regions USING (date, province)
)
GROUP BY date, province, ad_id, replaced
QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY sum(click_count) DESC, ad_id) <= 3
