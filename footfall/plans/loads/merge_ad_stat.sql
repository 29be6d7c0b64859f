SELECT date, province, city, ad_id, coalesce(n.click_count, s.click_count) AS click_count,
    s.click_count AS previous_count
FROM stored_ad_stat s FULL JOIN unlisted_regions n USING (date, province, city, ad_id)
