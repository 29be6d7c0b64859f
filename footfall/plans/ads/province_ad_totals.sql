SELECT date, province, ad_id, count(*) AS click_count FROM unlisted_clicks GROUP BY ALL
