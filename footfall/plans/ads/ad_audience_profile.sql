WITH cells AS (
    SELECT ad_id, coalesce(sex, 'unknown') AS sex,
        coalesce((floor(age / 10) * 10)::BIGINT::VARCHAR, 'unknown') AS age_band,
        count(*) AS click_count, count(DISTINCT user_id) AS user_count
    FROM unlisted_clicks LEFT JOIN user_info USING (user_id)
    GROUP BY ALL
)
SELECT *,
    (click_count / sum(click_count) OVER (PARTITION BY ad_id))
        / (sum(click_count) OVER (PARTITION BY sex, age_band) / sum(click_count) OVER ()) AS affinity
FROM cells
