WITH marked AS (
    SELECT *, click_time - lag(click_time) OVER (PARTITION BY user_id ORDER BY click_time)
        > INTERVAL 30 SECOND AS after_gap
    FROM clicks
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY click_time) AS run FROM marked
)
SELECT user_id, min(click_time) AS first_click, max(click_time) AS last_click, count(*) AS click_count,
    count(DISTINCT ad_id) AS ad_count
FROM numbered
GROUP BY user_id, run
HAVING count(*) >= 20
