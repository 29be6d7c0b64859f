WITH searches AS (SELECT session_id, ts, min(search_keyword) AS keyword FROM actions WHERE is_search GROUP BY ALL),
credited AS (
    SELECT keyword, click_category_id, count(*) AS clicks
    FROM actions ASOF JOIN searches USING (session_id, ts)
    WHERE click_category_id IS NOT NULL
    GROUP BY ALL
),
keywords AS (SELECT search_keyword AS keyword, count(*) AS searches FROM actions WHERE is_search GROUP BY 1)
SELECT keyword, searches, coalesce(sum(clicks), 0)::BIGINT AS credited_clicks,
    first(click_category_id ORDER BY clicks DESC, click_category_id) AS top_category_id
FROM keywords LEFT JOIN credited USING (keyword)
GROUP BY ALL
