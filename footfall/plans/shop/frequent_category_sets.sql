WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT session_id, ts, unnest(order_categories)::BIGINT AS category FROM actions
),
all_baskets AS (SELECT count(DISTINCT (session_id, ts)) AS n FROM items),
-- Every basket of every frequent set, grown by one larger category at a time.
occurrences(session_id, ts, largest, categories, set_size) AS (
    SELECT session_id, ts, category, category::VARCHAR, 1 FROM items
    UNION ALL
    SELECT session_id, ts, category, o.categories || ',' || category, set_size + 1
    FROM occurrences o JOIN items USING (session_id, ts)
    WHERE category > largest AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY o.categories, category)
        >= (SELECT greatest(5, (n + 199) // 200) FROM all_baskets)
)
SELECT categories, set_size, count(*) AS baskets, count(*) / (FROM all_baskets) AS support
FROM occurrences
WHERE set_size > 1
GROUP BY categories, set_size
