WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS popularity
    FROM (SELECT DISTINCT session_id, ts, unnest(order_products)::BIGINT AS product FROM actions)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT (session_id, ts)) FROM items) / (a.popularity * b.popularity) AS lift
FROM items a JOIN items b USING (session_id, ts)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.popularity, b.popularity
HAVING count(*) >= 3
