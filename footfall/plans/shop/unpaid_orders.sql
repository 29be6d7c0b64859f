WITH ordered AS (SELECT DISTINCT session_id, ts, unnest(order_products)::BIGINT AS product_id FROM actions),
payments AS (SELECT session_id, ts, unnest(pay_products)::BIGINT AS product_id FROM actions),
judged AS (
    SELECT product_id, EXISTS (
        FROM payments p
        WHERE p.session_id = o.session_id AND p.product_id = o.product_id
            AND p.ts BETWEEN o.ts AND o.ts + INTERVAL 1800 SECOND) AS paid
    FROM ordered o
)
SELECT product_id, product_name, count(*) AS order_lines, count(*) FILTER (NOT paid) AS unpaid_lines,
    unpaid_lines / order_lines AS unpaid_share
FROM judged LEFT JOIN product_info USING (product_id)
GROUP BY product_id, product_name
