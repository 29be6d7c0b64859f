WITH ranked AS (
    SELECT city_id, click_product_id AS product_id,
        row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, click_product_id)::INT AS product_rank,
        count(*) AS click_count
    FROM actions
    WHERE city_id IS NOT NULL AND click_product_id IS NOT NULL
    GROUP BY city_id, click_product_id
),
products AS (
    SELECT *, CASE WHEN json_valid(extend_info) THEN extend_info -> '$.product_status' END AS status
    FROM product_info
)
SELECT ranked.*, product_name,
    CASE WHEN json_type(status) IN ('BIGINT', 'UBIGINT') THEN try_cast(status AS BIGINT) END AS product_status
FROM ranked LEFT JOIN products USING (product_id)
WHERE product_rank <= 3
