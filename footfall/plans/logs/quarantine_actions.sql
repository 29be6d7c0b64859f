SELECT * EXCLUDE (filed, ts, order_categories, order_products, pay_categories, pay_products)
FROM checked_log
WHERE reason IS NOT NULL
