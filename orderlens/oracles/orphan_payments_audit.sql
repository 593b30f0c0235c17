WITH k AS (SELECT DISTINCT order_id FROM market_orders)
SELECT 'payments' AS source, count(DISTINCT order_id)::BIGINT AS orphan_orders, count(*)::BIGINT AS orphan_rows,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS orphan_value
FROM market_payments WHERE order_id NOT IN (SELECT order_id FROM k)
UNION ALL
SELECT 'reviews', count(DISTINCT order_id), count(*), NULL FROM market_reviews WHERE order_id NOT IN (SELECT order_id FROM k)
