WITH c AS (SELECT DISTINCT * FROM market_customers),
v AS (SELECT order_id, sum(payment_value) AS val FROM market_payments GROUP BY 1)
SELECT 'all' AS scope, NULL::VARCHAR AS customer_state, count(val)::BIGINT AS orders_with_payment,
       CAST(sum(val) AS DOUBLE) / count(val) AS avg_order_value FROM v
UNION ALL
SELECT 'state', c.customer_state, count(*), CAST(sum(v.val) AS DOUBLE) / count(*)
FROM market_orders o JOIN c ON o.customer_id = c.customer_id JOIN v ON v.order_id = o.order_id
WHERE c.customer_state IS NOT NULL AND v.val IS NOT NULL GROUP BY 2
