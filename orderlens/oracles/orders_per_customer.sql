WITH c AS (SELECT DISTINCT * FROM market_customers)
SELECT c.customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS total_orders,
  min(o.order_purchase_timestamp) AS first_purchase_at, max(o.order_purchase_timestamp) AS last_purchase_at
FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1
