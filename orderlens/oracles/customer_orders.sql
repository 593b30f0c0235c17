WITH c AS (SELECT DISTINCT * FROM market_customers)
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp
FROM market_orders o JOIN c ON o.customer_id = c.customer_id
