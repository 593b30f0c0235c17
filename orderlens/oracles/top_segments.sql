WITH c AS (SELECT DISTINCT * FROM market_customers),
n AS (SELECT c.customer_state, count(*) AS order_count FROM market_orders o JOIN c ON o.customer_id = c.customer_id
      WHERE c.customer_state IS NOT NULL GROUP BY 1)
SELECT customer_state, order_count::BIGINT AS order_count,
  (row_number() OVER (ORDER BY order_count DESC, customer_state))::INTEGER AS rank
FROM n ORDER BY order_count DESC, customer_state LIMIT 5
