WITH c AS (SELECT DISTINCT * FROM market_customers),
per AS (
  SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT customer_state, count(*)::BIGINT AS customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
  ((20000 * count(*) FILTER (WHERE n > 1) + count(*)) // (2 * count(*))) / 100.0 AS repeat_purchase_rate_pct
FROM per GROUP BY 1
