-- Distinct orders per person over orders joined to distinct customer rows.
WITH c AS (SELECT DISTINCT * FROM market_customers),
per AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1
)
SELECT count(*)::BIGINT AS total_customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE ((20000 * count(*) FILTER (WHERE n > 1) + count(*)) // (2 * count(*))) / 100.0 END::DOUBLE AS overall_repeat_rate_pct
FROM per
