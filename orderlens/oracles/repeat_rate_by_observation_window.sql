WITH c AS (SELECT DISTINCT * FROM market_customers),
per AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n,
         CAST(date_trunc('month', min(o.order_purchase_timestamp)) AS DATE) AS cohort
  FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1
), b AS (
  SELECT CASE WHEN cohort <= DATE '2023-02-01' THEN '6mo+ observation window'
              ELSE 'under 6mo observation window (censored)' END AS observation_bucket, n FROM per
)
SELECT observation_bucket, count(*)::BIGINT AS customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
  ((20000 * count(*) FILTER (WHERE n > 1) + count(*)) // (2 * count(*))) / 100.0 AS repeat_purchase_rate_pct
FROM b GROUP BY 1
