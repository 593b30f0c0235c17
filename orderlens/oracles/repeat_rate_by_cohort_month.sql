WITH c AS (SELECT DISTINCT * FROM market_customers),
per AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n,
               CAST(date_trunc('month', min(o.order_purchase_timestamp)) AS DATE) AS cohort
        FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT cohort AS cohort_month, count(*)::BIGINT AS customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
  ((20000 * count(*) FILTER (WHERE n > 1) + count(*)) // (2 * count(*))) / 100.0 AS repeat_purchase_rate_pct,
  ((2023 - year(cohort)) * 12 + 8 - month(cohort))::INTEGER AS observed_months
FROM per WHERE cohort IS NOT NULL GROUP BY 1
