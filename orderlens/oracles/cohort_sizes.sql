WITH c AS (SELECT DISTINCT * FROM market_customers),
p AS (SELECT c.customer_unique_id, CAST(date_trunc('month', min(o.order_purchase_timestamp)) AS DATE) AS cohort_month
      FROM market_orders o JOIN c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT cohort_month, count(*)::BIGINT AS cohort_customers FROM p GROUP BY 1
