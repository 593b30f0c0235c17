WITH c AS (SELECT DISTINCT * FROM market_customers),
j AS (SELECT DISTINCT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
      FROM market_orders o JOIN c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
coh AS (SELECT customer_unique_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS cohort_month FROM j GROUP BY 1)
SELECT j.order_id, j.customer_unique_id, j.order_purchase_timestamp, coh.cohort_month,
  CAST(date_trunc('month', j.order_purchase_timestamp) AS DATE) AS order_month,
  ((year(j.order_purchase_timestamp) - year(coh.cohort_month)) * 12 + month(j.order_purchase_timestamp) - month(coh.cohort_month))::INTEGER AS month_number
FROM j JOIN coh USING (customer_unique_id)
