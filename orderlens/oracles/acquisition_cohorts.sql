WITH c AS (SELECT DISTINCT * FROM market_customers)
SELECT c.customer_unique_id, CAST(date_trunc('month', min(o.order_purchase_timestamp)) AS DATE) AS cohort_month
FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1
