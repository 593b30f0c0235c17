WITH m AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, count(*) AS placed,
    count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS shipped, count(order_delivered_customer_date) AS delivered
  FROM market_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT purchase_month, placed::BIGINT AS placed, approved::BIGINT AS approved, shipped::BIGINT AS shipped, delivered::BIGINT AS delivered,
  ((20000 * approved + placed) // (2 * placed)) / 100.0 AS approved_pct,
  ((20000 * shipped + placed) // (2 * placed)) / 100.0 AS shipped_pct,
  ((20000 * delivered + placed) // (2 * placed)) / 100.0 AS delivered_pct
FROM m
