WITH c AS (SELECT DISTINCT * FROM market_customers),
g AS (SELECT c.customer_state, count(*) AS placed, count(order_approved_at) AS approved,
             count(order_delivered_carrier_date) AS shipped, count(order_delivered_customer_date) AS delivered
      FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT customer_state, placed::BIGINT AS placed, approved::BIGINT AS approved, shipped::BIGINT AS shipped, delivered::BIGINT AS delivered,
  ((20000 * delivered + placed) // (2 * placed)) / 100.0 AS delivered_pct,
  CASE WHEN approved = 0 THEN NULL
       ELSE sign(approved - shipped) * ((20000 * abs(approved - shipped) + approved) // (2 * approved)) / 100.0 END AS shipped_dropoff_pct
FROM g
