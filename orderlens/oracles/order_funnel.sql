-- Stage counts over every order row, turned into four rows with shares and drop-offs.
WITH c AS (
  SELECT count(*) AS s1, count(order_approved_at) AS s2,
         count(order_delivered_carrier_date) AS s3, count(order_delivered_customer_date) AS s4
  FROM market_orders
), r AS (
  SELECT 1 AS stage_order, 'Order Placed' AS stage, s1 AS orders, NULL::BIGINT AS prev, s1 AS first FROM c
  UNION ALL SELECT 2, 'Approved', s2, s1, s1 FROM c
  UNION ALL SELECT 3, 'Shipped', s3, s2, s1 FROM c
  UNION ALL SELECT 4, 'Delivered', s4, s3, s1 FROM c
)
SELECT stage_order::INTEGER AS stage_order, stage, orders::BIGINT AS orders,
  CASE WHEN first = 0 THEN NULL ELSE ((20000 * orders + first) // (2 * first)) / 100.0 END::DOUBLE AS pct_of_total,
  (prev - orders)::BIGINT AS dropoff_count,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL
       ELSE sign(prev - orders) * ((20000 * abs(prev - orders) + prev) // (2 * prev)) / 100.0 END::DOUBLE AS dropoff_pct_of_prev_stage
FROM r ORDER BY stage_order
