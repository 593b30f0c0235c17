WITH c AS (SELECT count(*) AS s1, count(order_approved_at) AS s2, count(order_delivered_carrier_date) AS s3,
                  count(order_delivered_customer_date) AS s4 FROM market_orders),
t AS (SELECT 1 AS k, 'Order Placed' AS f, 'Approved' AS g, s1 AS prev, s2 AS cur FROM c
      UNION ALL SELECT 2, 'Approved', 'Shipped', s2, s3 FROM c UNION ALL SELECT 3, 'Shipped', 'Delivered', s3, s4 FROM c)
SELECT f AS from_stage, g AS to_stage, (prev - cur)::BIGINT AS dropoff_count,
  sign(prev - cur) * ((20000 * abs(prev - cur) + prev) // (2 * prev)) / 100.0 AS dropoff_pct_of_prev_stage
FROM t WHERE prev > 0 ORDER BY (prev - cur) / prev DESC, k LIMIT 1
