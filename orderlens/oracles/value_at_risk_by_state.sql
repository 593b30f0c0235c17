WITH c AS (SELECT DISTINCT * FROM market_customers),
v AS (SELECT order_id, sum(payment_value) AS val FROM market_payments GROUP BY 1),
j AS (SELECT nullif(upper(trim(c.customer_state)), '') AS st, o.order_approved_at, o.order_delivered_carrier_date, v.val
      FROM market_orders o JOIN c ON o.customer_id = c.customer_id LEFT JOIN v ON v.order_id = o.order_id),
g AS (SELECT st, count(order_approved_at) - count(order_delivered_carrier_date) AS leak,
             CAST(sum(val) * 100 AS HUGEINT) AS cents, count(val) AS paid FROM j WHERE st IS NOT NULL GROUP BY 1)
SELECT st AS customer_state, leak::BIGINT AS leak_count,
  CASE WHEN paid = 0 THEN NULL ELSE ((2 * cents + paid) // (2 * paid)) / 100.0 END AS avg_order_value,
  CASE WHEN paid = 0 THEN NULL ELSE sign(leak) * ((2 * abs(leak) * cents + paid) // (2 * paid)) / 100.0 END AS estimated_value_at_risk
FROM g
