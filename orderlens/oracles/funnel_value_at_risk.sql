WITH s AS (SELECT count(order_approved_at) - count(order_delivered_carrier_date) AS leak FROM market_orders),
v AS (SELECT order_id, sum(payment_value) AS val FROM market_payments GROUP BY 1),
a AS (SELECT count(*) AS n, sum(val) AS tot, count(val) AS paid FROM v)
SELECT leak::BIGINT AS leak_count, n::BIGINT AS orders_with_payment,
  ((2 * CAST(tot * 100 AS HUGEINT) + paid) // (2 * paid)) / 100.0 AS avg_order_value,
  sign(leak) * ((2 * abs(leak) * CAST(tot * 100 AS HUGEINT) + paid) // (2 * paid)) / 100.0 AS estimated_value_at_risk
FROM s, a
