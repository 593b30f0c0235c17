WITH o AS (SELECT DISTINCT * FROM market_orders),
s AS (
  SELECT 'purchase_to_approval' AS transition, epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS us FROM o
    WHERE order_approved_at IS NOT NULL AND order_purchase_timestamp IS NOT NULL
  UNION ALL SELECT 'approval_to_carrier', epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) FROM o
    WHERE order_delivered_carrier_date IS NOT NULL AND order_approved_at IS NOT NULL
  UNION ALL SELECT 'carrier_to_delivery', epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) FROM o
    WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
)
SELECT transition, count(*)::BIGINT AS pairs, count(*) FILTER (WHERE us < 0)::BIGINT AS negative_pairs,
  avg(us / 3600000000.0) AS mean_hours,
  quantile_disc(us, 0.5) / 3600000000.0 AS p50_hours, quantile_disc(us, 0.9) / 3600000000.0 AS p90_hours,
  max(us) / 3600000000.0 AS max_hours
FROM s GROUP BY 1
