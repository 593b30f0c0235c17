WITH f AS (
  SELECT order_id,
    bool_or(coalesce(order_delivered_carrier_date IS NOT NULL AND order_approved_at IS NULL, false)) AS a1,
    bool_or(coalesce(order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date IS NULL, false)) AS a2,
    bool_or(coalesce(order_approved_at < order_purchase_timestamp, false)) AS a3,
    bool_or(coalesce(order_delivered_carrier_date < order_purchase_timestamp, false)) AS a4,
    bool_or(coalesce(order_delivered_carrier_date < order_approved_at, false)) AS a5,
    bool_or(coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS a6,
    bool_or(coalesce(lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL, false)) AS a7,
    bool_or(coalesce(lower(trim(order_status)) = 'canceled' AND order_delivered_carrier_date IS NOT NULL, false)) AS a8
  FROM market_orders GROUP BY 1),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE a1) AS c1, count(*) FILTER (WHERE a2) AS c2, count(*) FILTER (WHERE a3) AS c3,
  count(*) FILTER (WHERE a4) AS c4, count(*) FILTER (WHERE a5) AS c5, count(*) FILTER (WHERE a6) AS c6,
  count(*) FILTER (WHERE a7) AS c7, count(*) FILTER (WHERE a8) AS c8 FROM f),
u AS (
  SELECT 'shipped_without_approval' AS anomaly, c1 AS k, n FROM t UNION ALL SELECT 'delivered_without_shipping', c2, n FROM t
  UNION ALL SELECT 'approval_before_purchase', c3, n FROM t UNION ALL SELECT 'carrier_before_purchase', c4, n FROM t
  UNION ALL SELECT 'carrier_before_approval', c5, n FROM t UNION ALL SELECT 'delivery_before_carrier', c6, n FROM t
  UNION ALL SELECT 'status_delivered_without_delivery', c7, n FROM t UNION ALL SELECT 'canceled_after_shipping', c8, n FROM t)
SELECT anomaly, k::BIGINT AS orders, CASE WHEN n = 0 THEN NULL ELSE ((20000 * k + n) // (2 * n)) / 100.0 END AS pct_of_orders FROM u
