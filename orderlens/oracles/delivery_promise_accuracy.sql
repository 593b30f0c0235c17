WITH v AS (SELECT * FROM market_orders WHERE regexp_full_match(order_id, '[0-9a-f]{32}') AND order_purchase_timestamp IS NOT NULL),
mo AS (SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS ts,
  max(order_delivered_customer_date) AS d, max(order_estimated_delivery_date) AS e
  FROM v GROUP BY order_id),
c AS (SELECT DISTINCT customer_id, nullif(upper(trim(customer_state)), '') AS st FROM market_customers),
j AS (SELECT c.st, CAST(date_trunc('month', mo.ts) AS DATE) AS m, CAST(mo.d AS DATE) - CAST(mo.e AS DATE) AS delay
      FROM mo JOIN c ON c.customer_id = mo.customer_id
      WHERE c.st IS NOT NULL AND mo.d IS NOT NULL AND mo.e IS NOT NULL),
g AS (SELECT st, m, count(*) AS n, count(*) FILTER (WHERE delay < 0) AS early, count(*) FILTER (WHERE delay = 0) AS on_time,
             count(*) FILTER (WHERE delay > 0) AS late, avg(delay) AS mean_delay,
             quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.9) AS p90, max(delay) AS mx
      FROM j GROUP BY 1, 2)
SELECT st AS customer_state, m AS purchase_month, n::BIGINT AS delivered_orders, early::BIGINT AS early_orders,
  on_time::BIGINT AS on_time_orders, late::BIGINT AS late_orders,
  ((20000 * late + n) // (2 * n)) / 100.0 AS late_pct,
  mean_delay::DOUBLE AS mean_delay_days, p50::DOUBLE AS median_delay_days, p90::DOUBLE AS p90_delay_days, mx::INT AS max_delay_days
FROM g
