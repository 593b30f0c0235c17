WITH v AS (SELECT * FROM market_orders WHERE regexp_full_match(order_id, '[0-9a-f]{32}') AND order_purchase_timestamp IS NOT NULL),
ranked AS (SELECT *, lower(trim(order_status)) AS st,
  -((order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT) AS rk FROM v),
mo AS (SELECT order_id, min(customer_id) AS customer_id, arg_min(st, (rk, st)) AS order_status, min(order_purchase_timestamp) AS order_purchase_timestamp,
  max(order_approved_at) AS order_approved_at, max(order_delivered_carrier_date) AS order_delivered_carrier_date,
  max(order_delivered_customer_date) AS order_delivered_customer_date, max(order_estimated_delivery_date) AS order_estimated_delivery_date
  FROM ranked GROUP BY order_id),
c AS (SELECT DISTINCT customer_id, nullif(upper(trim(customer_state)), '') AS st FROM market_customers),
j AS (SELECT c.st, mo.order_delivered_customer_date AS d, mo.order_estimated_delivery_date AS e,
             CAST(mo.order_delivered_customer_date AS DATE) - CAST(mo.order_estimated_delivery_date AS DATE) AS delay
      FROM mo JOIN c ON c.customer_id = mo.customer_id WHERE c.st IS NOT NULL),
g AS (SELECT st, count(d) AS delivered, count(*) FILTER (WHERE d IS NOT NULL AND delay > 0) AS late,
             avg(delay) FILTER (WHERE d IS NOT NULL AND delay > 0) AS mean_late FROM j GROUP BY 1)
SELECT st AS customer_state, delivered::BIGINT AS delivered_orders, late::BIGINT AS late_orders,
  CASE WHEN delivered = 0 THEN NULL ELSE ((20000 * late + delivered) // (2 * delivered)) / 100.0 END AS late_pct,
  mean_late::DOUBLE AS mean_days_late FROM g
