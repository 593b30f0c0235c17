WITH v AS (SELECT * FROM market_orders WHERE regexp_full_match(order_id, '[0-9a-f]{32}') AND order_purchase_timestamp IS NOT NULL),
ranked AS (SELECT *, lower(trim(order_status)) AS st,
  -((order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT) AS rk FROM v),
mo AS (SELECT order_id, min(customer_id) AS customer_id, arg_min(st, (rk, st)) AS order_status, min(order_purchase_timestamp) AS order_purchase_timestamp,
  max(order_approved_at) AS order_approved_at, max(order_delivered_carrier_date) AS order_delivered_carrier_date,
  max(order_delivered_customer_date) AS order_delivered_customer_date, max(order_estimated_delivery_date) AS order_estimated_delivery_date
  FROM ranked GROUP BY order_id),
lr AS (SELECT order_id, review_score FROM (
  SELECT order_id, review_score, row_number() OVER (
    PARTITION BY order_id ORDER BY review_creation_date DESC, review_id ASC, review_score ASC NULLS LAST) AS k
  FROM market_reviews) WHERE k = 1 AND review_score IS NOT NULL),
j AS (SELECT lr.review_score AS s, CASE WHEN mo.order_delivered_customer_date IS NULL THEN 'not_delivered'
  ELSE (CASE WHEN d <= -7 THEN 'early_7plus' WHEN d <= -1 THEN 'early' WHEN d = 0 THEN 'on_time' WHEN d <= 7 THEN 'late_1_7' ELSE 'late_8plus' END) END AS b
  FROM (SELECT *, CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS d FROM mo) mo
  JOIN lr ON lr.order_id = mo.order_id)
SELECT b AS delay_bucket, count(*)::BIGINT AS orders, avg(s)::DOUBLE AS mean_score,
  ((20000 * count(*) FILTER (WHERE s IN (1, 2)) + count(*)) // (2 * count(*))) / 100.0 AS low_score_pct
FROM j GROUP BY 1
