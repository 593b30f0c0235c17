WITH o AS (
  SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS placed, max(order_approved_at) AS approved,
         max(order_delivered_carrier_date) AS shipped, max(order_delivered_customer_date) AS delivered
  FROM market_orders
  WHERE regexp_full_match(order_id, '[0-9a-f]{32}') AND order_purchase_timestamp IS NOT NULL
  GROUP BY order_id
), facts AS (
  SELECT CASE WHEN date_diff('day', placed::DATE, approved::DATE) <= 0 THEN '0' WHEN date_diff('day', placed::DATE, approved::DATE) >= 3 THEN '3+'
              ELSE date_diff('day', placed::DATE, approved::DATE)::VARCHAR END AS approval_days,
         coalesce(nullif(upper(trim(c.customer_state)), ''), 'none') AS customer_state,
         CASE WHEN p.types IS NULL THEN 'none' WHEN p.types > 1 THEN 'mixed' ELSE p.one END AS payment_type,
         strftime(placed, '%Y-%m') AS purchase_month, isodow(placed)::VARCHAR AS purchase_weekday,
         (shipped IS NULL AND delivered IS NULL)::INT AS lost
  FROM o LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM market_customers) c USING (customer_id)
  LEFT JOIN (SELECT order_id, count(DISTINCT payment_type) AS types, min(payment_type) AS one FROM market_payments GROUP BY 1) p USING (order_id)
  WHERE approved IS NOT NULL AND placed < '2023-09-01'
), numbered AS (SELECT row_number() OVER () AS n, * FROM facts),
long AS (UNPIVOT numbered ON approval_days, customer_state, payment_type, purchase_month, purchase_weekday INTO NAME a VALUE v),
counted AS (
  SELECT a AS attribute_1, v AS value_1, '' AS attribute_2, '' AS value_2, count(*) AS approved_orders, sum(lost)::BIGINT AS unshipped_orders FROM long GROUP BY ALL
  UNION ALL
  SELECT x.a, x.v, y.a, y.v, count(*), sum(x.lost)::BIGINT FROM long x JOIN long y ON x.n = y.n AND x.a < y.a GROUP BY ALL
)
SELECT *, approved_orders * (SELECT avg(lost) FROM facts) AS expected_unshipped,
       unshipped_orders / nullif(approved_orders * (SELECT avg(lost) FROM facts), 0) AS leak_ratio
FROM counted
