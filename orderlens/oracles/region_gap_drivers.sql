WITH placed AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS ts, c.customer_state AS state
  FROM market_orders o JOIN (SELECT DISTINCT * FROM market_customers) c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL
), people AS (
  SELECT person, count(DISTINCT order_id) > 1 AS is_repeat, arg_min(order_id, (ts, order_id)) AS order_id, min(ts) AS ts, arg_min_null(state, (ts, order_id)) AS state
  FROM placed GROUP BY person
), first AS (
  SELECT upper(trim(state)) AS region, is_repeat, order_id, date_trunc('month', ts)::DATE AS cohort FROM people
  WHERE date_diff('month', ts, DATE '2023-08-01') >= 6 AND trim(state) <> ''
), delivery AS (
  SELECT order_id, date_diff('day', min(order_purchase_timestamp)::DATE, max(order_delivered_customer_date)::DATE) AS days FROM market_orders
  WHERE regexp_full_match(order_id, '[0-9a-f]{32}') AND order_purchase_timestamp IS NOT NULL GROUP BY order_id
), kind AS (SELECT order_id, CASE WHEN count(DISTINCT payment_type) = 1 THEN min(payment_type) ELSE 'several' END AS kind FROM market_payments GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM market_payments) GROUP BY order_id),
facts AS (
  SELECT region, is_repeat::INT::DOUBLE AS repeat, paid::DOUBLE AS order_value, coalesce(kind, 'no payment') AS payment_type, cohort::VARCHAR AS cohort_month,
         CASE WHEN days IS NULL THEN 'none' WHEN days < 7 THEN '7' WHEN days < 14 THEN '14' WHEN days < 21 THEN '21' WHEN days < 28 THEN '28' ELSE 'more' END AS delivery_weeks
  FROM first LEFT JOIN delivery USING (order_id) LEFT JOIN kind USING (order_id) LEFT JOIN paid USING (order_id)
), measured AS (UNPIVOT facts ON repeat, order_value INTO NAME measure VALUE x),
long AS (UNPIVOT measured ON payment_type, cohort_month, delivery_weeks INTO NAME factor VALUE g),
cell AS (SELECT region, measure, factor, g, count(*) AS n, sum(x) AS s FROM long GROUP BY ALL),
region_rows AS (SELECT region, measure, factor, sum(n) AS n, sum(s) AS s FROM cell GROUP BY ALL),
other AS (
  SELECT r.region, r.measure, r.factor, sum(o.s) / sum(o.n) AS others_mean FROM region_rows r
  LEFT JOIN region_rows o ON o.measure = r.measure AND o.factor = r.factor AND o.region <> r.region GROUP BY ALL
), expected AS (
  SELECT c.region, c.measure, c.factor, c.g, c.n, sum(o.s) / sum(o.n) AS in_group FROM cell c
  LEFT JOIN cell o ON o.measure = c.measure AND o.factor = c.factor AND o.g = c.g AND o.region <> c.region GROUP BY ALL
)
SELECT r.region AS customer_state, r.measure, r.factor, r.n::BIGINT AS customers, r.s / r.n AS region_mean, any_value(t.others_mean) AS others_mean,
       sum(e.n * coalesce(e.in_group, t.others_mean)) / r.n AS expected_mean
FROM region_rows r JOIN other t USING (region, measure, factor) JOIN expected e USING (region, measure, factor)
GROUP BY r.region, r.measure, r.factor, r.n, r.s
