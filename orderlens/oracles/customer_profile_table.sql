WITH c AS (SELECT DISTINCT * FROM market_customers),
j AS (SELECT c.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp AS ts, c.customer_state AS st
      FROM market_orders o JOIN c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT p, arg_min({'oid': order_id, 'ts': ts, 'st': st}, (ts, order_id)) AS r,
             count(DISTINCT order_id) AS total FROM j GROUP BY p),
lr AS (SELECT order_id, review_score FROM (
  SELECT order_id, review_score, row_number() OVER (
    PARTITION BY order_id ORDER BY review_creation_date DESC, review_id ASC, review_score ASC NULLS LAST) AS k
  FROM market_reviews) WHERE k = 1)
SELECT p AS customer_unique_id, r.oid AS first_order_id, r.ts AS first_purchase_at, CAST(date_trunc('month', r.ts) AS DATE) AS cohort_month,
  total::BIGINT AS total_orders, r.st AS first_state, lr.review_score AS first_review_score, total > 1 AS is_repeat,
  ((2023 - year(r.ts)) * 12 + 8 - month(r.ts))::INTEGER AS observed_months
FROM f LEFT JOIN lr ON lr.order_id = f.r.oid
