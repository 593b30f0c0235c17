WITH ranked AS (SELECT *, -((order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
                 + (order_delivered_customer_date IS NOT NULL)::INT) AS rk FROM market_orders),
mo AS (SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS ts, max(order_approved_at) AS a,
              max(order_delivered_carrier_date) AS s, max(order_delivered_customer_date) AS d FROM ranked GROUP BY 1),
c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM market_customers),
v AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS val FROM (SELECT DISTINCT * FROM market_payments) GROUP BY 1),
lr AS (SELECT order_id, review_score FROM (
  SELECT order_id, review_score, row_number() OVER (
    PARTITION BY order_id ORDER BY review_creation_date DESC, review_id ASC, review_score ASC NULLS LAST) AS k
  FROM market_reviews) WHERE k = 1)
SELECT mo.order_id, c.customer_unique_id, c.customer_state, mo.ts AS order_purchase_timestamp, v.val AS order_value,
  lr.review_score, mo.a IS NOT NULL AS is_approved, mo.s IS NOT NULL AS is_shipped, mo.d IS NOT NULL AS is_delivered
FROM mo LEFT JOIN c ON c.customer_id = mo.customer_id LEFT JOIN v ON v.order_id = mo.order_id LEFT JOIN lr ON lr.order_id = mo.order_id
