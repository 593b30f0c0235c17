WITH o AS (SELECT lower(trim(order_status)) AS order_status, order_id FROM market_orders),
paid AS (SELECT order_status, sum(payment_value) AS total FROM o JOIN market_payments USING (order_id) GROUP BY 1)
SELECT n.order_status, n.order_rows, CAST(paid.total AS DECIMAL(28, 2)) AS paid_value, n.reviewed_rows
FROM (SELECT order_status, count(*) AS order_rows, count(*) FILTER (WHERE order_id IN (SELECT order_id FROM market_reviews WHERE order_id IS NOT NULL)) AS reviewed_rows
      FROM o GROUP BY 1) n
LEFT JOIN paid ON paid.order_status IS NOT DISTINCT FROM n.order_status
