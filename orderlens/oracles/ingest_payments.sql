WITH d AS (SELECT DISTINCT * FROM market_payments),
bad AS (SELECT * FROM d WHERE payment_value IS NULL OR payment_value < 0 OR payment_sequential < 1),
ok AS (SELECT * FROM d WHERE NOT (payment_value IS NULL OR payment_value < 0 OR payment_sequential < 1)),
dup AS (SELECT order_id, payment_sequential FROM ok GROUP BY 1, 2 HAVING count(*) > 1),
cp AS (SELECT ok.order_id, ok.payment_sequential, lower(trim(ok.payment_type)) AS payment_type, ok.payment_installments, ok.payment_value
       FROM ok ANTI JOIN dup USING (order_id, payment_sequential))
SELECT * FROM cp
