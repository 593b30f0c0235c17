SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS order_value, count(*)::BIGINT AS payment_rows
FROM market_payments GROUP BY 1
