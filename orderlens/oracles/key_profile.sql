SELECT 'market_orders' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS rows, (count(*) - count(order_id))::BIGINT AS null_values, count(DISTINCT order_id)::BIGINT AS distinct_values, count(DISTINCT order_id) = count(*) AND count(order_id) = count(*) AS is_unique FROM market_orders
UNION ALL SELECT 'market_orders', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id), count(DISTINCT customer_id) = count(*) AND count(customer_id) = count(*) FROM market_orders
UNION ALL SELECT 'market_customers', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id), count(DISTINCT customer_id) = count(*) AND count(customer_id) = count(*) FROM market_customers
UNION ALL SELECT 'market_customers', 'customer_unique_id', count(*), count(*) - count(customer_unique_id), count(DISTINCT customer_unique_id), count(DISTINCT customer_unique_id) = count(*) AND count(customer_unique_id) = count(*) FROM market_customers
UNION ALL SELECT 'market_payments', 'order_id', count(*), count(*) - count(order_id), count(DISTINCT order_id), count(DISTINCT order_id) = count(*) AND count(order_id) = count(*) FROM market_payments
UNION ALL SELECT 'market_reviews', 'review_id', count(*), count(*) - count(review_id), count(DISTINCT review_id), count(DISTINCT review_id) = count(*) AND count(review_id) = count(*) FROM market_reviews
UNION ALL SELECT 'market_reviews', 'order_id', count(*), count(*) - count(order_id), count(DISTINCT order_id), count(DISTINCT order_id) = count(*) AND count(order_id) = count(*) FROM market_reviews
