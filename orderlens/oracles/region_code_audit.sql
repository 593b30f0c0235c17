SELECT customer_state AS stored_state, nullif(upper(trim(customer_state)), '') AS normalized_state, count(*)::BIGINT AS rows
FROM market_customers GROUP BY 1
HAVING customer_state IS NULL OR nullif(upper(trim(customer_state)), '') IS NULL OR customer_state <> upper(trim(customer_state))
