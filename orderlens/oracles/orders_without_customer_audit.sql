WITH ids AS (SELECT count(DISTINCT order_id) AS n FROM market_orders),
cids AS (SELECT count(DISTINCT customer_id) AS n FROM market_customers),
k AS (
  SELECT 'order_without_customer' AS check_name,
    (SELECT count(DISTINCT order_id) FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM market_customers c WHERE c.customer_id = o.customer_id)) AS keys,
    (SELECT n FROM ids) AS base
  UNION ALL SELECT 'customer_without_order',
    (SELECT count(DISTINCT customer_id) FROM market_customers c WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.customer_id = c.customer_id)),
    (SELECT n FROM cids)
  UNION ALL SELECT 'order_without_payment',
    (SELECT count(DISTINCT order_id) FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM market_payments p WHERE p.order_id = o.order_id)),
    (SELECT n FROM ids)
  UNION ALL SELECT 'order_without_review',
    (SELECT count(DISTINCT order_id) FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM market_reviews r WHERE r.order_id = o.order_id)),
    (SELECT n FROM ids))
SELECT check_name, keys::BIGINT AS keys, CASE WHEN base = 0 THEN NULL ELSE ((20000 * keys + base) // (2 * base)) / 100.0 END AS pct_of_base FROM k
