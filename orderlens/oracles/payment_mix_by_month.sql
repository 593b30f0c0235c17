WITH d AS (SELECT DISTINCT * FROM market_payments),
bad AS (SELECT * FROM d WHERE payment_value IS NULL OR payment_value < 0 OR payment_sequential < 1),
ok AS (SELECT * FROM d WHERE NOT (payment_value IS NULL OR payment_value < 0 OR payment_sequential < 1)),
dup AS (SELECT order_id, payment_sequential FROM ok GROUP BY 1, 2 HAVING count(*) > 1),
cp AS (SELECT ok.order_id, ok.payment_sequential, lower(trim(ok.payment_type)) AS payment_type, ok.payment_installments, ok.payment_value
       FROM ok ANTI JOIN dup USING (order_id, payment_sequential)),
om AS (SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS m FROM market_orders
       WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
g AS (SELECT om.m, cp.payment_type, count(*) AS n, count(DISTINCT cp.order_id) AS o, sum(cp.payment_value) AS tot
      FROM cp JOIN om USING (order_id) GROUP BY 1, 2),
mt AS (SELECT m, sum(tot) AS mtot FROM g GROUP BY 1)
SELECT g.m AS purchase_month, payment_type, n::BIGINT AS payment_rows, o::BIGINT AS orders, CAST(tot AS DECIMAL(28,2)) AS total_value,
  CASE WHEN mtot = 0 THEN NULL ELSE ((200 * CAST(tot * 10000 AS HUGEINT) + CAST(mtot * 100 AS HUGEINT)) // (2 * CAST(mtot * 100 AS HUGEINT))) / 100.0 END AS value_share_pct
FROM g JOIN mt USING (m)
