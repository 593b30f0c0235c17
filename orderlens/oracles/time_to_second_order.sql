WITH o AS (SELECT DISTINCT * FROM market_orders), c AS (SELECT DISTINCT * FROM market_customers),
po AS (SELECT c.customer_unique_id AS p, o.order_id, min(o.order_purchase_timestamp) AS ts
       FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY ts, order_id) AS rn FROM po),
gap AS (SELECT (epoch_us(b.ts) - epoch_us(a.ts)) AS us FROM r a JOIN r b ON a.p = b.p AND a.rn = 1 AND b.rn = 2),
lab AS (SELECT CASE WHEN us = 0 THEN 'same_instant' WHEN us < 86400000000 THEN '(0,1)'
  WHEN us < 7 * 86400000000 THEN '[1,7)' WHEN us < 30 * 86400000000 THEN '[7,30)' WHEN us < 90 * 86400000000 THEN '[30,90)'
  WHEN us < 180 * 86400000000 THEN '[90,180)' WHEN us < 365 * 86400000000 THEN '[180,365)' ELSE '365+' END AS b FROM gap),
names(b) AS (VALUES ('same_instant'), ('(0,1)'), ('[1,7)'), ('[7,30)'), ('[30,90)'), ('[90,180)'), ('[180,365)'), ('365+')),
cnt AS (SELECT names.b, count(lab.b) AS n FROM names LEFT JOIN lab USING (b) GROUP BY 1),
tot AS (SELECT sum(n) AS t FROM cnt)
SELECT b AS gap_bucket, n::BIGINT AS customers,
  CASE WHEN t = 0 THEN NULL ELSE ((20000 * n + t) // (2 * t)) / 100.0 END AS pct_of_repeaters FROM cnt, tot
