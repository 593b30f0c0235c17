WITH c AS (SELECT DISTINCT * FROM market_customers),
pm AS (
  SELECT DISTINCT c.customer_unique_id AS p, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM market_orders o JOIN c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
), coh AS (SELECT p, min(m) AS cohort FROM pm GROUP BY p),
sizes AS (SELECT cohort, count(*) AS size FROM coh GROUP BY cohort),
cells AS (
  SELECT coh.cohort, (year(pm.m) - year(coh.cohort)) * 12 + month(pm.m) - month(coh.cohort) AS mn, count(*) AS active
  FROM pm JOIN coh USING (p) GROUP BY 1, 2
),
ret AS (SELECT cells.cohort, mn, size, active, ((20000 * active + size) // (2 * size)) / 100.0 AS pct,
  (2023 - year(cells.cohort)) * 12 + 8 - month(cells.cohort) AS obs FROM cells JOIN sizes USING (cohort)),
e AS (SELECT cohort FROM ret WHERE mn = 0 AND size >= 100 AND obs >= 6 AND obs >= 1),
v AS (SELECT coalesce(r.pct, 0.0) AS x FROM e LEFT JOIN ret r ON r.cohort = e.cohort AND r.mn = 1)
SELECT 1::INTEGER AS month_number, count(*)::BIGINT AS cohorts, min(x)::DOUBLE AS min_retention_pct, max(x)::DOUBLE AS max_retention_pct FROM v
