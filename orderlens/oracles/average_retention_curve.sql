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
months AS (SELECT range::INTEGER AS month_number FROM range(0, 12)),
g AS (SELECT m.month_number, count(s.cohort) AS cohorts, coalesce(sum(s.size), 0) AS customers,
             coalesce(sum(r.active), 0) AS active
      FROM months m LEFT JOIN ret s ON s.mn = 0 AND s.obs >= m.month_number
      LEFT JOIN ret r ON r.cohort = s.cohort AND r.mn = m.month_number GROUP BY 1)
SELECT month_number, cohorts::BIGINT AS cohorts, customers::BIGINT AS customers, active::BIGINT AS active_customers,
  CASE WHEN customers = 0 THEN NULL ELSE ((20000 * active + customers) // (2 * customers)) / 100.0 END AS retention_pct
FROM g
