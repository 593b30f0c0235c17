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
e AS (SELECT cohort FROM ret WHERE mn = 0 AND size >= 100 AND obs >= 6)
SELECT strftime(e.cohort, '%Y-%m') AS cohort_month,
  max(CASE WHEN r.mn = 0 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m0,
  max(CASE WHEN r.mn = 1 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m1,
  max(CASE WHEN r.mn = 2 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m2,
  max(CASE WHEN r.mn = 3 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m3,
  max(CASE WHEN r.mn = 4 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m4,
  max(CASE WHEN r.mn = 5 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m5,
  max(CASE WHEN r.mn = 6 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m6,
  max(CASE WHEN r.mn = 7 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m7,
  max(CASE WHEN r.mn = 8 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m8,
  max(CASE WHEN r.mn = 9 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m9,
  max(CASE WHEN r.mn = 10 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m10,
  max(CASE WHEN r.mn = 11 AND r.mn <= r.obs THEN r.pct END)::DOUBLE AS m11
FROM e JOIN ret r ON r.cohort = e.cohort GROUP BY e.cohort
