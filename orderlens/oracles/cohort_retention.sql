-- Cohort cells from distinct (person, order month) pairs of timed orders.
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
)
SELECT cells.cohort AS cohort_month, mn::INTEGER AS month_number, size::BIGINT AS cohort_customers,
  active::BIGINT AS active_customers, ((20000 * active + size) // (2 * size)) / 100.0 AS retention_pct,
  ((2023 - year(cells.cohort)) * 12 + 8 - month(cells.cohort))::INTEGER AS observed_months,
  mn <= (2023 - year(cells.cohort)) * 12 + 8 - month(cells.cohort) AS is_cell_observed
FROM cells JOIN sizes USING (cohort)
