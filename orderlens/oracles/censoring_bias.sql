WITH c AS (SELECT DISTINCT * FROM market_customers),
per AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n,
               CAST(date_trunc('month', min(o.order_purchase_timestamp)) AS DATE) AS cohort
        FROM market_orders o JOIN c ON o.customer_id = c.customer_id GROUP BY 1),
b AS (SELECT coalesce(cohort <= DATE '2023-02-01', false) AS fair, n > 1 AS rep FROM per),
s AS (SELECT count(*) AS tot, count(*) FILTER (WHERE rep) AS r,
             count(*) FILTER (WHERE fair) AS nf, count(*) FILTER (WHERE fair AND rep) AS rf,
             count(*) FILTER (WHERE NOT fair) AS nc, count(*) FILTER (WHERE NOT fair AND rep) AS rc FROM b)
SELECT ((20000 * r + tot) // (2 * tot)) / 100.0 AS naive_rate_pct,
  CASE WHEN nf = 0 THEN NULL ELSE ((20000 * rf + nf) // (2 * nf)) / 100.0 END AS fair_rate_pct,
  CASE WHEN nc = 0 THEN NULL ELSE ((20000 * rc + nc) // (2 * nc)) / 100.0 END AS censored_rate_pct,
  CASE WHEN rc = 0 OR nf = 0 THEN NULL ELSE ((200 * rf * nc + nf * rc) // (2 * nf * rc)) / 100.0 END AS fair_to_censored_ratio,
  ((20000 * nc + tot) // (2 * tot)) / 100.0 AS censored_share_pct
FROM s
