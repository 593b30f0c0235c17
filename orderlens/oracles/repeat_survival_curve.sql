WITH o AS (SELECT DISTINCT * FROM market_orders), c AS (SELECT DISTINCT * FROM market_customers),
po AS (SELECT c.customer_unique_id AS p, o.order_id, min(o.order_purchase_timestamp) AS ts
       FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY ts, order_id) AS rn FROM po),
pp AS (SELECT p, max(CASE WHEN rn = 1 THEN ts END) AS f, max(CASE WHEN rn = 2 THEN ts END) AS s FROM r WHERE rn <= 2 GROUP BY p),
x AS (SELECT CAST(date_trunc('month', f) AS DATE) AS fm, CAST(date_trunc('month', s) AS DATE) AS sm FROM pp),
people AS (SELECT CASE WHEN sm IS NOT NULL AND sm <= DATE '2023-08-01' THEN (year(sm) - year(fm)) * 12 + month(sm) - month(fm) END AS ev,
                  (2023 - year(fm)) * 12 + 8 - month(fm) AS cens
           FROM x WHERE fm <= DATE '2023-08-01'),
t AS (SELECT coalesce(ev, cens) AS t, ev FROM people),
months AS (SELECT CAST(range AS INT) AS m FROM range(0, 13)),
pm AS (SELECT months.m, count(t.t) AS at_risk, count(*) FILTER (WHERE t.ev = months.m) AS events
       FROM months LEFT JOIN t ON t.t >= months.m GROUP BY 1),
fk AS (SELECT m, at_risk, events, CASE WHEN at_risk > 0 THEN 1.0 - CAST(events AS DOUBLE) / at_risk ELSE 1.0 END AS f FROM pm)
SELECT m AS month_number, at_risk::BIGINT AS at_risk, events::BIGINT AS events,
  CAST(product(f) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS survival
FROM fk
