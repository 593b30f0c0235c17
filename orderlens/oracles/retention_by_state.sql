WITH c AS (SELECT DISTINCT customer_id, customer_unique_id, nullif(upper(trim(customer_state)), '') AS state FROM market_customers),
co AS (SELECT customer_unique_id AS person, state, order_id, order_purchase_timestamp AS ts
       FROM market_orders JOIN c USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
first AS (SELECT person, state AS customer_state, date_trunc('month', ts) AS cohort FROM co
          QUALIFY row_number() OVER (PARTITION BY person ORDER BY ts, order_id, state NULLS FIRST) = 1),
back AS (SELECT DISTINCT person, date_diff('month', cohort, ts) AS m FROM co JOIN first USING (person)),
kept AS (SELECT customer_state, count(DISTINCT person) AS customers,
                count(*) FILTER (WHERE m = 1) AS r1, count(*) FILTER (WHERE m = 2) AS r2, count(*) FILTER (WHERE m = 3) AS r3
         FROM first JOIN back USING (person)
         WHERE customer_state IS NOT NULL AND date_diff('month', cohort, DATE '2023-08-01') >= 3 GROUP BY 1)
SELECT customer_state, customers, r1 AS retained_m1, r2 AS retained_m2, r3 AS retained_m3,
  ((20000 * r1 + customers) // (2 * customers)) / 100.0 AS m1_pct,
  ((20000 * r2 + customers) // (2 * customers)) / 100.0 AS m2_pct,
  ((20000 * r3 + customers) // (2 * customers)) / 100.0 AS m3_pct
FROM kept
