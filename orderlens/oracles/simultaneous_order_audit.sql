WITH o AS (SELECT DISTINCT * FROM market_orders), c AS (SELECT DISTINCT * FROM market_customers),
j AS (SELECT DISTINCT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts, o.order_id
      FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
g AS (SELECT p, ts, count(*) AS n FROM j GROUP BY 1, 2),
f AS (SELECT p, min(ts) AS ts FROM j GROUP BY 1)
SELECT (SELECT count(DISTINCT p) FROM g WHERE n >= 2)::BIGINT AS persons_with_tie,
       (SELECT count(*) FROM f JOIN g USING (p, ts) WHERE n >= 2)::BIGINT AS persons_with_tied_first_order,
       (SELECT count(DISTINCT order_id) FROM j JOIN g USING (p, ts) WHERE n >= 2)::BIGINT AS tied_orders
