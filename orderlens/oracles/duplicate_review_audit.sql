WITH r AS (SELECT DISTINCT * FROM market_reviews),
o AS (SELECT order_id, count(*) AS n, count(DISTINCT coalesce(review_score::VARCHAR, 'null')) AS scores FROM r GROUP BY 1),
i AS (SELECT review_id FROM r GROUP BY 1 HAVING count(DISTINCT order_id) > 1)
SELECT (SELECT count(*) FROM o)::BIGINT AS orders_reviewed,
       (SELECT count(*) FROM o WHERE n > 1)::BIGINT AS duplicated_orders,
       (SELECT count(*) FROM o WHERE scores > 1)::BIGINT AS conflicting_orders,
       (SELECT count(*) FROM i)::BIGINT AS reused_review_ids
