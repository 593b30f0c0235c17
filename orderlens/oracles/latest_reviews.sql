SELECT order_id, review_score FROM (
  SELECT order_id, review_score, row_number() OVER (
    PARTITION BY order_id ORDER BY review_creation_date DESC, review_id ASC, review_score ASC NULLS LAST) AS rn
  FROM market_reviews) WHERE rn = 1
