SELECT DISTINCT * FROM market_reviews WHERE review_score IS NULL OR review_score BETWEEN 1 AND 5
