WITH r AS (SELECT DISTINCT * FROM market_reviews)
SELECT review_score, count(*)::BIGINT AS reviews, count(review_comment_message)::BIGINT AS with_message,
  avg(length(review_comment_message))::DOUBLE AS mean_chars, max(length(review_comment_message))::INTEGER AS max_chars,
  count(*) FILTER (WHERE regexp_matches(review_comment_message, '[\r\n]'))::BIGINT AS multiline,
  count(*) FILTER (WHERE starts_with(review_comment_message, ' ') OR ends_with(review_comment_message, ' '))::BIGINT AS padded,
  count(*) FILTER (WHERE regexp_matches(review_comment_message, '[\x{1F300}-\x{10FFFF}]'))::BIGINT AS with_emoji
FROM r GROUP BY 1
