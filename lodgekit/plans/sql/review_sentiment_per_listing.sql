WITH r AS (
  SELECT review_id, any_value(listing_id) AS listing_id, any_value(comments) AS comments
  FROM listing_reviews GROUP BY review_id),
t AS (
  SELECT r.review_id, r.listing_id, s.weight
  FROM r, unnest(regexp_split_to_array(lower(coalesce(r.comments, '')), '[^\p{L}]+')) AS u(tok)
  JOIN sentiment_terms s ON lower(s.term) = u.tok
  WHERE u.tok <> ''),
per AS (
  SELECT listing_id, CAST(count(*) AS BIGINT) AS matched_terms, CAST(sum(CAST(weight AS DECIMAL(18,9))) AS DOUBLE) AS sentiment_sum
  FROM t GROUP BY listing_id),
n AS (SELECT listing_id, CAST(count(*) AS BIGINT) AS reviews FROM r GROUP BY listing_id)
SELECT n.listing_id, n.reviews, coalesce(per.matched_terms, 0) AS matched_terms,
       coalesce(per.sentiment_sum, 0.0) AS sentiment_sum,
       CASE WHEN coalesce(per.matched_terms, 0) > 0 THEN per.sentiment_sum / per.matched_terms END AS sentiment_mean
FROM n LEFT JOIN per ON per.listing_id = n.listing_id
