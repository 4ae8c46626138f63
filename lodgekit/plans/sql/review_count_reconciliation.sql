WITH rec AS (SELECT id, scrape_id, any_value(last_scraped) AS last_scraped,
                    any_value(number_of_reviews) AS stated
             FROM listing_snapshots GROUP BY id, scrape_id)
SELECT rec.id, rec.scrape_id, rec.last_scraped, rec.stated,
       CAST(count(DISTINCT r.review_id) AS BIGINT) AS counted,
       rec.stated - count(DISTINCT r.review_id) AS gap
FROM rec LEFT JOIN listing_reviews r ON r.listing_id = rec.id AND r.review_date <= rec.last_scraped
GROUP BY rec.id, rec.scrape_id, rec.last_scraped, rec.stated
