WITH s AS (SELECT scrape_id, last_scraped, row_number() OVER (ORDER BY last_scraped, scrape_id) AS k
           FROM (SELECT DISTINCT scrape_id, last_scraped FROM listing_snapshots)),
r AS (SELECT DISTINCT l.id, s.k FROM listing_snapshots l JOIN s USING (scrape_id)),
p AS (SELECT k, count(*) AS listings,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.id = r.id AND r2.k = r.k - 1)) AS new_listings
      FROM r GROUP BY k),
g AS (SELECT r.k + 1 AS k, count(*) AS gone
      FROM r WHERE NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.id = r.id AND r2.k = r.k + 1) GROUP BY r.k + 1)
SELECT s.scrape_id, s.last_scraped, CAST(coalesce(p.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(p.new_listings, 0) AS BIGINT) AS new_listings,
       CAST(coalesce(p.listings, 0) - coalesce(p.new_listings, 0) AS BIGINT) AS continuing,
       CAST(coalesce(g.gone, 0) AS BIGINT) AS gone
FROM s LEFT JOIN p USING (k) LEFT JOIN g USING (k)
