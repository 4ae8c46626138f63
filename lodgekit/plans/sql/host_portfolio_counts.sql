SELECT host_id, scrape_id, CAST(count(DISTINCT id) AS BIGINT) AS listings,
       max(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(t AS DOUBLE) END) AS stated_count,
       CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT *, regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g') AS t FROM listing_snapshots)
GROUP BY host_id, scrape_id
