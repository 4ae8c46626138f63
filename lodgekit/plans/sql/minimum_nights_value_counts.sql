SELECT minimum_nights, count,
       CAST(row_number() OVER (ORDER BY count DESC, minimum_nights ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT minimum_nights, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 1)
