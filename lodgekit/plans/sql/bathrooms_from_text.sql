SELECT id, scrape_id, bathrooms_text,
       CASE WHEN regexp_full_match(split_part(bathrooms_text, ' ', 1),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(split_part(bathrooms_text, ' ', 1) AS DOUBLE) END AS bathrooms
FROM listing_snapshots
