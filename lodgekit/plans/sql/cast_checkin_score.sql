SELECT id, scrape_id, review_scores_checkin AS checkin_text,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(t AS DOUBLE)
            WHEN regexp_full_match(t, '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END
         AS review_scores_checkin
FROM (SELECT *, regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS t
      FROM listing_snapshots)
