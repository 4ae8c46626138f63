"""Nearest comparables agree with comparing every pair, in one strip or many."""

import pytest

from lodgekit.plans import cleaning, comparables

ALL_PAIRS = """
WITH r AS (
  SELECT DISTINCT id, scrape_id, room_type, accommodates, radians(latitude) AS lat, radians(longitude) AS lon, price
  FROM cleansed WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(accommodates)
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND accommodates IS NOT NULL),
p AS (
  SELECT a.id, a.scrape_id, b.id AS other, b.price AS other_price,
         CAST(floor(2000 * 6371.0 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) + 0.5) AS BIGINT) AS metres
  FROM r a JOIN r b USING (scrape_id, room_type, accommodates) WHERE a.id <> b.id),
k AS (SELECT *, row_number() OVER (PARTITION BY id, scrape_id ORDER BY metres, other) AS place FROM p),
n AS (
  SELECT id, scrape_id, count(*) AS n, max(metres) AS far, percentile_disc(0.5) WITHIN GROUP (ORDER BY other_price) AS mid
  FROM k WHERE place <= 10 GROUP BY id, scrape_id)
SELECT r.id, r.scrape_id, r.price, CAST(coalesce(n, 0) AS INT), far, mid, r.price / mid
FROM r LEFT JOIN n ON n.id = r.id AND n.scrape_id = r.scrape_id
"""


@pytest.mark.parametrize("strip_records", [comparables.STRIP_RECORDS, 15])
def test_nearest_comparables_match_all_pairs(spark, sf001, strip_records):
    cleaning.cleansed_rows(spark, sf001).createOrReplaceTempView("cleansed")
    want = sorted(map(tuple, spark.sql(ALL_PAIRS).collect()))
    got = sorted(map(tuple, comparables.comparable_listing_prices(spark, sf001, strip_records).collect()))
    assert got == want
