"""Laws of approximate, export and model-selection jobs, checked by brute force."""

import math
import os

import duckdb
from pyspark.sql import functions as F

from lodgekit.plans import cleaning, models, snapshots
from tests.test_jobs import price_list


def duck(tables_dir):
    con = duckdb.connect()
    for file in os.listdir(tables_dir):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{file}')")
    return con


def rank_ok(values, value, target, tolerance):
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= tolerance


def test_approx_neighbourhood_median_within_rank_error(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        """SELECT DISTINCT id, scrape_id, neighbourhood_cleansed AS n,
                  TRY_CAST(regexp_replace(replace(replace(price,'$',''),',',''),'^\\s+|\\s+$','','g') AS DOUBLE) AS p
           FROM listing_snapshots"""
    ).fetchall()
    groups = {}
    for _, _, n, p in rows:
        if p is not None and p > 0 and not math.isnan(p):
            groups.setdefault(n, []).append(p)
    got = snapshots.approx_neighbourhood_median_price(spark, sf001).collect()
    assert {r.neighbourhood for r in got} == set(groups)
    for r in got:
        prices = sorted(groups[r.neighbourhood])
        assert r.records == len(prices)
        assert rank_ok(prices, r.median_price, math.ceil(len(prices) / 2), 0.01 * len(prices) + 1)


def test_summary_stats_exact_parts_and_quartile_ranks(spark, sf001):
    con = duck(sf001)
    got = {r.column_name: r for r in snapshots.listing_summary_stats(spark, sf001).collect()}
    assert "id" not in got and "host_id" not in got and "scrape_id" not in got
    for column in ["bedrooms", "minimum_nights", "review_scores_rating", "availability_365"]:
        values = sorted(
            v for (v,) in con.execute(f"SELECT CAST({column} AS DOUBLE) FROM listing_snapshots").fetchall()
            if v is not None and not math.isnan(v)
        )
        r = got[column]
        n = len(values)
        assert r.n == n and r.min_value == values[0] and r.max_value == values[-1]
        assert math.isclose(r.mean, sum(values) / n, rel_tol=1e-9)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert rank_ok(values, q, math.ceil(p * n), 0.01 * n + 1)


def test_tuning_stops_in_order_and_chooses_one(spark, sf001):
    rows = models.tune_until_score(spark, sf001).orderBy("candidate_no").collect()
    assert [r.candidate_no for r in rows] == list(range(1, len(rows) + 1))
    assert [r.reg_param for r in rows] == models.TUNE_CANDIDATES[: len(rows)]
    assert all(r.validation_r2 < 0.9 for r in rows[:-1])
    assert len(rows) == 4 or rows[-1].validation_r2 >= 0.9
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_r2 == max(r.validation_r2 for r in rows)


def test_cross_validation_grid_chooses_the_minimum(spark, sf001):
    rows = models.cross_validated_grid(spark, sf001).collect()
    assert len(rows) == 6
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_rmse == min(r.mean_rmse for r in rows)


def test_other_model_families_beat_the_mean(spark, sf001):
    train, _ = models.train_test(cleaning.clean_listings(spark, sf001))
    mean_price = train.agg(F.avg("price")).first()[0]
    low, high = train.agg(F.min("price"), F.max("price")).first()
    for job in (models.glm_price, models.random_forest_price, models.price_model_boosted):
        rows = job(spark, sf001).collect()
        rmse = math.sqrt(sum((r.price - r.prediction) ** 2 for r in rows) / len(rows))
        base = math.sqrt(sum((r.price - mean_price) ** 2 for r in rows) / len(rows))
        assert rmse < base, job.__name__
        if job is models.random_forest_price:
            assert all(low <= r.prediction <= high for r in rows)
        if job is models.price_model_boosted:
            assert all(r.prediction > 0 for r in rows)
